"""Export column names and types, and the rules that parse export text."""
