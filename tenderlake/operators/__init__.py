"""Curation, relational building blocks and graph algorithms on DataFrames."""
