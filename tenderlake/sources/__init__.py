"""Tables, the country list, archives, the raw lake, the snapshot and report tables."""
