"""DataFrame operators: each takes DataFrames and returns lazy DataFrames (or small metadata rows)."""
