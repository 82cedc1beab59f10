"""Writing DataFrames to tables and files."""
