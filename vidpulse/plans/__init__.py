"""End-to-end jobs composed from operators: they read tables, return new
tables as DataFrames and write their outputs to new locations."""
