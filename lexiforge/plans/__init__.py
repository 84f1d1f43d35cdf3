"""Whole jobs over a folder of tables: each function takes the session and
the folder holding the Parquet tables and returns a DataFrame."""
