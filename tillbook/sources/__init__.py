"""Reading and writing: CSV exports, Parquet tables, atomic commits and scratch space."""
