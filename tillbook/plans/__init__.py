"""Jobs and analyses, organized by domain.

In each package, the `queries` module binds them to a directory of Parquet tables: every query is a
function of `(spark, data_dir)` that returns a DataFrame. The other modules operate on DataFrames
and paths supplied by the caller.
"""
