"""Batch jobs.

Each job takes a Spark session and a source (a directory of Parquet tables or a mapping of table
names to DataFrames) and returns a DataFrame. Jobs that write take `out_dir`; without it they do a
dry run in scratch space. The `sql` directory holds equivalent reference queries for the tests.
"""
