"""Reading and writing tables: Parquet folders, snapshots, CSV files and the Spark catalog."""
