"""Reading and writing tables: landing files, partition-replacing Parquet sinks, catalog entries."""
