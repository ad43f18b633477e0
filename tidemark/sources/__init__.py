"""Data sources: Parquet directories, the Spark catalog and relational databases."""
