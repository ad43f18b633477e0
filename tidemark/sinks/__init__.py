"""Sinks for writing the model to a Parquet warehouse or a relational database."""
