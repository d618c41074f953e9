"""Incremental, layered lakehouse tables on plain PySpark and Parquet."""

__version__ = "0.1.0"
