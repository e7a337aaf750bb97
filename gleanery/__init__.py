"""Spark jobs that pull open data from web APIs and publish it as versioned Parquet tables."""

__version__ = "0.1.0"
