"""Data sources and sinks: web APIs, JSON files, Parquet directories and versioned tables."""
