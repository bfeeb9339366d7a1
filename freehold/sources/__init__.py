"""Data sources and sinks: landing files, Parquet tables, the warehouse directory and SQL databases."""
