"""Data quality: pre-load checks, source data profiling and post-load audits."""
