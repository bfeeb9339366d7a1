"""Trace individual steps of the load to debug how a value or row was produced."""
