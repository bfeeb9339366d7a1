"""Freehold: a property-sales warehouse on Spark, from raw landing files to data marts and models."""
