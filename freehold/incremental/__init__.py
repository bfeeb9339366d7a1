"""Incremental loads that update stored tables batch by batch instead of rebuilding them.

Each load is a function of an input batch and a release. When run through ``Warehouse.apply_once``, it is
atomic and idempotent: all of its tables change together and at most once, even if the batch is redelivered.
"""
