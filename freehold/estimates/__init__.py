"""Estimates with known error bounds: mergeable sketches and a deterministic audit sample."""
