"""Reusable DataFrame operators: flattening, deduplication, dimensions, keys, runs and graphs."""
