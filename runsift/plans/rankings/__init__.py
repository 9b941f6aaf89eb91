"""Saved rankings and approximate aggregations."""
