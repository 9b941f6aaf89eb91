"""Run-log analytics on Spark: ingest, classify by stored rules, search and rank."""

__version__ = "0.1.0"
