"""Named queries: the library's jobs bound to a data directory's datasets and saved parameters.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables use a new scratch folder. Most have an equivalent DuckDB statement in the same package,
which the tests use as a reference.
"""
