"""Read-only queries. Each takes `(spark, data_dir)` and returns a DataFrame.

The `*_sql` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
