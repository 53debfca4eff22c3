"""Batch jobs that write tables.

Each job takes `(spark, data_dir, output_dir)`, reads its inputs from `data_dir`, writes its tables
to `output_dir` and returns its main result. The two directories may be the same. If `output_dir` is
omitted, the job uses a new directory under `spark.checkpoint.dir`. All jobs are idempotent: they
can be rerun, even after an interruption, without losing or duplicating rows.

The `*_sql` modules define the expected results as DuckDB reference queries for the tests.
"""
