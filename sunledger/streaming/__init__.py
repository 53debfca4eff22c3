"""Structured Streaming jobs.

Each job takes `(spark, data_dir, output_dir, restart_dir, pace)`. It streams from `data_dir`,
writes tables to `output_dir`, checkpoints to `restart_dir`, and returns its main table when it
stops. By default it stops after processing all available input; a restart resumes from the checkpoint.

State is stored in tables and merged in by the batch operators. Keyed Python state would send a
high-volume sensor's entire batch through one task, and an event-time watermark would let one
logger with a fast clock make all other loggers' readings late.

The `*_sql` modules define the expected final tables in DuckDB SQL, for comparison in tests.
"""
