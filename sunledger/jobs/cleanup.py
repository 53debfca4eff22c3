"""Data quality jobs that detect and quarantine bad rows in the fact tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sunledger.operators import quality
from sunledger.sources.scratch import run_concurrently
from sunledger.sources.warehouse import Warehouse, load


def check_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find readings and archived days that reference a nonexistent sensor or plan.

    Orphaned rows are written to `orphaned_readings` and `orphaned_archive_days` with a reason.
    Returns their row count and time range per table, sensor and plan.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    sensors = source.read("sensors")
    plans = source.read("tariff_plans")
    time_columns = {"readings": "time", "archive_days": "bucket_1d"}
    orphan_tables = {name: target.table(f"orphaned_{name}") for name in time_columns}
    write_tasks = (
        partial(table.replace, quality.find_orphans(source.read(name), sensors, plans))
        for name, table in orphan_tables.items()
    )
    run_concurrently(spark, *write_tasks)

    keys = ["sensor_id", "plan_id", "reason"]
    orphaned_readings, orphaned_days = (
        orphan_tables[name]
        .read()
        .selectExpr(f"'{name}' AS table_name", *keys, f"{col} AS time")
        for name, col in time_columns.items()
    )
    return (
        orphaned_readings.union(orphaned_days)
        .groupBy("table_name", *keys)
        .agg(
            count("*").alias("n_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def compact_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings by sensor and timestamp into `compacted_readings` and return them.

    Discarded duplicates and conflicting versions are written to `dropped_readings`.
    """
    target = Warehouse.for_output(spark, output_dir)
    deduplicated, dropped = quality.compact_readings(load(spark, data_dir, "readings"))
    compacted_table = target.table("compacted_readings")
    run_concurrently(
        spark,
        lambda: compacted_table.replace(deduplicated),
        lambda: target.table("dropped_readings").replace(dropped),
    )
    return compacted_table.read().drop("utc_date")
