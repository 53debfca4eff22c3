"""Scheduled maintenance jobs that refresh stored rollups and expire old rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sunledger import defaults
from sunledger.functions.timestamps import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    as_utc,
    ceil_to,
    floor_to,
    timestamp_literal,
)
from sunledger.operators.ranges import filter_time_range
from sunledger.operators.rollups import daily_rollup, power_rollup
from sunledger.sources.scratch import materialize, run_concurrently
from sunledger.sources.tables import Table
from sunledger.sources.warehouse import Warehouse, load


@dataclass(frozen=True)
class RollupSpec:
    """A rollup's aggregation function, bucket column, bucket width and partition time span."""

    compute: Callable[[DataFrame], DataFrame]
    bucket: str
    width: timedelta
    span: timedelta


DAILY_ROLLUP_SPEC = RollupSpec(daily_rollup, "bucket_1d", DAY, DAY)
POWER_ROLLUP_SPEC = RollupSpec(power_rollup, "bucket_5m", FIVE_MINUTES, HOUR)

# By default a refresh replays the last four scheduled runs, which are one bucket apart.
_DAILY_RUN_TIMES = tuple(defaults.NOW - runs_ago * DAY for runs_ago in (3, 2, 1, 0))
_POWER_RUN_TIMES = tuple(
    defaults.NOW - runs_ago * FIVE_MINUTES for runs_ago in (3, 2, 1, 0)
)


def refresh_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = _DAILY_RUN_TIMES,
    start_offset: timedelta = defaults.DAILY_HORIZON,
    end_offset: timedelta = defaults.DAILY_LAG,
) -> DataFrame:
    """Refresh recent days of `daily_rollup` as of each run time, and return the table."""
    table = Warehouse.for_output(spark, output_dir).table("daily_rollup")
    readings = load(spark, data_dir, "readings")
    for run_time in run_times:
        refresh_rollup(
            table, DAILY_ROLLUP_SPEC, readings, run_time, start_offset, end_offset
        )
    return table.read().drop("utc_date")


def refresh_power_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = _POWER_RUN_TIMES,
    start_offset: timedelta = defaults.POWER_HORIZON,
    end_offset: timedelta = defaults.POWER_LAG,
    retention: timedelta = defaults.POWER_RETENTION,
) -> DataFrame:
    """Refresh recent hours of `power_rollup` as of each run time, apply retention and return it."""
    table = Warehouse.for_output(spark, output_dir).table("power_rollup")
    readings = load(spark, data_dir, "readings")
    for run_time in run_times:
        refresh_rollup(
            table, POWER_ROLLUP_SPEC, readings, run_time, start_offset, end_offset
        )
    table.expire(max(run_times), retention)
    table.delete_retired()
    return table.read().drop("utc_date", "utc_hour")


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = defaults.NOW,
    readings_retention: timedelta = defaults.READINGS_RETENTION,
    power_retention: timedelta = defaults.POWER_RETENTION,
    refresh_horizon: timedelta = defaults.DAILY_HORIZON,
) -> DataFrame:
    """Expire old date partitions of `readings` and `power_rollup`. `daily_rollup` never expires.

    Any of these three tables missing from the output directory is first built from the input
    readings. If `live_power_rollup` exists, the power retention period applies to it too.

    Returns stored row counts per date for the three tables, before and after expiry. Expired
    partitions are removed from their table immediately, but a run only deletes files it wrote
    itself. Files from earlier runs are still counted until the storage owner deletes the paths
    returned by `consolidate_tables`.
    """
    if readings_retention <= refresh_horizon:
        raise ValueError(
            f"readings must be kept for longer than the refresh horizon of {refresh_horizon}, "
            "or a refresh would replace daily figures with nothing"
        )
    target = Warehouse.for_output(spark, output_dir)
    readings = load(spark, data_dir, "readings")
    initial_data = {
        "readings": readings.selectExpr("bigint(NULL) AS message_id", "*"),
        "power": power_rollup(readings),
        "daily": daily_rollup(readings),
    }
    tables = {
        "readings": target.table("readings"),
        "power": target.table("power_rollup"),
        "daily": target.table("daily_rollup"),
    }
    missing = [name for name, table in tables.items() if not table.exists]
    run_concurrently(
        spark, *(partial(tables[name].append, initial_data[name]) for name in missing)
    )
    if not {"daily", "readings"} <= {*missing}:
        reconcile_daily_rollup(
            tables["daily"], tables["readings"], now - readings_retention
        )

    def count_stored_rows(count_col: str) -> DataFrame:
        date_dfs = (
            df.select(lit(name).alias("table_name"), "utc_date")
            for name, table in tables.items()
            for df in (table.read(), table.read_expired())
        )
        combined = reduce(DataFrame.union, date_dfs)
        return combined.groupBy("table_name", "utc_date").agg(
            count("*").alias(count_col)
        )

    counts_before = materialize(count_stored_rows("rows_before"))
    tables["readings"].expire(now, readings_retention)
    for power_table in (tables["power"], target.table("live_power_rollup")):
        if power_table.exists:
            power_table.expire(now, power_retention)
    return counts_before.join(
        count_stored_rows("rows_after"), ["table_name", "utc_date"], "left"
    ).fillna(0)


def consolidate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small directories that streaming writes create in the tables under `data_dir`.

    Returns the paths not referenced by any table or snapshot. These include in-progress writes, so
    the storage owner should only delete paths that an earlier run also returned.
    """
    warehouse = Warehouse(spark, data_dir)
    unused_paths = []
    for name in warehouse.stored_names():
        table = warehouse.table(name)
        table.consolidate()
        paths = table.unused_paths() + warehouse.snapshots(name).unused_paths()
        unused_paths += [(name, path) for path in paths]
    return spark.createDataFrame(unused_paths, "table_name STRING, path STRING")


def refresh_rollup(
    table: Table,
    spec: RollupSpec,
    readings: DataFrame,
    run_time: datetime,
    start_offset: timedelta,
    end_offset: timedelta,
) -> None:
    """Recompute the buckets fully within `[run_time - start_offset, run_time - end_offset)`.

    Only readings stored by `run_time` are visible and other buckets are left unchanged, so a late
    reading is never counted if its bucket has left the refresh window. The first run has no lower
    bound. A run older than the table's last refresh is skipped, as it would restore stale values.
    """
    if start_offset <= end_offset:
        raise ValueError("start_offset must be larger than end_offset")
    run_time = as_utc(run_time)
    if run_time < table.noted_time("refreshed_at", run_time):
        return
    metadata = {"refreshed_at": run_time.isoformat()}
    start = ceil_to(run_time - start_offset, spec.width) if table.exists else None
    end = floor_to(run_time - end_offset, spec.width)
    visible_readings = readings.filter(col("stored_at") <= timestamp_literal(run_time))
    rollup = spec.compute(
        filter_time_range(visible_readings, start, end, include_end=False)
    )
    if start is None:
        table.replace(rollup, notes=metadata)
    elif start < end:
        partition_start = floor_to(start, spec.span)
        partition_end = ceil_to(end, spec.span)
        partitions = {*table.partitions_before(partition_end)} - {
            *table.partitions_before(partition_start)
        }
        if (start, end) != (partition_start, partition_end):
            bucket = col(spec.bucket)
            outside_window = (bucket < timestamp_literal(start)) | (
                bucket >= timestamp_literal(end)
            )
            rollup = rollup.unionByName(
                table.read(partitions).filter(outside_window).select(*rollup.columns)
            )
        table.replace(rollup, partitions, metadata)


def reconcile_daily_rollup(
    daily_table: Table, readings_table: Table, cutoff: datetime
) -> None:
    """Reconcile `daily_table` with the readings for dates that ended by `cutoff`.

    Those readings can then expire without changing the ledger, even if refreshes were missed.
    """
    expiring = {*readings_table.partitions_before(as_utc(cutoff))}
    if readings_table.kept_from is not None:
        # Skip partitions that already expired: they hold only late arrivals, not the full day.
        expiring -= {*readings_table.partitions_before(readings_table.kept_from)}
    rollup = daily_rollup(readings_table.read(expiring))
    if not daily_table.exists:
        daily_table.append(rollup)
    elif expiring:
        rollup = materialize(rollup)
        compare_cols = [*rollup.drop("power_avg").columns, F.round("power_avg", 6)]
        if (
            not rollup.select(*compare_cols)
            .subtract(daily_table.read(expiring).select(*compare_cols))
            .isEmpty()
        ):
            daily_table.replace(rollup, expiring)
