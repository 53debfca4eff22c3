"""Data quality checks for database-style constraints, and deduplication."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
)

from sunledger import defaults
from sunledger.functions.aggregates import min_struct
from sunledger.functions.timestamps import MILLISECOND, millis_between, utc_date
from sunledger.operators.joins import (
    MAX_BROADCAST_KEYS,
    join_summary,
    broadcast_keys_if_small,
)
from sunledger.operators.medians import middle_values
from sunledger.operators.timelines import Timeline, with_row_number
from sunledger.schemas import MEASURES
from sunledger.sources.scratch import materialize

# Two readings are considered equal if they match on all of these columns.
READING_VALUE_COLUMNS = ("sensor_id", "time", "plan_id", *MEASURES)

_ARRIVAL_KEY = ["sensor_id", "time", "stored_at"]
_FOREIGN_KEYS = ["sensor_id", "plan_id"]


class Duplicates(NamedTuple):
    """Duplicate arrival keys and their readings, materialized with a unique `_row` ID."""

    arrivals: DataFrame
    readings: DataFrame


def validate_columns(
    df: DataFrame,
    required: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add the first violation as `reason`: 'missing_<column>', '<column>_too_long' or null."""
    checks = [f"if({name} IS NULL, 'missing_{name}', NULL)" for name in required]
    checks += [
        f"if(length({name}) > {limit}, '{name}_too_long', NULL)"
        for name, limit in (max_length or {}).items()
    ]
    return df.withColumn(
        "reason", coalesce(*map(expr, checks), lit(None).cast("string"))
    )


def with_exists_flag(
    df: DataFrame, join_key: str, dimension: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `join_key` matches an `id` in `dimension`."""
    dimension_ids = dimension.selectExpr(f"id AS {join_key}", f"true AS {flag_col}")
    return df.join(dimension_ids, join_key, "left").selectExpr(
        *df.columns, f"{flag_col} IS NOT NULL AS {flag_col}"
    )


def check_references(df: DataFrame, sensors: DataFrame, plans: DataFrame) -> DataFrame:
    """Check foreign keys and add a `reason`: 'unknown_sensor', 'unknown_plan', 'both' or null."""
    reason_sql = """CASE WHEN known_sensor AND known_plan THEN NULL
                     WHEN known_plan THEN 'unknown_sensor'
                     WHEN known_sensor THEN 'unknown_plan'
                     ELSE 'both' END"""
    flagged = with_exists_flag(df, "plan_id", plans, "known_plan")
    flagged = with_exists_flag(flagged, "sensor_id", sensors, "known_sensor")
    return flagged.withColumn("reason", expr(reason_sql)).drop(
        "known_sensor", "known_plan"
    )


def find_orphans(df: DataFrame, sensors: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the rows that reference a nonexistent sensor or plan, with their `reason`.

    Only distinct keys are joined to the dimensions, so large ones do not force a shuffle of `df`.
    """
    return join_summary(df, _find_orphan_keys(df, sensors, plans), _FOREIGN_KEYS)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of `keys` that occur more than once, with their count as `n_rows`."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).filter("n_rows > 1")


def find_duplicates_and_orphans(
    readings: DataFrame,
    sensors: DataFrame,
    plans: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_KEYS,
) -> tuple[Duplicates, DataFrame]:
    """Fetch the duplicates for `with_copy_number` and the orphan rows in one scan of all columns.

    Up to `max_broadcast_ids` sensor and plan IDs are broadcast and looked up in the same scan. More
    would force a shuffle of the readings, so only distinct keys are then joined, in a separate pass.
    """
    duplicate_arrivals = _find_duplicate_arrivals(readings)
    if duplicate_arrivals.isEmpty():
        # There is no scan to share, and `find_orphans` reads all columns only if orphans exist.
        return _fetch_duplicates(readings, duplicate_arrivals), find_orphans(
            readings, sensors, plans
        )

    # Deduplicate the dimension IDs so the join cannot fan out the duplicate readings.
    dimension_ids = [
        dimension.select("id").distinct() for dimension in (sensors, plans)
    ]
    if sensors.select("id").union(plans.select("id")).count() <= max_broadcast_ids:
        checked = check_references(readings, *map(broadcast, dimension_ids))
    else:
        checked = join_summary(
            readings, _find_orphan_keys(readings, *dimension_ids), _FOREIGN_KEYS, "left"
        )
    flagged = _materialize_with_row_id(
        checked.join(
            duplicate_arrivals.withColumn("_repeat", lit(True)), _ARRIVAL_KEY, "left"
        )
        .select(
            *readings.columns, "_repeat", col("reason").isNotNull().alias("_orphan")
        )
        .filter("_repeat OR _orphan")
    )
    duplicates = Duplicates(
        duplicate_arrivals, flagged.filter("_repeat").select(*readings.columns, "_row")
    )
    return duplicates, find_orphans(
        flagged.filter("_orphan").select(*readings.columns), sensors, plans
    )


def with_copy_number(
    readings: DataFrame, duplicates: Duplicates | None = None
) -> DataFrame:
    """Add `copy_no`, which forms a unique key with `sensor_id`, `time` and `stored_at`.

    Copies are numbered from 1, ordered by their values. Only readings that share all three columns
    are shuffled. Passing precomputed `duplicates` saves two passes over the readings.
    """
    duplicate_arrivals, duplicate_rows = duplicates or _fetch_duplicates(
        readings, _find_duplicate_arrivals(readings)
    )
    order = Timeline(by=_ARRIVAL_KEY, ties=("plan_id", *MEASURES, "_row")).fitted(
        duplicate_rows
    )
    unique_rows = readings.join(
        duplicate_arrivals, _ARRIVAL_KEY, "left_anti"
    ).selectExpr("*", "1L AS copy_no")
    return unique_rows.unionByName(
        with_row_number(duplicate_rows, order, "copy_no").drop("_row")
    )


def compact_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate readings by sensor and timestamp, returning the retained and the dropped rows.

    The earliest arrival is retained, with ties broken by the smallest plan and measures. On a
    retained row, `copies` counts the input rows for its key and `versions` their distinct values.
    Identical dropped rows are returned once, with their count as `copies`.
    """
    dedup_key = ["sensor_id", "time"]
    columns = [*READING_VALUE_COLUMNS, "stored_at"]
    readings = readings.select(*columns)
    # Duplicates are rare, so find them by key first and group only those rows by all columns.
    duplicated_keys = broadcast_keys_if_small(
        duplicate_keys(readings, dedup_key).drop("n_rows")
    )
    duplicate_rows = materialize(
        readings.join(duplicated_keys, dedup_key, "left_semi")
        .groupBy(*columns)
        .agg(count("*").alias("copies"))
    )
    retained_rows = materialize(
        duplicate_rows.groupBy(*READING_VALUE_COLUMNS)
        .agg(F.min("stored_at").alias("stored_at"), F.sum("copies").alias("copies"))
        .groupBy(*dedup_key)
        .agg(
            min_struct("stored_at", "plan_id", *MEASURES).alias("winner"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
        .select(*dedup_key, "winner.*", "copies", "versions")
    )
    deduplicated = (
        readings.join(duplicated_keys, dedup_key, "left_anti")
        .selectExpr(*columns, "1L AS copies", "1L AS versions")
        .unionByName(retained_rows)
    )
    dropped = (
        duplicate_rows.unionByName(retained_rows.selectExpr(*columns, "-1 AS copies"))
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    return deduplicated, dropped


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Summarize reading counts and ingestion latency by arrival date and rollup deadline met."""
    group_cols = ["stored_date", "delay_class"]
    delay_class_sql = f"""CASE
        WHEN delay < 0 THEN 'clock_ahead'
        WHEN delay <= {defaults.POWER_LAG // MILLISECOND} THEN 'prompt'
        WHEN delay <= {defaults.POWER_HORIZON // MILLISECOND} THEN 'within_3_hours'
        WHEN delay <= {defaults.DAILY_HORIZON // MILLISECOND} THEN 'within_3_days'
        ELSE 'too_late' END"""
    delays = readings.select(
        "sensor_id",
        utc_date("stored_at").alias("stored_date"),
        millis_between("time", "stored_at").alias("delay"),
    ).withColumn("delay_class", expr(delay_class_sql))
    return (
        delays.groupBy(*group_cols)
        .agg(
            count("*").alias("n_readings"),
            count_distinct("sensor_id").alias("n_sensors"),
            F.max("delay").alias("max_ms"),
        )
        .join(middle_values(delays, group_cols, "delay"), group_cols)
        .selectExpr(
            *group_cols, "n_readings", "n_sensors", "middle_low AS median_ms", "max_ms"
        )
    )


def _find_orphan_keys(df: DataFrame, sensors: DataFrame, plans: DataFrame) -> DataFrame:
    checked = check_references(df.select(*_FOREIGN_KEYS).distinct(), sensors, plans)
    return broadcast_keys_if_small(checked.filter("reason IS NOT NULL"))


def _find_duplicate_arrivals(readings: DataFrame) -> DataFrame:
    return broadcast_keys_if_small(
        duplicate_keys(readings, _ARRIVAL_KEY).drop("n_rows")
    )


def _fetch_duplicates(readings: DataFrame, duplicate_arrivals: DataFrame) -> Duplicates:
    return Duplicates(
        duplicate_arrivals,
        _materialize_with_row_id(
            readings.join(duplicate_arrivals, _ARRIVAL_KEY, "left_semi")
        ),
    )


def _materialize_with_row_id(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("_row", monotonically_increasing_id()))
