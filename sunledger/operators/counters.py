"""Audits of the lifetime energy counter, from which all credit is calculated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from sunledger.functions.aggregates import min_struct, max_struct
from sunledger.functions.timestamps import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MILLISECOND,
    fixed_bucket,
    shift_timestamp,
    utc_date,
)
from sunledger.operators.joins import broadcast_keys_if_small
from sunledger.operators.ledger import join_tariff
from sunledger.operators.rollups import aggregate_counter_partials
from sunledger.operators.timelines import (
    SKEW_THRESHOLD_ROWS,
    Timeline,
    with_adjacent_rows,
)
from sunledger.schemas import DAY_KEY

# Skew detection hashes sensor hours into this many buckets to bound memory use and broadcast size.
# An hour that collides with a skewed bucket is also pre-aggregated, which does not affect results.
_HOUR_HASH_BUCKETS = 2**18


def uncredited_energy(readings: DataFrame, plans: DataFrame) -> DataFrame:
    """Return counter growth within each UTC date and the uncredited growth between dates."""
    date_window = Window.partitionBy("sensor_id").orderBy("utc_date")
    overnight = col("opening.total_energy") - lag("closing.total_energy").over(
        date_window
    )
    days = (
        aggregate_counter_partials(
            readings.filter("total_energy IS NOT NULL"), ["sensor_id", "plan_id"]
        )
        .groupBy("sensor_id", utc_date("bucket_1d").alias("utc_date"))
        .agg(
            min_struct("opening.*", "plan_id").alias("opening"),
            F.max("closing").alias("closing"),
        )
        .withColumns(
            {
                "plan_id": col("opening.plan_id"),
                "previous_date": lag("utc_date").over(date_window),
                "energy_between": overnight,
            }
        )
    )
    return join_tariff(days, plans, "left").selectExpr(
        "sensor_id",
        "utc_date",
        "previous_date",
        "closing.total_energy - opening.total_energy AS energy_within",
        "energy_between",
        "energy_between * payment AS credit_missed",
    )


def late_data_losses(
    readings: DataFrame, plans: DataFrame, closes_after: timedelta
) -> DataFrame:
    """Return the days with readings that arrived after the final refresh, and the credit lost.

    A day's final refresh is at its start plus `closes_after`. `energy_credited` uses the readings
    available at that time (null if there were none), and `energy_complete` uses all readings.
    """
    is_late = col("stored_at") > shift_timestamp(
        fixed_bucket("time", DAY), closes_after
    )
    keys = ["sensor_id", "plan_id", is_late.alias("missed")]
    days = (
        aggregate_counter_partials(readings, keys, count("*").alias("n"))
        .groupBy(*DAY_KEY)
        .agg(
            expr("sum(n) FILTER (WHERE missed) AS n_missed"),
            expr("min(opening) FILTER (WHERE NOT missed) AS first_seen"),
            expr("max(closing) FILTER (WHERE NOT missed) AS last_seen"),
            expr(
                "max(closing).total_energy - min(opening).total_energy AS energy_complete"
            ),
        )
        .filter("n_missed > 0")
        .withColumn(
            "energy_credited", expr("last_seen.total_energy - first_seen.total_energy")
        )
    )
    return join_tariff(days, plans, "left").selectExpr(
        *DAY_KEY,
        "n_missed",
        "energy_credited",
        "energy_complete",
        "(energy_complete - coalesce(energy_credited, 0)) * payment AS credit_missed",
    )


def counter_drops(readings: DataFrame, tolerance_kwh: float = 1.0) -> DataFrame:
    """Find the timestamps at which a counter decreased by more than the tolerance.

    A drop is a 'glitch' if the next value recovers, a 'reset' if it does not, and 'unconfirmed' if
    there is no next value.

    A counter changes little in five minutes, so the min and max of five-minute buckets identify
    candidate drops. Only readings in candidate buckets and their neighbours are sorted.
    """
    bucket_key = ["sensor_id", "bucket_5m"]
    counter_readings = readings.filter("total_energy IS NOT NULL").withColumn(
        "bucket_5m", fixed_bucket("time", FIVE_MINUTES)
    )
    window = Window.partitionBy("sensor_id").orderBy("bucket_5m")
    peak = greatest("high", lag("high").over(window))
    candidate_buckets = (
        counter_readings.groupBy(*bucket_key)
        .agg(F.min("total_energy").alias("low"), F.max("total_energy").alias("high"))
        .withColumn("suspect", peak - col("low") > tolerance_kwh)
        .withColumn(
            "beside", lag("suspect").over(window) | lead("suspect").over(window)
        )
        .filter("suspect OR beside")
        .select(*bucket_key, "suspect")
    )
    counters = (
        counter_readings.join(broadcast_keys_if_small(candidate_buckets), bucket_key)
        .groupBy("sensor_id", "time", "suspect")
        .agg(F.max("total_energy").alias("counter"))
    )
    drops = with_adjacent_rows(
        counters,
        Timeline(),
        ["time", "counter"],
        {"previous": -1, "following": 1},
        keep=col("suspect") & (expr("previous.counter - counter") > tolerance_kwh),
    )
    return drops.selectExpr(
        "sensor_id",
        "time",
        "previous.time AS previous_time",
        "previous.counter AS counter_before",
        "counter AS counter_at",
        "following.counter AS counter_next",
        """CASE WHEN following IS NULL THEN 'unconfirmed'
                WHEN following.counter >= previous.counter THEN 'glitch'
                ELSE 'reset' END AS kind""",
    )


def energy_from_power(
    readings: DataFrame,
    max_gap: timedelta = HOUR,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Compute daily energy per sensor both from grid power (trapezoid rule) and from the counter.

    Gaps longer than `max_gap` are not integrated. Each hour is integrated separately and the
    segments between hours are added afterwards, so no task sorts a high-volume sensor's whole day.
    """
    hour = fixed_bucket("time", HOUR)
    hour_window = Window.partitionBy("sensor_id", "hour").orderBy("time")
    # Assign each timestamp's mean power to its first row to avoid a shuffle to group by timestamp.
    is_duplicate = lag("time").over(hour_window).eqNullSafe(col("time"))
    power = when(~is_duplicate, avg("grid_power").over(hour_window.rangeBetween(0, 0)))
    point = expr(
        "if(power IS NULL, NULL, named_struct('ms', unix_millis(time), 'power', power))"
    )
    has_counter = col("total_energy").isNotNull()

    def integrate_segment(start: Column, end: Column) -> dict[str, Column]:
        duration_ms = end["ms"] - start["ms"]
        duration_ms = when(duration_ms <= max_gap // MILLISECOND, duration_ms)
        return {
            "length": duration_ms,
            "area": duration_ms * (start["power"] + end["power"]) / 2,
        }

    hourly = (
        _merge_skewed_duplicates(readings, crowded_rows)
        .repartition("sensor_id", hour)
        .withColumn("hour", hour)
        .withColumn("power", power)
        .withColumn("point", point)
        .withColumn("before", expr("lag(point) IGNORE NULLS").over(hour_window))
        .withColumns(integrate_segment(col("before"), col("point")))
        .groupBy("sensor_id", "hour")
        .agg(
            F.sum("length").alias("inner_length"),
            F.sum("area").alias("inner_area"),
            F.min("point").alias("first_point"),
            F.max("point").alias("last_point"),
            min_struct("time", "total_energy", where=has_counter)["total_energy"].alias(
                "opening"
            ),
            max_struct("time", "total_energy", where=has_counter)["total_energy"].alias(
                "closing"
            ),
        )
    )
    day_window = Window.partitionBy("sensor_id", "utc_date").orderBy("hour")
    return (
        hourly.withColumn("utc_date", utc_date("hour"))
        .withColumn("before", expr("lag(last_point) IGNORE NULLS").over(day_window))
        .withColumns(integrate_segment(col("before"), col("first_point")))
        .withColumn("counted_at", expr("if(opening IS NULL, NULL, hour)"))
        .groupBy("sensor_id", "utc_date")
        .agg(
            expr("sum(coalesce(inner_length, 0) + coalesce(length, 0)) AS covered_ms"),
            expr("sum(coalesce(inner_area, 0) + coalesce(area, 0)) AS watt_ms"),
            expr(
                "max_by(closing, counted_at) - min_by(opening, counted_at) AS energy_counter"
            ),
        )
        .selectExpr(
            "sensor_id",
            "utc_date",
            "covered_ms",
            f"watt_ms / {HOUR // MILLISECOND} / 1000 AS energy_power",
            "try_divide(watt_ms, covered_ms) AS power_weighted",
            "energy_counter",
        )
    )


def _merge_skewed_duplicates(readings: DataFrame, crowded_rows: int) -> DataFrame:
    """Return grid power and counter values, with at most two rows per timestamp in skewed hours.

    These rows hold the timestamp's mean power with its min and max counter. Without this, a stuck
    clock or a burst of redeliveries would send all its rows to the task that sorts that hour.
    Detecting skewed hours costs one scan of the sensor and time columns.
    """
    columns = ["sensor_id", "time", "grid_power", "total_energy"]
    bucket = pmod(
        xxhash64("sensor_id", fixed_bucket("time", HOUR)), lit(_HOUR_HASH_BUCKETS)
    )
    bucketed = readings.withColumn("_cell", bucket)
    bucket_counts = bucketed.groupBy("_cell").count()
    skewed = broadcast_keys_if_small(
        bucket_counts.filter(col("count") > crowded_rows).drop("count")
    )
    if skewed.isEmpty():
        return readings.select(*columns)
    merged = (
        bucketed.join(skewed, "_cell", "left_semi")
        .groupBy("sensor_id", "time")
        .agg(
            avg("grid_power").alias("grid_power"),
            F.min("total_energy").alias("low"),
            F.max("total_energy").alias("high"),
        )
        .withColumn("total_energy", explode(array_distinct(array("low", "high"))))
    )
    non_skewed_rows = bucketed.join(skewed, "_cell", "left_anti")
    return non_skewed_rows.select(*columns).unionByName(merged.select(*columns))
