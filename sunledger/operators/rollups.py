"""Rollups of raw readings.

Each rollup is a partial aggregation followed by a finalization step. Partial aggregates of
disjoint rows are mergeable, so streams can update a rollup without rescanning old readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from sunledger.functions.numbers import pair_sort_key_sql
from sunledger.functions.timestamps import (
    CALENDAR_UNITS,
    DAY,
    FIVE_MINUTES,
    MILLISECOND,
    calendar_start,
    fixed_bucket,
    local_date,
)
from sunledger.schemas import SENSOR_KEY

# Maps each five-minute rollup column to the measure it averages.
POWER_MEANS = {"power_5m": "grid_power", "power_p1": "power_p1", "power_p2": "power_p2"}

# Partial aggregate columns that a finalized rollup must retain to merge in later readings.
DAY_PARTIAL_COLUMNS = ("opening", "closing", "power_sum", "power_count", "n_readings")
POWER_PARTIAL_COLUMNS = tuple(
    f"{name}_{agg}" for agg in ("sum", "count") for name in POWER_MEANS.values()
)

# Number of encoded counter values that can be packed into a BIGINT with the millisecond of day.
_CODES = 2**36


def daily_rollup(readings: DataFrame, by: Sequence[str] = SENSOR_KEY) -> DataFrame:
    """Aggregate energy, opening counter and grid power per UTC day, sensor and tariff plan.

    Energy is the day's last counter value minus its first. A single reading gives 0, a counter
    reset gives a negative value, and an increase between two days is attributed to neither.
    """
    return finish_days(day_partials(readings, by), by)


def day_partials(readings: DataFrame, by: Sequence[str] = SENSOR_KEY) -> DataFrame:
    return aggregate_counter_partials(
        readings,
        [*by, "plan_id"],
        F.sum("grid_power").alias("power_sum"),
        count("grid_power").alias("power_count"),
        F.max("grid_power").alias("power_max"),
        count("*").alias("n_readings"),
    )


def aggregate_counter_partials(
    readings: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Compute one partial aggregate per key and UTC day (`bucket_1d`).

    `opening` and `closing` hold the `time` and `total_energy` of the first and last reading,
    ordered by those fields with nulls first. Partials can be merged with `min` and `max`.

    Taking the minimum of a struct would force a sort aggregate, at several times the cost of a
    hash aggregate, so time and counter are packed into one numeric sort key. Counters usually
    arrive in hundredths of a kWh, which fit into a BIGINT with the millisecond of day. Other
    values fall back to a slower DECIMAL key.
    """
    millis = f"pmod(unix_millis(time), {DAY // MILLISECOND})"
    hundredths = "rint(total_energy * 100)"
    fits_bigint = f"({hundredths} BETWEEN 0 AND {_CODES - 2} AND {hundredths} / 100 = total_energy)"
    encoded = f"CASE WHEN total_energy IS NULL THEN 0 WHEN {fits_bigint} THEN bigint({hundredths}) + 1 END"
    with_sort_keys = readings.withColumn(
        "_narrow", expr(f"{millis} * {_CODES} + {encoded}")
    ).withColumn(
        "_wide",
        expr(f"if(_narrow IS NULL, {pair_sort_key_sql(millis, 'total_energy')}, NULL)"),
    )
    endpoints, helper_aggs = {}, {}
    for name, agg, combine in (
        ("opening", "min", "least"),
        ("closing", "max", "greatest"),
    ):
        helper_aggs[f"_{agg}"] = f"{agg}(_narrow)"
        helper_aggs[f"_{agg}_time"] = f"{agg}(if(_narrow IS NULL, time, NULL))"
        helper_aggs[f"_{agg}_energy"] = f"{agg}_by(total_energy, _wide)"
        endpoints[name] = expr(f"""{combine}(
                if(_{agg} IS NULL, NULL, struct(
                    timestamp_millis(unix_millis(bucket_1d) + _{agg} div {_CODES}) AS time,
                    (nullif(_{agg} % {_CODES}, 0) - 1) / 100 AS total_energy)),
                if(_{agg}_time IS NULL, NULL, struct(
                    _{agg}_time AS time, _{agg}_energy AS total_energy)))""")
    return (
        with_sort_keys.groupBy(*keys, fixed_bucket("time", DAY).alias("bucket_1d"))
        .agg(*(expr(sql).alias(name) for name, sql in helper_aggs.items()), *aggregates)
        .withColumns(endpoints)
        .drop(*helper_aggs)
    )


def merge_day_partials(
    partials: DataFrame, by: Sequence[str] = SENSOR_KEY
) -> DataFrame:
    return partials.groupBy(*by, "plan_id", "bucket_1d").agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.sum("power_sum").alias("power_sum"),
        F.sum("power_count").alias("power_count"),
        F.max("power_max").alias("power_max"),
        F.sum("n_readings").alias("n_readings"),
    )


def finish_days(
    partials: DataFrame, by: Sequence[str] = SENSOR_KEY, extra: Sequence[str] = ()
) -> DataFrame:
    return partials.selectExpr(
        "bucket_1d",
        *by,
        "plan_id",
        "closing.total_energy - opening.total_energy AS energy_1d",
        "opening.total_energy AS total",
        "power_sum / power_count AS power_avg",
        "power_max",
        *extra,
    )


def power_rollup(readings: DataFrame, by: Sequence[str] = SENSOR_KEY) -> DataFrame:
    """Compute mean grid and string power per sensor and non-empty five-minute bucket."""
    return finish_power(power_partials(readings, by), by)


def power_partials(readings: DataFrame, by: Sequence[str] = SENSOR_KEY) -> DataFrame:
    return readings.groupBy(
        *by, fixed_bucket("time", FIVE_MINUTES).alias("bucket_5m")
    ).agg(
        *(F.sum(measure).alias(f"{measure}_sum") for measure in POWER_MEANS.values()),
        *(count(measure).alias(f"{measure}_count") for measure in POWER_MEANS.values()),
    )


def merge_power_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("sensor_id", "bucket_5m").agg(
        *(F.sum(name).alias(name) for name in POWER_PARTIAL_COLUMNS)
    )


def finish_power(
    partials: DataFrame, by: Sequence[str] = SENSOR_KEY, extra: Sequence[str] = ()
) -> DataFrame:
    means = (
        f"{measure}_sum / {measure}_count AS {name}"
        for name, measure in POWER_MEANS.items()
    )
    return partials.selectExpr(*by, "bucket_5m", *means, *extra)


def fleet_power(readings: DataFrame) -> DataFrame:
    """Aggregate power across all sensors per five-minute bucket.

    The pooled means weight each sensor by its number of readings. `power_total` sums the
    per-sensor means, giving the fleet's total feed-in power.
    """
    pooled_means = (
        expr(f"sum({measure}_sum) / sum({measure}_count) AS {name}")
        for name, measure in POWER_MEANS.items()
    )
    return (
        power_partials(readings)
        .groupBy("bucket_5m")
        .agg(
            *pooled_means,
            expr("sum(grid_power_sum / grid_power_count) AS power_total"),
            count("grid_power_sum").alias("n_sensors"),
        )
    )


def local_calendar_energy(readings: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Compute the counter delta per sensor and local day, month and year in each time zone.

    Readings are pre-aggregated once into intervals that cross no date boundary in any zone. Only
    that small result is then exploded by zone and calendar unit.
    """
    date_columns = {zone: f"date_{index}" for index, zone in enumerate(zones)}
    partials = aggregate_counter_partials(
        readings,
        [
            "sensor_id",
            *(
                local_date("time", zone).alias(name)
                for zone, name in date_columns.items()
            ),
        ],
        count("*").alias("n_readings"),
    )
    periods = [
        struct(
            lit(zone).alias("time_zone"),
            lit(unit).alias("unit"),
            calendar_start(name, unit, zone).alias("period_start"),
        )
        for zone, name in date_columns.items()
        for unit in CALENDAR_UNITS
    ]
    return (
        partials.select("*", inline(array(*periods)))
        .groupBy("time_zone", "unit", "sensor_id", "period_start")
        .agg(
            expr("max(closing).total_energy - min(opening).total_energy AS energy"),
            F.sum("n_readings").alias("n_readings"),
        )
    )
