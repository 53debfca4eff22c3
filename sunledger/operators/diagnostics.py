"""Diagnostics for weak PV strings, grid excursions, insulation faults and stuck loggers."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    median,
    struct,
    unix_date,
    when,
)

from sunledger import defaults
from sunledger.functions.electrical import dc_power
from sunledger.functions.timestamps import DAY, HOUR, utc_date
from sunledger.operators.joins import TimelineSegments, join_summary
from sunledger.operators.medians import WIDE_BINS, exact_median
from sunledger.operators.ranges import filter_time_range
from sunledger.operators.timelines import (
    SKEW_THRESHOLD_ROWS,
    Timeline,
    collapse_runs,
    with_row_number,
)
from sunledger.sources.scratch import materialize

# The allowed range of each grid measure: 230 V within 10 percent and 50 Hz within 1 percent.
GRID_LIMITS = {"grid_voltage": (207.0, 253.0), "frequency": (49.5, 50.5)}


def with_inverter_type(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add `inverter_type` to the readings, dropping those from unregistered sensors."""
    return readings.join(
        sensors.selectExpr("id AS sensor_id", "inverter_type"), "sensor_id"
    )


def efficiency_curve(
    readings: DataFrame, sensors: DataFrame, step_w: int = 250
) -> DataFrame:
    """Compute conversion efficiency per inverter type and DC load bin."""
    group_cols = ["inverter_type", "dc_from"]
    # Efficiency has two decimals, so pre-aggregating by value greatly reduces the median's input.
    counts = materialize(
        with_inverter_type(readings, sensors)
        .withColumn("dc", dc_power())
        .filter("dc > 0 AND grid_power IS NOT NULL")
        .withColumn("dc_from", expr(f"floor(dc) div {step_w} * {step_w}"))
        .groupBy(*group_cols, "efficiency")
        .agg(
            count("*").alias("n"),
            F.sum("grid_power").alias("ac"),
            F.sum("dc").alias("dc"),
        )
    )
    totals = counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_readings"),
        expr("100 * sum(ac) / sum(dc) AS efficiency_weighted"),
    )
    medians = exact_median(
        counts, group_cols, "efficiency", "efficiency_median", weight="n"
    )
    return join_summary(totals, medians, group_cols, "left")


def string_imbalance(readings: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Compute the first PV string's daily share of DC power and flag any underperforming string.

    The baseline is the sensor's own median daily share, so strings of unequal size and an unused
    second string are not flagged.
    """
    baseline_share = median("share_p1").over(Window.partitionBy("sensor_id"))
    deviation = expr("share_p1 - usual_share")
    return (
        readings.filter("power_p1 >= 0 AND power_p2 >= 0")
        .filter(dc_power() > 0)
        .groupBy("sensor_id", utc_date("time").alias("utc_date"))
        .agg((F.sum("power_p1") / F.sum(dc_power())).alias("share_p1"))
        .withColumn("usual_share", baseline_share)
        .withColumn(
            "weak_string",
            when(deviation > tolerance, "p2").when(deviation < -tolerance, "p1"),
        )
    )


def grid_excursions(
    readings: DataFrame,
    limits: Mapping[str, tuple[float, float]] = GRID_LIMITS,
    max_gap: timedelta = HOUR,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Find episodes in which a measure stayed above, or stayed below, its allowed range."""
    out_of_range = {
        name: ~col(name).between(*bounds) for name, bounds in limits.items()
    }
    # In-range values only separate out-of-range ones, so one per segment is enough. If two
    # out-of-range values are at most an hour apart, a value between them shares an hour with one.
    segments = TimelineSegments(readings.filter(reduce(or_, out_of_range.values())))
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            when(out_of_range[name], col(name))
            .when(~out_of_range[name], low)
            .alias("value"),
            when(col(name) < low, "low").when(col(name) > high, "high").alias("side"),
        )
        for name, (low, high) in limits.items()
    ]
    points = materialize(
        segments.label(readings, quiet_hours=max_gap > HOUR)
        .select("sensor_id", "stretch", "time", inline(array(*measure_structs)))
        .filter("value IS NOT NULL")
        .groupBy("sensor_id", "stretch", "measure", "value", "side")
        .agg(F.min("time").alias("time"))
        .withColumn("outward", expr("if(side = 'low', -value, value)"))
    )
    timeline = Timeline(by=["sensor_id", "measure"], ties=["value"]).fitted(
        points, crowded_rows
    )
    runs = collapse_runs(points, timeline, ["side"], max_gap, highest=["outward"])
    return with_row_number(
        runs.filter("side IS NOT NULL"), timeline, "episode_no"
    ).selectExpr(
        "sensor_id",
        "measure",
        "episode_no",
        "side",
        "time AS started_at",
        "ended_at",
        "n_rows AS n_points",
        "if(side = 'low', -outward, outward) AS extreme",
    )


def insulation_trend(
    readings: DataFrame,
    now: datetime,
    lookback: timedelta = defaults.READINGS_RETENTION,
) -> DataFrame:
    """Compute each sensor's insulation resistance level and its slope in megaohms per day.

    The daily level is the median, and the slope is the median over all pairs of days (Theil-Sen),
    making them robust to a wet morning or one rainy day. `lookback` bounds each row's `days` array.
    """
    day_key = ["sensor_id", "day_no"]
    values = (
        filter_time_range(readings, now - lookback, now)
        .filter("r_iso IS NOT NULL")
        .select("sensor_id", unix_date(utc_date("time")).alias("day_no"), "r_iso")
    )
    slopes = """array_sort(flatten(transform(days, (later, i) -> transform(slice(days, 1, i),
        earlier -> (later.level - earlier.level) / (later.day_no - earlier.day_no)))))"""
    min_resistance = values.groupBy("sensor_id").agg(F.min("r_iso").alias("r_iso_min"))
    return (
        exact_median(values, day_key, "r_iso", "level", WIDE_BINS)
        .groupBy("sensor_id")
        .agg(expr("sort_array(collect_list(struct(day_no, level))) AS days"))
        .withColumn("slopes", expr(slopes))
        .join(min_resistance, "sensor_id")
        .selectExpr(
            "sensor_id",
            "bigint(size(days)) AS n_days",
            "element_at(days, -1).level AS level_last",
            "r_iso_min",
            """(get(slopes, int((size(slopes) - 1) / 2)) + get(slopes, int(size(slopes) / 2))) / 2
               AS slope""",
        )
    )


def stuck_readings(readings: DataFrame, min_points: int = 5) -> DataFrame:
    """Find runs in which the counter, grid power and grid voltage all stayed constant."""
    measures = ["total_energy", "grid_power", "grid_voltage"]
    points = readings.select("sensor_id", "time", *measures).dropna()
    timeline = Timeline(ties=measures, slice_width=DAY).fitted(readings)
    return collapse_runs(
        points, timeline, measures, min_rows=min_points, distinct=True
    ).selectExpr(
        "sensor_id", "time AS started_at", "ended_at", "n_rows AS n_points", *measures
    )
