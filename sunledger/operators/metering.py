"""Convert irregular counter readings to energy per settlement interval."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_millis, unix_millis, when

from sunledger.functions.timestamps import DAY, HOUR, MILLISECOND, millis_between
from sunledger.operators.timelines import Timeline, with_adjacent_rows

INTERVAL = timedelta(minutes=15)
# Gaps up to MAX_USABLE_GAP are interpolated; those up to MAX_MEASURED_GAP count as measured.
MAX_USABLE_GAP = 3 * DAY
MAX_MEASURED_GAP = HOUR


def validated_counters(readings: DataFrame) -> DataFrame:
    """Return the minimum positive `counter` per sensor and timestamp, with a `glitch` flag.

    A glitch is a transient drop: the counter falls below its previous value, and the next reading
    recovers to at least that value.
    """
    positive_readings = readings.filter("total_energy > 0")
    counters = positive_readings.groupBy("sensor_id", "time").agg(
        F.min("total_energy").alias("counter")
    )
    offsets = {"previous": -1, "following": 1}
    is_glitch = (
        "(counter < previous.counter AND following.counter >= previous.counter) IS TRUE"
    )
    with_neighbours = with_adjacent_rows(
        counters, Timeline().fitted(positive_readings), ["counter"], offsets
    )
    return with_neighbours.selectExpr(
        "sensor_id", "time", "counter", f"{is_glitch} AS glitch"
    )


def counter_segments(counters: DataFrame) -> DataFrame:
    """Compute the delta (`growth`) from each non-glitch counter to the next one, at `ended_at`.

    Unusable segments have a `reason` of 'falls' (e.g. a counter reset) or 'too_long'.
    """
    valid_counters = counters.filter("NOT glitch")
    timeline = Timeline().fitted(valid_counters)
    is_too_long = millis_between("time", "ended_at") > MAX_USABLE_GAP // MILLISECOND
    return (
        with_adjacent_rows(valid_counters, timeline, ["time", "counter"], {"next": 1})
        .filter("next IS NOT NULL")
        .selectExpr("*", "next.time AS ended_at", "next.counter - counter AS growth")
        .withColumn(
            "reason", when(col("growth") < 0, "falls").when(is_too_long, "too_long")
        )
        .drop("glitch", "next")
    )


def interval_energy(segments: DataFrame, interval: timedelta = INTERVAL) -> DataFrame:
    """Prorate each usable segment's counter delta across the intervals it overlaps.

    `quality` is 'partial' if the interval is not fully covered, otherwise 'estimated' if any of its
    segments exceeds `MAX_MEASURED_GAP`, otherwise 'measured'. `MAX_USABLE_GAP` bounds the number of
    rows a segment explodes into.
    """
    interval_ms = interval // MILLISECOND
    quality_sql = f"""CASE WHEN sum(overlap) < {interval_ms} THEN 'partial'
                       WHEN max(until - since) > {MAX_MEASURED_GAP // MILLISECOND} THEN 'estimated'
                       ELSE 'measured' END"""
    starts_sql = (
        f"sequence(since - pmod(since, {interval_ms}), until - 1, {interval_ms})"
    )
    return (
        segments.filter("reason IS NULL")
        .withColumns({"since": unix_millis("time"), "until": unix_millis("ended_at")})
        .selectExpr("*", f"explode({starts_sql}) AS start")
        .selectExpr(
            "*",
            f"least(until, start + {interval_ms}) - greatest(since, start) AS overlap",
        )
        .groupBy("sensor_id", timestamp_millis("start").alias("interval_start"))
        .agg(
            expr("sum(growth * overlap / (until - since)) AS energy"),
            F.sum("overlap").alias("covered_ms"),
            expr(quality_sql).alias("quality"),
        )
    )
