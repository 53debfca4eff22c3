"""Track logger connectivity: presence, alerts, outages and availability."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_millis,
)

from sunledger import defaults
from sunledger.functions.timestamps import (
    DAY,
    FIVE_MINUTES,
    MILLISECOND,
    fixed_bucket,
    format_iso_seconds,
    millis_between,
    utc_date,
)
from sunledger.operators.joins import TimelineSegments, asof_join, join_summary
from sunledger.operators.messages import MESSAGE_ORDER
from sunledger.operators.rollups import aggregate_counter_partials
from sunledger.operators.timelines import (
    SKEW_THRESHOLD_ROWS,
    Timeline,
    detect_changes,
    with_adjacent_rows,
)
from sunledger.sources.scratch import materialize


def presence_events(
    heartbeats: DataFrame, timeout: timedelta = defaults.KEEPALIVE
) -> DataFrame:
    """Emit 'online' at each session's first heartbeat and 'offline' at `timeout` after its last.

    A gap longer than `timeout` ends a session. 'offline' events may lie in the future, so the
    caller decides which have occurred. No session can end inside a bucket of width `timeout`, so
    heartbeats are pre-aggregated to the first and last per bucket, however many a sensor sends.
    """
    timeout_ms = timeout // MILLISECOND
    buckets = heartbeats.groupBy(
        "sensor_id", fixed_bucket("time", timeout).alias("bucket")
    ).agg(
        unix_millis(F.min("time")).alias("first_ms"),
        unix_millis(F.max("time")).alias("last_ms"),
    )
    is_session_start = (
        f"(previous IS NULL OR first_ms - previous.last_ms > {timeout_ms})"
    )
    is_session_end = (
        f"(following IS NULL OR following.first_ms - last_ms > {timeout_ms})"
    )
    boundaries = with_adjacent_rows(
        buckets,
        Timeline(time="bucket", slice_width=DAY),
        ["first_ms", "last_ms"],
        {"previous": -1, "following": 1},
        keep=expr(f"{is_session_start} OR {is_session_end}"),
    )
    events_sql = f"stack(2, {is_session_start}, first_ms, 'online', {is_session_end}, last_ms + {timeout_ms}, 'offline')"
    return (
        boundaries.selectExpr("sensor_id", f"{events_sql} AS (happens, at_ms, status)")
        .filter("happens")
        .selectExpr("sensor_id", "timestamp_millis(at_ms) AS time", "status")
    )


def availability_alerts(statuses: DataFrame) -> DataFrame:
    """Return the statuses that toggle a sensor's `alarm`: 1 on going offline, 0 on recovery.

    The alarm is initially clear, so each sensor's alerts alternate, starting with 'offline'.
    """
    return _detect_alerts(statuses, MESSAGE_ORDER.fitted(statuses))


def with_alert_text(alerts: DataFrame, label: str = "Inverter") -> DataFrame:
    """Add the `subject`, `body` and `priority` of each alert's notification email."""
    subject_parts = [lit(label), col("sensor_id").cast("string"), lit("is"), "status"]
    event_name = expr("if(alarm = 1, 'Offline', 'Online')")
    return alerts.withColumns(
        {
            "subject": concat_ws(" ", *subject_parts),
            "body": concat(event_name, lit(" event at "), format_iso_seconds("time")),
            "priority": lit("high"),
        }
    )


def outages(statuses: DataFrame) -> DataFrame:
    """Pair each 'offline' alert with the next 'online'. Ongoing outages have a null `ended_at`."""
    order = MESSAGE_ORDER.fitted(statuses)
    offline_alerts = with_adjacent_rows(
        _detect_alerts(statuses, order),
        order,
        ["time"],
        {"following": 1},
        keep=expr("alarm = 1"),
    )
    return offline_alerts.selectExpr(
        "message_id", "sensor_id", "time AS started_at", "following.time AS ended_at"
    )


def outage_intervals(
    statuses: DataFrame, readings: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return outages with their duration and the counter delta between the surrounding readings."""
    intervals = materialize(outages(statuses))
    boundaries = intervals.selectExpr(
        "sensor_id", "explode(array(started_at, ended_at)) AS time"
    )
    boundaries = boundaries.filter("time IS NOT NULL").distinct()
    # Between two outage boundaries, only the first and last readings can match in the as-of join.
    segmented = TimelineSegments(boundaries).label(
        readings.filter("total_energy IS NOT NULL")
    )
    counters = materialize(
        aggregate_counter_partials(segmented, ["sensor_id", "stretch"])
    ).selectExpr("sensor_id", "inline(array(opening, closing))")
    # Each side now has at most a few rows per timestamp, so splitting by time alone resolves skew.
    timeline = Timeline().fitted(
        boundaries.union(counters.drop("total_energy")), crowded_rows
    )
    timeline = replace(timeline, ties=["total_energy"])
    nearest_readings = materialize(
        asof_join(boundaries, counters, timeline, before="before", after="after")
    )
    for boundary_col, direction in (("started_at", "before"), ("ended_at", "after")):
        boundary_counters = nearest_readings.selectExpr(
            "sensor_id",
            f"time AS {boundary_col}",
            f"{direction}.total_energy AS counter_{direction}",
        )
        intervals = join_summary(
            intervals, boundary_counters, ["sensor_id", boundary_col], "left"
        )
    return intervals.select(
        *("message_id", "sensor_id", "started_at", "ended_at"),
        millis_between("started_at", "ended_at").alias("duration_ms"),
        *("counter_before", "counter_after"),
        expr("counter_after - counter_before AS energy"),
    )


def daily_availability(
    statuses: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Compute daily downtime, outages started and availability for each sensor in `statuses`.

    Outage starts and ends need not be paired. Going offline adds the rest of that day and all later
    days to the downtime, and recovery subtracts them, so daily sums and a running total suffice.
    """
    day_ms = DAY // MILLISECOND
    clamped_date = greatest(lit(first_date - DAY), least(lit(last_date + DAY), "date"))
    ms_until_midnight = day_ms - pmod(unix_millis("time"), lit(day_ms))
    daily_changes = (
        _alarm_steps(statuses, MESSAGE_ORDER.fitted(statuses))
        .withColumn("date", utc_date("time"))
        .groupBy("sensor_id", clamped_date.alias("utc_date"))
        .agg(
            F.sum("step").alias("net"),
            F.sum(col("step") * ms_until_midnight).alias("added_ms"),
            expr("count_if(step > 0) AS n_outages"),
        )
    )
    date_spine = (
        statuses.select("sensor_id")
        .distinct()
        .withColumn("utc_date", explode(sequence(lit(first_date), lit(last_date))))
    )
    cumulative_window = Window.partitionBy("sensor_id").orderBy("utc_date")
    offline_at_midnight = F.sum("net").over(cumulative_window) - col("net")
    return (
        date_spine.join(daily_changes, ["sensor_id", "utc_date"], "full")
        .fillna(0, ["net", "added_ms", "n_outages"])
        .withColumn("offline_ms", offline_at_midnight * day_ms + col("added_ms"))
        .filter(col("utc_date").between(first_date, last_date))
        .selectExpr(
            "sensor_id",
            "utc_date",
            "offline_ms",
            "n_outages",
            f"1 - offline_ms / {day_ms} AS availability",
        )
    )


def concurrent_outages(statuses: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count offline sensors per grid standard at the end of each five-minute bucket with an alert.

    `n_sensors` is the number of sensors registered on that grid. Alerts are pre-aggregated per
    bucket, so the running total's window is bounded by the time range even for a large region.
    """
    regions = sensors.filter("grid_standard IS NOT NULL")
    sensor_counts = regions.groupBy("grid_standard").agg(count("*").alias("n_sensors"))
    cumulative_window = Window.partitionBy("grid_standard").orderBy("bucket_5m")
    return (
        availability_alerts(statuses)
        .join(regions.selectExpr("id AS sensor_id", "grid_standard"), "sensor_id")
        .groupBy("grid_standard", fixed_bucket("time", FIVE_MINUTES).alias("bucket_5m"))
        .agg(F.sum("alarm").alias("n_lost"), expr("sum(1 - alarm) AS n_back"))
        .withColumn("n_offline", expr("sum(n_lost - n_back)").over(cumulative_window))
        .join(sensor_counts, "grid_standard")
        .withColumn("offline_share", expr("n_offline / n_sensors"))
    )


def _detect_alerts(statuses: DataFrame, order: Timeline) -> DataFrame:
    return (
        _alarm_steps(statuses, order)
        .filter("step <> 0")
        .selectExpr(
            "message_id", "sensor_id", "time", "status", "int(step > 0) AS alarm"
        )
    )


def _alarm_steps(statuses: DataFrame, order: Timeline) -> DataFrame:
    """Return status changes with a `step` of 1 on going offline, -1 on recovery, otherwise 0."""
    return detect_changes(statuses, order, ["status"]).withColumn(
        "step", expr("int(status = 'offline') - int(previous.status <=> 'offline')")
    )
