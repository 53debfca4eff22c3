"""Operators for inverter states, alarms and the readings associated with them."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit

from sunledger.functions.timestamps import (
    HOUR,
    timestamp_literal,
    millis_between,
    shift_timestamp,
)
from sunledger.operators.diagnostics import with_inverter_type
from sunledger.operators.joins import (
    TimelineSegments,
    aggregate_covering_spans,
    asof_join,
    join_summary,
)
from sunledger.operators.messages import MESSAGE_ORDER
from sunledger.operators.ranges import filter_time_range
from sunledger.operators.timelines import (
    detect_changes,
    get_latest_rows,
    with_adjacent_rows,
)
from sunledger.schemas import NO_ALARM
from sunledger.sources.scratch import materialize

# Lookback window for an alarm's context, and the grace period for late-arriving readings.
CONTEXT_RANGE = timedelta(minutes=30)
CONTEXT_WAIT = timedelta(minutes=10)
CONTEXT_MEASURES = ("inverter_temp", "grid_voltage", "r_iso")
ALARM_COLUMNS = ("message_id", "sensor_id", "time", "alarm_state")

_CONDITION_COLUMNS = ("global_state", "alarm_state")
_CONTEXT_AGGREGATES = {
    "n_readings": F.sum,
    "temp_max": F.max,
    "voltage_max": F.max,
    "r_iso_min": F.min,
}


def state_durations(states: DataFrame, now: datetime) -> DataFrame:
    """Compute episode counts and durations per sensor, operating state and alarm, up to `now`."""
    timeline = MESSAGE_ORDER.fitted(states)
    changes = detect_changes(
        filter_time_range(states, None, now), timeline, _CONDITION_COLUMNS
    )
    duration_ms = millis_between(
        "time", coalesce("following.time", timestamp_literal(now))
    )
    return (
        with_adjacent_rows(changes, timeline, ["time"], {"following": 1})
        .groupBy("sensor_id", *_CONDITION_COLUMNS)
        .agg(
            count("*").alias("n_episodes"),
            F.sum(duration_ms).alias("total_ms"),
            F.max(duration_ms).alias("longest_ms"),
        )
    )


def state_transitions(states: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count transitions between (state, alarm) pairs for each registered inverter type."""
    transition_columns = ["from_state", "from_alarm", "to_state", "to_alarm"]
    per_sensor = (
        detect_changes(states, MESSAGE_ORDER.fitted(states), _CONDITION_COLUMNS)
        .filter("previous IS NOT NULL")
        .select("sensor_id", "previous.*", *_CONDITION_COLUMNS)
        .toDF("sensor_id", *transition_columns)
        .groupBy("sensor_id", *transition_columns)
        .agg(count("*").alias("n"))
    )
    return (
        with_inverter_type(per_sensor, sensors)
        .groupBy("inverter_type", *transition_columns)
        .agg(F.sum("n").alias("n_transitions"), count("*").alias("n_sensors"))
    )


def alarm_periods(states: DataFrame, now: datetime) -> DataFrame:
    """Return alarm state changes up to `now`, with `ended_at` set to the sensor's next change."""
    timeline = MESSAGE_ORDER.fitted(states)
    changes = detect_changes(
        filter_time_range(states.select(*ALARM_COLUMNS), None, now),
        timeline,
        ["alarm_state"],
    )
    periods = with_adjacent_rows(changes, timeline, ["time"], {"following": 1})
    return periods.selectExpr(*ALARM_COLUMNS, "following.time AS ended_at")


def power_by_state(readings: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate power and temperature by sensor and the state in effect at each reading."""
    return (
        readings_by_state(readings, states, _CONDITION_COLUMNS)
        .groupBy("sensor_id", *(f"state.{name}" for name in _CONDITION_COLUMNS))
        .agg(
            F.sum("n_readings").alias("n_readings"),
            expr("sum(power_sum) / sum(power_count) AS power_avg"),
            F.max("temp_max").alias("temp_max"),
        )
    )


def readings_by_state(
    readings: DataFrame, states: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute partial aggregates of readings, each within a single hour and `state`.

    `state` holds the `columns` of the state message in effect. Readings between consecutive
    messages are pre-aggregated to reduce the input to the as-of join.
    """
    per_timestamp = replace(MESSAGE_ORDER, by=("sensor_id", "time"))
    states = states.select("sensor_id", *MESSAGE_ORDER.order, *columns)
    states = materialize(get_latest_rows(states, per_timestamp))
    partials = materialize(
        TimelineSegments(states)
        .label(readings)
        .groupBy("sensor_id", "stretch")
        .agg(
            F.min("time").alias("time"),
            count("*").alias("n_readings"),
            F.sum("grid_power").alias("power_sum"),
            count("grid_power").alias("power_count"),
            F.max("inverter_temp").alias("temp_max"),
        )
    )
    hourly_timeline = replace(MESSAGE_ORDER, slice_width=HOUR)
    return asof_join(partials, states, hourly_timeline, columns, before="state")


def alarms(states: DataFrame) -> DataFrame:
    """Return the state messages that report an alarm."""
    return states.filter(col("alarm_state") != NO_ALARM).select(*ALARM_COLUMNS)


def alarm_context(alarm_rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Enrich each alarm with the count and min/max statistics of its inverter's recent readings.

    A reading is included if it was taken within `CONTEXT_RANGE` before the alarm and stored no
    later than `CONTEXT_WAIT` after it.
    """
    spans = readings.select(
        "sensor_id",
        greatest("time", shift_timestamp("stored_at", -CONTEXT_WAIT)).alias(
            "valid_from"
        ),
        shift_timestamp("time", CONTEXT_RANGE).alias("valid_to"),
        lit(1).alias("n_readings"),
        col("inverter_temp").alias("temp_max"),
        col("grid_voltage").alias("voltage_max"),
        col("r_iso").alias("r_iso_min"),
    )
    context = aggregate_covering_spans(
        alarm_rows, spans, _CONTEXT_AGGREGATES, longest=CONTEXT_RANGE
    )
    return join_summary(alarm_rows, context, ["sensor_id", "time"]).fillna(
        0, ["n_readings"]
    )


def update_alarm_context(enriched_alarms: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge additional readings into an existing `alarm_context` result."""
    new_context = alarm_context(enriched_alarms.select(*ALARM_COLUMNS), readings)
    return (
        enriched_alarms.select(*new_context.columns)
        .union(new_context)
        .groupBy(*ALARM_COLUMNS)
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _CONTEXT_AGGREGATES.items())
        )
    )
