"""Inverter and logger reports built from the poll, message and heartbeat logs.

Decoded messages are materialized before ordering, because ordering scans them twice.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sunledger import defaults
from sunledger.defaults import NOW
from sunledger.functions.timestamps import DAY, as_utc
from sunledger.operators import messages, polls, presence, register, states
from sunledger.operators.ranges import filter_time_range
from sunledger.sources.scratch import materialize
from sunledger.sources.warehouse import load


def gate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each poll and return its outcome, any failed read and its conversion efficiency."""
    return polls.validate_polls(load(spark, data_dir, "polls"))


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls at which an inverter's state changed or its logger had reconnected."""
    polls_df = load(spark, data_dir, "polls")
    return polls.state_changes(
        polls.polled_states(polls_df), polls.POLL_ORDER.fitted(polls_df)
    )


def first_failures(
    spark: SparkSession, data_dir: str, max_failures: int = defaults.REPORTED_FAILURES
) -> DataFrame:
    """Return the first polls of each failure streak, so overnight failures don't flood the log."""
    return polls.first_failures(
        polls.poll_outcomes(load(spark, data_dir, "polls")), max_failures
    )


def poll_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize read error frequency by inverter type, firmware and error class."""
    return polls.poll_error_summary(
        load(spark, data_dir, "polls"), load(spark, data_dir, "sensors")
    )


def message_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily message volume by sender and topic type."""
    return messages.message_traffic(load(spark, data_dir, "messages"))


def presence_events(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    gap: timedelta = defaults.KEEPALIVE,
) -> DataFrame:
    """Derive each logger's online and offline events from gaps between its heartbeats."""
    heartbeats = filter_time_range(load(spark, data_dir, "heartbeats"), None, now)
    return filter_time_range(presence.presence_events(heartbeats, gap), None, now)


def availability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the availability alert stream in batch from the stored message log."""
    return presence.with_alert_text(
        presence.availability_alerts(_load_statuses(spark, data_dir))
    )


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outage with its duration and the energy counter increase across it."""
    return presence.outage_intervals(
        _load_statuses(spark, data_dir), load(spark, data_dir, "readings")
    )


def daily_availability(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = defaults.DAILY_CHART_RANGE,
) -> DataFrame:
    """Compute each inverter's uptime fraction for each completed day in the lookback window."""
    today = as_utc(now).date()
    return presence.daily_availability(
        _load_statuses(spark, data_dir), today - lookback, today - DAY
    )


def concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrently offline inverters per region to identify shared faults."""
    return presence.concurrent_outages(
        _load_statuses(spark, data_dir), load(spark, data_dir, "sensors")
    )


def state_durations(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute episode counts and durations per inverter, state and alarm."""
    messages_df = filter_time_range(
        load(spark, data_dir, "messages"), None, now, "received_at"
    )
    return states.state_durations(
        materialize(messages.extract_state_log(messages_df)), now
    )


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count state and alarm transitions per inverter type."""
    state_log = materialize(
        messages.extract_state_log(load(spark, data_dir, "messages"))
    )
    return states.state_transitions(state_log, load(spark, data_dir, "sensors"))


def power_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power and maximum temperature per inverter and reported state."""
    state_log = messages.extract_state_log(load(spark, data_dir, "messages"))
    return states.power_by_state(load(spark, data_dir, "readings"), state_log)


def identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each inverter's reported firmware and hardware."""
    reports = materialize(
        messages.extract_identity_reports(load(spark, data_dir, "messages"))
    )
    return register.identity_history(reports)


def hardware_swap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensor IDs connected by shared serial numbers, which indicate inverter swaps."""
    sensor_serials = load(spark, data_dir, "sensors").selectExpr(
        "id AS sensor_id", "serial_num"
    )
    for name in ("sensor_submissions", "polls"):
        sensor_serials = sensor_serials.union(
            load(spark, data_dir, name).select("sensor_id", "serial_num")
        )
    return register.hardware_swap_groups(sensor_serials)


def _load_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(messages.status_log(load(spark, data_dir, "messages")))
