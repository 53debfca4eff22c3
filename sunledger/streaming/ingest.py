"""Streaming jobs that decode and ingest the message log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger import defaults
from sunledger.functions.timestamps import DAY, as_utc, floor_to, timestamp_literal
from sunledger.jobs.telemetry import write_classified_messages
from sunledger.jobs.upkeep import reconcile_daily_rollup
from sunledger.operators.ingest import (
    accepted_readings,
    classify_live,
    is_rejected,
    rejected_messages,
)
from sunledger.operators.messages import decode_live, decode_state, valid_states
from sunledger.operators.ranges import filter_time_range
from sunledger.sources.scratch import cached, materialize
from sunledger.sources.tables import Table
from sunledger.streaming.live_rollups import LIVE_POWER_ROLLUP, is_late
from sunledger.streaming.progress import MIN_TIMESTAMP, get_max_timestamp
from sunledger.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, StreamingJob


def ingest_live_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid live messages to `readings` and quarantine the rest in `rejected_messages`.

    The sensor and tariff tables are reloaded for every batch, so changes apply without a restart.
    """
    job = StreamingJob("ingest_live", spark, data_dir, output_dir, restart_dir, pace)
    readings = job.target.table("readings")
    quarantine = job.target.table("rejected_messages")

    def process_batch(batch: MicroBatch, decoded: DataFrame) -> None:
        _append_idempotently(
            batch, _classify_messages(job, decoded), readings, quarantine
        )

    job.run({"messages": decode_live}, process_batch)
    return readings.read().drop("digest", "stored_at", "utc_date")


def messages_to_power_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    through: datetime | None = defaults.NOW,
) -> DataFrame:
    """Run the live pipeline end to end: ingestion, five-minute power rollup and retention for both.

    Maintains `readings`, `rejected_messages` and `live_power_rollup`, and returns the power rollup.
    Retention is driven by `received_at`, so a skewed logger clock cannot expire data. If `through`
    is set, later messages are ignored and retention is applied as of that time at the end. Each day
    is added to `daily_rollup` before its readings expire. Readings for expired dates are dropped.
    """
    job = StreamingJob(
        "messages_to_power", spark, data_dir, output_dir, restart_dir, pace
    )
    table_names = (
        "readings",
        "rejected_messages",
        LIVE_POWER_ROLLUP.name,
        "daily_rollup",
    )
    readings, quarantine, power_rollup, daily_rollup = map(
        job.target.table, table_names
    )

    def apply_retention(now: datetime) -> None:
        reconcile_daily_rollup(
            daily_rollup, readings, now - defaults.READINGS_RETENTION
        )
        readings.expire(now, defaults.READINGS_RETENTION)
        power_rollup.expire(now, defaults.POWER_RETENTION)

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        now = get_max_timestamp(messages, "received_at")
        classified = materialize(_classify_messages(job, decode_live(messages)))
        within_retention = col("time") >= timestamp_literal(
            readings.kept_from or MIN_TIMESTAMP
        )
        _append_idempotently(
            batch,
            classified.filter(is_rejected() | within_retention),
            readings,
            quarantine,
        )
        cutoff = max(
            floor_to(now - defaults.POWER_RETENTION, DAY),
            power_rollup.kept_from or MIN_TIMESTAMP,
        )
        on_time_readings = accepted_readings(classified).filter(
            ~is_late(defaults.POWER_HORIZON)
        )
        LIVE_POWER_ROLLUP.take_in(
            batch, power_rollup, filter_time_range(on_time_readings, cutoff, None)
        )
        apply_retention(now)

    job.run(
        {"messages": lambda df: filter_time_range(df, None, through, "received_at")},
        process_batch,
    )
    if through is not None:
        apply_retention(as_utc(through))
    return LIVE_POWER_ROLLUP.figures(power_rollup)


def ingest_state_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid state messages to `states` and quarantine the rest in `rejected_states`."""
    job = StreamingJob("ingest_state", spark, data_dir, output_dir, restart_dir, pace)
    states = job.target.table("states")
    quarantine = job.target.table("rejected_states")

    def process_batch(batch: MicroBatch, decoded: DataFrame) -> None:
        rejected = decoded.filter("reason IS NOT NULL").selectExpr(
            "message_id",
            "sensor_id",
            "time AS received_at",
            "topic",
            "payload",
            "reason",
        )
        with cached(decoded):
            batch.append(states, valid_states(decoded))
            batch.append(quarantine, rejected)

    job.run({"messages": decode_state}, process_batch)
    return states.read()


def _classify_messages(job: StreamingJob, decoded: DataFrame) -> DataFrame:
    return classify_live(
        decoded, job.source.read("sensors"), job.source.read("tariff_plans")
    )


def _append_idempotently(
    batch: MicroBatch, classified: DataFrame, readings: Table, quarantine: Table
) -> None:
    if not batch.is_in(readings):
        write_classified_messages(classified, readings, quarantine, batch.note)
    # Recover the quarantine write if a previous attempt crashed between the two commits.
    batch.append(quarantine, rejected_messages(classified))
