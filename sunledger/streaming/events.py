"""Streaming jobs that detect events in each sensor's statuses, polls or heartbeats."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from sunledger import defaults
from sunledger.functions.aggregates import max_struct
from sunledger.functions.timestamps import timestamp_literal
from sunledger.operators import polls, presence
from sunledger.operators.joins import join_summary
from sunledger.operators.messages import MESSAGE_ORDER, status_log
from sunledger.operators.timelines import Timeline, get_latest_rows
from sunledger.sources.scratch import cached
from sunledger.streaming.progress import MIN_TIMESTAMP, get_max_timestamp
from sunledger.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    PrepareFn,
    StreamingJob,
)


def availability_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append one alert to `alert_outbox` whenever an inverter goes offline or comes back online."""
    job = StreamingJob(
        "availability_alerts", spark, data_dir, output_dir, restart_dir, pace
    )
    return _run_detector(
        job,
        {"messages": status_log},
        MESSAGE_ORDER,
        lambda statuses: presence.with_alert_text(
            presence.availability_alerts(statuses)
        ),
        "alert_outbox",
    )


def state_changes_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append an inverter's state to `state_changes` when it changes or the logger reconnects."""
    job = StreamingJob("state_changes", spark, data_dir, output_dir, restart_dir, pace)
    inputs = {"polls": polls.polled_states}
    return _run_detector(
        job, inputs, polls.POLL_ORDER, polls.state_changes, "state_changes"
    )


def first_failures_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    n: int = defaults.REPORTED_FAILURES,
) -> DataFrame:
    """Append the first `n` polls of each run of consecutive failures to `reported_failures`."""
    job = StreamingJob("first_failures", spark, data_dir, output_dir, restart_dir, pace)
    return _run_detector(
        job,
        {"polls": polls.poll_outcomes},
        polls.POLL_ORDER,
        lambda outcomes: polls.first_failures(outcomes, n),
        "reported_failures",
        looks_back=n,
    )


def presence_events_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap: timedelta = defaults.KEEPALIVE,
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Append to `presence_events` when a logger's heartbeat session starts or times out.

    The watermark is the latest heartbeat time across all sensors, so a logger that never reconnects
    still times out. `grace` delays the watermark to allow for out-of-order heartbeats. Heartbeats
    older than the watermark go to `late_for_presence_events`.
    """
    job = StreamingJob(
        "presence_events", spark, data_dir, output_dir, restart_dir, pace
    )
    events_table = job.target.table("presence_events")
    late_table = job.target.table("late_for_presence_events")
    # Holds each open session's last heartbeat (flagged `counted`) and those after the watermark.
    state_table = job.restart.table("memory")
    time = col("time")

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        if batch.is_in(state_table):
            return
        prev_watermark = state_table.noted_time("clock", MIN_TIMESTAMP)
        watermark = max(
            prev_watermark, get_max_timestamp(batch_df, "time", minus=grace)
        )
        heartbeats = batch_df.withColumn("counted", lit(False))
        if state_table.exists:
            batch.append(
                late_table, batch_df.filter(time < timestamp_literal(prev_watermark))
            )
            heartbeats = heartbeats.filter(
                time >= timestamp_literal(prev_watermark)
            ).unionByName(state_table.read())
        ready_heartbeats = heartbeats.filter(time <= timestamp_literal(watermark))

        events = presence.presence_events(ready_heartbeats, gap)
        events = events.filter(
            expr("status = 'online'") | (time < timestamp_literal(watermark))
        )
        if state_table.exists:
            events = events.join(
                state_table.read().filter("counted"), ["sensor_id", "time"], "left_anti"
            )
        batch.append(events_table, events)

        open_sessions = (
            ready_heartbeats.filter(time >= timestamp_literal(watermark - gap))
            .groupBy("sensor_id")
            .agg(F.max(time).alias("time"), lit(True).alias("counted"))
        )
        new_state = open_sessions.unionByName(
            heartbeats.filter(time > timestamp_literal(watermark))
        )
        batch.replace(state_table, new_state, notes={"clock": watermark.isoformat()})

    job.run({"heartbeats": lambda heartbeats: heartbeats}, process_batch)
    return events_table.read()


def _run_detector(
    job: StreamingJob,
    inputs: dict[str, PrepareFn],
    timeline: Timeline,
    detect: Callable[[DataFrame], DataFrame],
    table_name: str,
    looks_back: int = 1,
) -> DataFrame:
    """Apply the batch operator `detect` to an ordered stream and append its events to `table_name`.

    The operator has a fixed lookback, so prepending each sensor's last `looks_back` rows to a
    micro-batch gives the same result as running it on the full history. Rows that do not sort after
    this state are late and go to `late_for_<table_name>`.
    """
    events_table = job.target.table(table_name)
    late_table = job.target.table(f"late_for_{table_name}")
    state_table = job.restart.table("memory")

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        # State is committed last, so a retried batch still reads the previous state.
        if batch.is_in(state_table):
            return
        with cached(batch_df) as df:
            if state_table.exists:
                prev_state = state_table.read()
                watermarks = prev_state.groupBy(*timeline.by).agg(
                    max_struct(*timeline.order).alias("mark")
                )
                df = join_summary(df, watermarks, timeline.by, "left")
                in_order = col("mark").isNull() | (
                    struct(*timeline.order) > col("mark")
                )
                batch.append(late_table, df.filter(~in_order).drop("mark"))
                df = df.filter(in_order).drop("mark").unionByName(prev_state)
                events = detect(df)
                new_events = events.join(
                    prev_state, [*timeline.by, *timeline.order], "left_anti"
                )
                batch.append(events_table, new_events.select(*events.columns))
            else:
                batch.append(events_table, detect(df))
            batch.replace(state_table, get_latest_rows(df, timeline, looks_back))

    job.run(inputs, process_batch)
    return events_table.read()
