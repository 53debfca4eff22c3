"""Streaming jobs that aggregate and deduplicate readings.

Lateness is based on each reading's own ingestion delay (`stored_at` minus `time`) rather than on a
watermark, so results do not depend on micro-batch boundaries.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, unix_seconds, when

from sunledger import defaults
from sunledger.functions.aggregates import min_struct, max_struct
from sunledger.functions.electrical import power_band
from sunledger.functions.timestamps import (
    calendar_bucket,
    timestamp_literal,
    period_start,
)
from sunledger.operators.joins import broadcast_keys_if_small
from sunledger.operators.panels import GAUGE_ORDER
from sunledger.operators.quality import READING_VALUE_COLUMNS
from sunledger.sources.scratch import run_concurrently
from sunledger.streaming.live_rollups import (
    LIVE_DAILY_ROLLUP,
    LIVE_POWER_ROLLUP,
    LiveRollup,
    is_late,
)
from sunledger.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, StreamingJob


def daily_rollup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    horizon: timedelta = defaults.DAILY_HORIZON,
) -> DataFrame:
    """Incrementally update `live_daily_rollup`, including incomplete days.

    Readings delayed by more than `horizon` go to `late_for_live_daily_rollup`.
    """
    job = StreamingJob("daily_rollup", spark, data_dir, output_dir, restart_dir, pace)
    return _maintain_rollup(job, LIVE_DAILY_ROLLUP, horizon)


def power_rollup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    horizon: timedelta = defaults.POWER_HORIZON,
) -> DataFrame:
    """Incrementally update `live_power_rollup`, including incomplete buckets.

    Readings delayed by more than `horizon` go to `late_for_live_power_rollup`.
    """
    job = StreamingJob("power_rollup", spark, data_dir, output_dir, restart_dir, pace)
    return _maintain_rollup(job, LIVE_POWER_ROLLUP, horizon)


def dedupe_readings_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    horizon: timedelta = defaults.DAILY_HORIZON,
) -> DataFrame:
    """Deduplicate readings into `distinct_readings`, keeping the first arrival of each.

    Readings delayed by more than `horizon` go to `late_for_distinct_readings`. Duplicates have the
    same `time`, so each batch reads only the affected hourly partitions and shuffles only the
    stored readings that match its (`sensor_id`, `time`) keys.
    """
    job = StreamingJob(
        "dedupe_readings", spark, data_dir, output_dir, restart_dir, pace
    )
    table = job.target.table("distinct_readings")
    late_table = job.target.table("late_for_distinct_readings")

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        on_time_readings = readings.filter(~is_late(horizon))
        deduped = on_time_readings.groupBy(*READING_VALUE_COLUMNS).agg(
            F.min("stored_at").alias("stored_at")
        )
        if not batch.is_in(table) and (
            affected_partitions := table.partitions_of(on_time_readings)
        ):
            keys = broadcast_keys_if_small(
                on_time_readings.select("sensor_id", "time").distinct()
            )
            existing = (
                table.read(affected_partitions)
                .join(keys, keys.columns, "left_semi")
                .alias("seen")
            )
            join_condition = " AND ".join(
                f"new.{name} <=> seen.{name}" for name in READING_VALUE_COLUMNS
            )
            deduped = deduped.alias("new").join(
                existing, expr(join_condition), "left_anti"
            )
        run_concurrently(
            spark,
            lambda: batch.append(table, deduped),
            lambda: batch.append(late_table, readings.filter(is_late(horizon))),
        )

    job.run({"readings": lambda readings: readings}, process_batch)
    return table.read().drop("utc_date", "utc_hour")


def live_panels_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    now: datetime | None = defaults.NOW,
    tz: str = "UTC",
) -> DataFrame:
    """Upsert each inverter's latest values and energy for the current day into `live_panels`.

    Readings timestamped after `now` are ignored. For a long-running stream, set `now` to None:
    readings timestamped after their own `stored_at` are then ignored, and energy covers the
    sensor's latest day. Days start at midnight in `tz`. The stored table also holds each sensor's
    first reading of that day in `opening`.
    """
    job = StreamingJob("live_panels", spark, data_dir, output_dir, restart_dir, pace)
    table = job.target.table("live_panels")
    time = col("time")
    day_start = calendar_bucket(time, "day", tz)
    today_start = (
        day_start if now is None else timestamp_literal(period_start(now, "day", tz))
    )
    # Sort by day descending so that the opening reading resets when a new day starts.
    day_desc = (-unix_seconds(day_start)).alias("age")
    opening_reading = min_struct(day_desc, time, "total_energy", where=time > day_start)
    energy_today = when(
        col("opening.time") > today_start, expr("total_energy - opening.total_energy")
    )

    def prepare_readings(readings: DataFrame) -> DataFrame:
        cutoff = col("stored_at") if now is None else timestamp_literal(now)
        return readings.filter(time <= cutoff).select("sensor_id", *GAUGE_ORDER)

    def upsert(batch: MicroBatch, readings: DataFrame) -> None:
        boundary_readings = readings.groupBy("sensor_id").agg(
            max_struct(*GAUGE_ORDER).alias("newest"), opening_reading.alias("opening")
        )
        if not batch.is_in(table) and table.exists:
            existing = table.read().select("sensor_id", struct(*GAUGE_ORDER), "opening")
            merge_exprs = F.max("newest").alias("newest"), F.min("opening").alias(
                "opening"
            )
            boundary_readings = (
                boundary_readings.union(existing).groupBy("sensor_id").agg(*merge_exprs)
            )
        panels = boundary_readings.select("sensor_id", "newest.*", "opening").select(
            "sensor_id",
            *GAUGE_ORDER,
            power_band(col("grid_power")).alias("band"),
            energy_today.alias("energy_today"),
            "opening",
        )
        batch.replace(table, panels)

    job.run({"readings": prepare_readings}, upsert)
    return table.read().drop("opening")


def _maintain_rollup(
    job: StreamingJob, rollup: LiveRollup, horizon: timedelta
) -> DataFrame:
    table = job.target.table(rollup.name)
    late_table = job.target.table(f"late_for_{rollup.name}")

    def upsert(batch: MicroBatch, readings: DataFrame) -> None:
        run_concurrently(
            job.spark,
            lambda: rollup.take_in(batch, table, readings.filter(~is_late(horizon))),
            lambda: batch.append(late_table, readings.filter(is_late(horizon))),
        )

    columns = ("time", "sensor_id", "plan_id", *rollup.measures, "stored_at")
    job.run({"readings": lambda readings: readings.select(*columns)}, upsert)
    return rollup.figures(table)
