"""Streaming job that enriches alarms with the preceding readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from sunledger.functions.timestamps import HOUR, timestamp_literal, shift_timestamp
from sunledger.operators.messages import extract_state_log
from sunledger.operators.states import (
    CONTEXT_MEASURES,
    CONTEXT_RANGE,
    CONTEXT_WAIT,
    alarm_context,
    alarms,
    update_alarm_context,
)
from sunledger.sources.scratch import materialize
from sunledger.streaming.progress import MIN_TIMESTAMP, get_max_timestamp
from sunledger.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, StreamingJob


def alarm_context_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    grace_period: timedelta = HOUR,
) -> DataFrame:
    """Write each alarm to `alarm_context` with a summary of its inverter's preceding readings.

    Alarms are written immediately and updated as late readings arrive; Spark's stream-stream join
    would delay them until later data advanced both watermarks. To allow for out-of-order data,
    readings are buffered for future alarms until the message log is `grace_period` past them.

    Both tables are partitioned by hour. Each batch appends to the buffer, reads only the partitions
    preceding its new alarms, and rewrites only the alarm partitions its readings can still affect.
    """
    stream = StreamingJob(
        "alarm_context", spark, data_dir, output_dir, restart_dir, pace
    )
    table = stream.target.table("alarm_context")
    buffer = stream.restart.table("alarm_buffer")

    def process_batch(
        batch: MicroBatch, messages: DataFrame, new_readings: DataFrame
    ) -> None:
        # The buffer is written last, so a replayed batch still sees its previous state.
        if not batch.is_in(table):
            upsert(
                batch, materialize(alarms(extract_state_log(messages))), new_readings
            )
        batch_watermark = get_max_timestamp(messages, "received_at", minus=grace_period)
        watermark = max(buffer.noted_time("clock", MIN_TIMESTAMP), batch_watermark)
        readings_to_buffer = new_readings.filter(
            col("time") >= timestamp_literal(watermark - CONTEXT_RANGE)
        )
        batch.append(buffer, readings_to_buffer, {"clock": watermark.isoformat()})
        buffer.drop(buffer.partitions_before(watermark - CONTEXT_RANGE))
        buffer.delete_retired()

    def upsert(
        batch: MicroBatch, new_alarms: DataFrame, new_readings: DataFrame
    ) -> None:
        readings = new_readings
        if partitions := buffer.partitions_of(
            _span_endpoints(new_alarms, -CONTEXT_RANGE)
        ):
            readings = new_readings.union(buffer.read(partitions).select(*columns))
        enriched = alarm_context(new_alarms, readings)
        if partitions := table.partitions_of(
            _span_endpoints(new_readings, CONTEXT_RANGE)
        ):
            enriched = enriched.unionByName(
                update_alarm_context(table.read(partitions), new_readings)
            )
        batch.replace(table, enriched, partitions)

    columns = ("sensor_id", "time", "stored_at", *CONTEXT_MEASURES)
    is_on_time = col("stored_at") <= shift_timestamp(
        "time", CONTEXT_RANGE + CONTEXT_WAIT
    )
    inputs = {
        "messages": lambda messages: messages,
        "readings": lambda readings: readings.filter(is_on_time).select(*columns),
    }
    stream.run(inputs, process_batch)
    return table.read().drop("utc_date", "utc_hour")


def _span_endpoints(df: DataFrame, offset: timedelta) -> DataFrame:
    """Return each row's `time` and `time + offset` as `time`. The span must be under an hour."""
    return df.select(
        explode(array("time", shift_timestamp("time", offset))).alias("time")
    )
