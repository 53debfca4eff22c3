"""Test that streaming results are independent of micro-batch boundaries, restarts and crashes."""

import json
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sunledger.catalog import entry_points
from sunledger.jobs import upkeep
from sunledger.operators.rollups import daily_rollup
from sunledger.schemas import MEASURES, STATE_COLUMNS
from sunledger.sources.warehouse import Warehouse, load
from sunledger.streaming import events, ingest, readings
from sunledger.streaming.runner import Pace
from tests.helpers import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    crash_on_commit,
    rows,
    run_sql,
    get_reference_sql,
    table,
    untouched,
)

ARRIVAL_ORDER = {
    "messages": ["received_at", "message_id"],
    "readings": ["stored_at"],
    "polls": ["time", "poll_id"],
    "heartbeats": ["time"],
}

# Maps each stream to its input tables and the last table it commits to.
STREAMS = {
    "ingest_live_stream": (["messages"], "rejected_messages"),
    "ingest_state_stream": (["messages"], "rejected_states"),
    "availability_alerts_stream": (["messages"], "memory"),
    "state_changes_stream": (["polls"], "memory"),
    "first_failures_stream": (["polls"], "memory"),
    "presence_events_stream": (["heartbeats"], "memory"),
    "daily_rollup_stream": (["readings"], "late_for_live_daily_rollup"),
    "power_rollup_stream": (["readings"], "late_for_live_power_rollup"),
    "dedupe_readings_stream": (["readings"], "late_for_distinct_readings"),
    "live_panels_stream": (["readings"], "live_panels"),
    "alarm_context_stream": (["messages", "readings"], "alarm_buffer"),
    "messages_to_power_stream": (["messages"], "live_power_rollup"),
}

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NUM_INPUT_FILES = 5


class LandingDirectory:
    """A streaming source directory that receives input one file at a time."""

    def __init__(self, folder, source_dir):
        self.path = str(folder)
        self._source = source_dir
        self._files = 0
        folder.mkdir()
        for table_name in ARRIVAL_ORDER:
            (folder / f"{table_name}.parquet").mkdir()
        for table_name in ("sensors", "tariff_plans"):
            os.symlink(
                f"{source_dir}/{table_name}.parquet", folder / f"{table_name}.parquet"
            )

    def add(self, table_name, arrow_table):
        self._files += 1
        path = Path(self.path, f"{table_name}.parquet", f"{self._files}.parquet")
        pq.write_table(arrow_table, path)
        os.utime(path, (self._files, self._files))

    def add_parts(self, table_name, *parts):
        sort_keys = [(column, "ascending") for column in ARRIVAL_ORDER[table_name]]
        arrow_table = pq.read_table(f"{self._source}/{table_name}.parquet").sort_by(
            sort_keys
        )
        rows_per_file = len(arrow_table) // NUM_INPUT_FILES + 1
        for part in parts:
            self.add(table_name, arrow_table.slice(part * rows_per_file, rows_per_file))


@pytest.fixture
def landing(tmp_path, awkward_dir):
    return LandingDirectory(tmp_path / "landing", awkward_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_across_batches_restarts_and_crash(
    spark, awkward_dir, landing, out, name
):
    stream, (input_tables, last_table) = entry_points()[name], STREAMS[name]

    def run_stream(*parts):
        for table_name in input_tables:
            landing.add_parts(table_name, *parts)
        return stream(spark, landing.path, out, f"{out}-restart", ONE_FILE_PER_BATCH)

    assert run_stream().isEmpty()
    run_stream(0, 1)
    with crash_on_commit(last_table):
        run_stream(2)
    assert_matches_sql(run_stream(3, 4), awkward_dir, get_reference_sql(stream))


@pytest.mark.parametrize("order", [("messages", "readings"), ("readings", "messages")])
def test_alarm_context_waits_for_lagging_stream(
    spark, awkward_dir, landing, out, order
):
    stream = entry_points()["alarm_context_stream"]
    for table_name in order:
        landing.add_parts(table_name, 0, 1)
    for table_name in order:
        landing.add_parts(table_name, 2, 3, 4)
        result_df = stream(spark, landing.path, out, grace=timedelta(0))
    assert_matches_sql(result_df, awkward_dir, get_reference_sql(stream))


def reading(time, sensor_id=1):
    values = {
        "time": at(time),
        "stored_at": at(time),
        "grid_power": 5.0,
        "total_energy": 1.0,
    }
    return {"sensor_id": sensor_id, "plan_id": 1, **values}


def message(message_id, received_at, kind, payload):
    envelope = {
        "message_id": message_id,
        "sensor_id": 1,
        "received_at": at(received_at),
    }
    return {**envelope, "topic": f"pv/{kind}", "payload": json.dumps([payload])}


@pytest.mark.parametrize(
    ("stream", "name"),
    [
        (readings.daily_rollup_stream, "live_daily_rollup"),
        (readings.power_rollup_stream, "live_power_rollup"),
        (readings.live_panels_stream, "live_panels"),
    ],
)
def test_sink_table_is_up_to_date_after_each_batch(spark, landing, out, stream, name):
    for part in (2, 3):
        landing.add_parts("readings", part)
        stream(spark, landing.path, out)
        expected = run_sql(landing.path, get_reference_sql(stream))
        sink_df = (
            Warehouse(spark, out).table(name).read().select(*expected.column_names)
        )
        assert_same_rows(rows(sink_df), rows(expected))


def test_live_panels_ignore_uncommitted_append(spark, out):
    readings_table = Warehouse(spark, out).table("readings")
    readings_table.append(table(spark, "readings", [reading("2023-01-20T08:00")]))
    with crash_on_commit("readings"):
        readings_table.append(
            table(spark, "readings", [reading("2023-01-20T09:00", sensor_id=2)])
        )
    assert rows(readings.live_panels_stream(spark, out, out), "sensor_id") == [(1,)]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("power_rollup_stream", "power_5m", [5.0] * 3),
        ("dedupe_readings_stream", "grid_power", [5.0] * 3),
        ("alarm_context_stream", "n_readings", [1, 1, 2, 2]),
    ],
)
def test_small_batch_writes_only_affected_hour_partition(
    spark, landing, out, name, column, expected
):
    times = ["2023-01-20T08:59", "2023-01-20T09:29:59.999", "2023-01-20T10:00"]
    state = dict.fromkeys(STATE_COLUMNS, "hot")
    alarms = [
        message(message_id, time, "state", state)
        for message_id, time in enumerate(times)
    ]
    landing.add("messages", create_arrow_table("messages", alarms))
    landing.add("readings", create_arrow_table("readings", map(reading, times)))
    entry_points()[name](spark, landing.path, out)

    new_alarm = alarms[1] | {"message_id": 9, "received_at": at("2023-01-20T09:45")}
    landing.add("messages", create_arrow_table("messages", [new_alarm]))
    landing.add("readings", create_arrow_table("readings", [reading(times[1])]))
    with untouched(out, but="utc_hour=9"):
        result_df = entry_points()[name](spark, landing.path, out)
    assert [value for (value,) in rows(result_df, column)] == expected


def test_live_pipeline_permanently_expires_partitions_by_arrival_time(
    spark, landing, out
):
    arrival_and_event_days = [
        (1, 1),
        (1, 30),
        (8, 8),
        (8, 7),
        (12, 12),
        (12, 1),
        (8, 8),
    ]
    for message_id, (arrival_day, event_day) in enumerate(arrival_and_event_days):
        event_time_ms = int(at(f"2023-01-{event_day:02}T08:00").timestamp()) * 1000
        payload = {
            "time": event_time_ms,
            **dict.fromkeys(MEASURES, 1.5),
            "payment": 0.25,
        }
        live_message = message(
            message_id, f"2023-01-{arrival_day:02}T08:00", "live", payload
        )
        landing.add("messages", create_arrow_table("messages", [live_message]))
    ingest.messages_to_power_stream(
        spark, landing.path, out, pace=ONE_FILE_PER_BATCH, through=None
    )

    def get_partition_days(table_name):
        return {
            int(path.name[-2:]) for path in Path(out, table_name).glob("*/utc_date=*")
        }

    assert get_partition_days("readings") == {7, 8, 12, 30}
    assert get_partition_days("live_power_rollup") == {12, 30}
    assert get_partition_days("daily_rollup") == {1}


def test_late_readings_are_routed_to_late_table(spark, awkward_dir, out):
    readings.power_rollup_stream(spark, awkward_dir, out)
    late_df = Warehouse(spark, out).table("late_for_live_power_rollup").read()
    expected_df = load(spark, awkward_dir, "readings").filter(
        "unix_millis(stored_at) - unix_millis(time) > 3 * 3600000"
    )
    assert rows(late_df) == rows(expected_df, *late_df.columns) != []


def test_downstream_streams_consume_ingest_output(spark, landing, out):
    long_horizon = timedelta(days=36_500)
    landing.add_parts("messages", 0, 1)
    ingest.ingest_live_stream(spark, landing.path, out)
    readings.daily_rollup_stream(spark, out, out, horizon=long_horizon)
    landing.add_parts("messages", 2, 3, 4)
    with crash_on_commit("readings"):
        ingest.ingest_live_stream(spark, landing.path, out)
    ingested_df = ingest.ingest_live_stream(spark, landing.path, out)

    result_df = readings.daily_rollup_stream(spark, out, out, horizon=long_horizon)
    assert_same_rows(rows(result_df), rows(daily_rollup(ingested_df)))
    panels_df = readings.live_panels_stream(spark, out, out, now=None)
    latest_times_df = ingested_df.groupBy("sensor_id").agg({"time": "max"})
    assert rows(panels_df, "sensor_id", "time") == rows(latest_times_df)


def test_streams_resume_after_compaction_and_vacuum(spark, landing, out):
    long_horizon = timedelta(days=36_500)
    landing.add_parts("messages", 0, 1, 2)
    ingest.ingest_live_stream(spark, landing.path, out, pace=ONE_FILE_PER_BATCH)
    readings.daily_rollup_stream(spark, out, out, horizon=long_horizon)

    unreferenced_dirs = rows(upkeep.consolidate_tables(spark, out))
    assert {"readings", "rejected_messages"} <= {
        table_name for table_name, _ in unreferenced_dirs
    }
    for _, path in unreferenced_dirs:
        shutil.rmtree(path)
    partition_names = [path.name for path in Path(out, "readings").glob("*/utc_date=*")]
    assert len(partition_names) == len(set(partition_names))

    landing.add_parts("messages", 3, 4)
    expected = rows(daily_rollup(ingest.ingest_live_stream(spark, landing.path, out)))
    for output_dir in (out, f"{out}-newcomer"):
        result_df = readings.daily_rollup_stream(
            spark, out, output_dir, horizon=long_horizon
        )
        assert_same_rows(rows(result_df), expected)


def test_out_of_order_status_is_routed_to_late_table(spark, landing, out):
    for message_id, minute, status in (
        (1, 10, "offline"),
        (2, 5, "online"),
        (3, 20, "online"),
    ):
        record = {
            "message_id": message_id,
            "sensor_id": 1,
            "topic": "pv/status",
            "payload": status,
        }
        arrival = {"received_at": at("2023-01-20", minutes=minute)}
        landing.add("messages", create_arrow_table("messages", [record | arrival]))
    outbox_df = events.availability_alerts_stream(
        spark, landing.path, out, pace=ONE_FILE_PER_BATCH
    )
    assert rows(outbox_df, "message_id", "alarm") == [(1, 1), (3, 0)]
    assert rows(
        Warehouse(spark, out).table("late_for_alert_outbox").read(), "message_id"
    ) == [(2,)]


def test_delayed_heartbeat_within_grace_period_extends_session(spark, landing, out):
    def at_second(offset):
        return at("2023-01-20", seconds=offset)

    for batch in ([(1, 0), (2, 40), (2, 70)], [(1, 50), (1, 10)], [(2, 130), (2, 190)]):
        heartbeats = (
            {"sensor_id": sensor_id, "time": at_second(offset)}
            for sensor_id, offset in batch
        )
        landing.add("heartbeats", create_arrow_table("heartbeats", heartbeats))
    grace = timedelta(seconds=30)
    events_df = events.presence_events_stream(
        spark, landing.path, out, pace=ONE_FILE_PER_BATCH, grace=grace
    )
    expected = [
        (1, at_second(0), "online"),
        (1, at_second(110), "offline"),
        (2, at_second(40), "online"),
    ]
    assert rows(events_df) == expected
    assert rows(Warehouse(spark, out).table("late_for_presence_events").read()) == [
        (1, at_second(10))
    ]


def test_live_panels_reset_daily_energy_on_day_rollover(spark, landing, out):
    for hours, counter in ((8, 10), (16, 15), (32, 16), (33, 18)):
        timestamp = at("2023-01-20", hours=hours)
        record = {
            "sensor_id": 1,
            "time": timestamp,
            "stored_at": timestamp,
            "total_energy": counter,
        }
        landing.add("readings", create_arrow_table("readings", [record]))
    panels_df = readings.live_panels_stream(
        spark, landing.path, out, pace=ONE_FILE_PER_BATCH, now=None
    )
    assert rows(panels_df, "total_energy", "energy_today") == [(18, 2)]


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, awkward_dir, landing, out
):
    landing.add_parts("messages", *range(NUM_INPUT_FILES))
    trigger = Pace(interval=timedelta(milliseconds=200), files_per_batch=3)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.ingest_state_stream, spark, landing.path, out, pace=trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            was_active = query.isActive
            query.stop()
    assert_matches_sql(
        future.result(), awkward_dir, get_reference_sql(ingest.ingest_state_stream)
    )
    assert was_active
