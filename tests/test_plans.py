"""Test physical plan properties that determine whether queries scale to large inputs."""

import re
import sys
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from sunledger.catalog import entry_points
from sunledger.operators.counters import energy_from_power
from sunledger.operators.diagnostics import grid_excursions
from sunledger.operators.joins import join_summary, broadcast_keys_if_small
from sunledger.operators.messages import extract_state_log, status_log
from sunledger.operators.panels import moving_power
from sunledger.operators.presence import outage_intervals
from sunledger.operators.rollups import aggregate_counter_partials
from sunledger.operators.states import alarms
from sunledger.operators.timelines import Timeline, with_row_number
from sunledger.plans import dashboard, devices, earnings, health, rollups
from sunledger.sources.warehouse import Warehouse, load
from tests.helpers import (
    assert_matches_sql,
    at,
    create_dataframe,
    rows,
    setting,
    get_reference_sql,
)

EXACT_QUERIES = {
    name: query
    for name, query in entry_points().items()
    if query.__module__.startswith("sunledger.plans.") and get_reference_sql(query)
}


def get_executed_plan(df: DataFrame) -> str:
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "10000"):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return ten days of skewed readings, half of them from one sensor."""
    return spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS sensor_id",
        "timestamp_millis(id * 4320) AS time",
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, awkward_dir, name
):
    plan = get_executed_plan(EXACT_QUERIES[name](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plan)


def test_panel_prunes_columns_and_pushes_down_time_filters(spark, awkward_dir):
    plan = get_executed_plan(dashboard.energy_today(spark, awkward_dir))
    assert (
        "ReadSchema: struct<time:timestamp,sensor_id:bigint,total_energy:double>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time,.*LessThanOrEqual\(time,", plan
    )


def test_panel_prunes_date_partitions(spark, awkward_dir, out):
    Warehouse(spark, out).table("readings").append(load(spark, awkward_dir, "readings"))
    for path in Path(out).glob("readings/*/utc_date=*/*.parquet"):
        if path.parent.name != "utc_date=2023-01-20":
            # Corrupt the file so the query fails if this partition is scanned.
            path.write_bytes(b"unreadable")
    query = dashboard.energy_today
    assert_matches_sql(query(spark, out), awkward_dir, get_reference_sql(query))


@pytest.mark.parametrize("query", [rollups.daily_rollup, rollups.power_rollup])
def test_readings_are_aggregated_before_any_sort_or_shuffle(spark, awkward_dir, query):
    first_stage = get_executed_plan(query(spark, awkward_dir)).rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_counters_aggregate_to_one_row_per_day_without_precision_loss(spark):
    close_values = [
        1000.001,
        1000.0010000000001,
        1024 - 2**-43,
        1024 + 2**-42,
        1024.0,
        1024.005,
    ]
    values = sorted(
        [
            -sys.float_info.max,
            -3.0,
            -5e-324,
            0.0,
            5e-324,
            *close_values,
            sys.float_info.max,
        ]
    )
    pairs = [
        (low, high)
        for low in [None, *values]
        for high in values
        if low is None or low < high
    ]
    records = [
        (id, at("2023-01-20", milliseconds=millis), value)
        for id, pair in enumerate(pairs)
        for millis in (0, 86_399_999)
        for value in pair[:: 1 if id % 2 else -1]
    ]
    records += [
        (id, at("2023-01-20T12:00"), x) for id in range(len(pairs)) for x in values
    ]
    readings = create_dataframe(
        spark, "sensor_id INT, time TIMESTAMP, total_energy DOUBLE", records
    )
    partials = aggregate_counter_partials(readings, ["sensor_id"])
    endpoints = partials.selectExpr(
        "sensor_id", "opening.total_energy low", "closing.total_energy high"
    )
    assert [row[1:] for row in rows(endpoints)] == pairs


def test_daily_series_prunes_ledger_partitions(spark, awkward_dir, out):
    for name in ("readings", "archive_days", "tariff_plans"):
        Warehouse(spark, out).table(name).append(load(spark, awkward_dir, name))
    plan = get_executed_plan(dashboard.daily_series(spark, out, span=timedelta(days=2)))
    filters = re.findall(
        r"PartitionFilters: \[(.+?)\]", plan.replace("PartitionFilters: []", "")
    )
    date_filters, year_filters = (
        [expr for expr in filters if name in expr] for name in ("utc_date", "utc_year")
    )
    assert (
        len(date_filters) == 1
        and ">= 2023-01-19" in date_filters[0]
        and "<= 2023-01-21" in date_filters[0]
    )
    assert len(year_filters) == 2 and all(">= 2023" in expr for expr in year_filters)


def test_counts_do_not_shuffle_payloads_or_repeated_readings(spark, awkward_dir):
    traffic_plan = get_executed_plan(devices.message_traffic(spark, awkward_dir))
    assert not re.search(r"hashpartitioning\(.*, payload#", traffic_plan)
    stuck_readings_plan = get_executed_plan(health.stuck_readings(spark, awkward_dir))
    assert not re.search(r"hashpartitioning\(.*, time#", stuck_readings_plan)


def test_power_integration_shuffles_and_sorts_readings_once(spark, awkward_dir):
    _daily_stage, hourly_stage, *scans = get_executed_plan(
        health.energy_from_power(spark, awkward_dir)
    ).split("Exchange")
    assert len(scans) == 1
    assert hourly_stage.count("Sort [") == 1 and "HashAggregate" not in hourly_stage


def test_duplicate_timestamps_are_aggregated_before_hourly_repartition(
    spark, monkeypatch
):
    duplicates = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "1 AS sensor_id",
        "timestamp_seconds(if(id = 0, 3600, 0)) AS time",
        "1000d AS grid_power",
        "double(200000 - id) AS total_energy",
    )
    shuffled_row_counts = []
    original_repartition = type(duplicates).repartition

    def repartition_spy(df, *keys):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(duplicates), "repartition", repartition_spy)
    assert rows(energy_from_power(duplicates), "energy_power", "energy_counter") == [
        (1, 199_999)
    ]
    assert shuffled_row_counts == [3]


def test_aggregating_duplicates_in_skewed_hours_preserves_energy(spark, awkward_dir):
    result = energy_from_power(load(spark, awkward_dir, "readings"), crowded_rows=8)
    assert "Union" in get_executed_plan(result)
    assert_matches_sql(result, awkward_dir, get_reference_sql(health.energy_from_power))


def test_archived_history_is_priced_without_shuffle(spark, awkward_dir):
    plan = get_executed_plan(earnings.daily_ledger(spark, awkward_dir))
    archive_branch = plan.partition("archive_days.parquet")[0]
    assert (
        "BroadcastHashJoin" in archive_branch
        and "hashpartitioning" not in archive_branch
    )


def test_payload_is_parsed_once(spark, awkward_dir):
    result = alarms(extract_state_log(load(spark, awkward_dir, "messages")))
    assert get_executed_plan(result).count("regexp_extract(") == 1


def test_keys_are_broadcast_only_within_row_limit(spark, lopsided):
    keys = spark.range(10).toDF("sensor_id")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        at_limit_plan, over_limit_plan = (
            get_executed_plan(
                lopsided.join(broadcast_keys_if_small(keys, n), "sensor_id")
            )
            for n in (10, 9)
        )
    assert "Broadcast" in at_limit_plan and "Broadcast" not in over_limit_plan


def test_row_numbering_distributes_skewed_sensor_across_tasks(spark, lopsided):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        numbered = with_row_number(lopsided, Timeline(), "position")
        tasks = numbered.withColumn("task", spark_partition_id()).groupBy("task")
        task_stats = rows(
            tasks.agg(count("*").alias("n"), F.max("position")).drop("task")
        )
    assert max(position for _, position in task_stats) == 100_000
    assert max(n for n, _ in task_stats) < 200_000 / 5


def test_moving_power_distributes_duplicates_across_tasks(spark):
    duplicates = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "1 AS sensor_id",
        "timestamp_seconds(0) AS time",
        "2d AS power_p1",
        "3d AS power_p2",
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "64"),
    ):
        smoothed = moving_power(
            duplicates, at("1970-01-01"), at("1970-01-01", minutes=15)
        )
        result = smoothed.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert sorted(result.point_no) == [*range(1, 400_001)]
    assert set(result.pin1) == {2} and set(result.pin2) == {3}
    assert result.task.value_counts().max() < 400_000 / 3


def test_splitting_skewed_hours_preserves_excursions_and_outages(
    spark, awkward_dir, monkeypatch
):
    split_flags, original_sliced = [], Timeline.sliced

    def sliced_spy(timeline, df):
        split_flags.append(timeline.cuts is not None)
        return original_sliced(timeline, df)

    monkeypatch.setattr(Timeline, "sliced", sliced_spy)
    readings = load(spark, awkward_dir, "readings")
    messages = load(spark, awkward_dir, "messages")
    result = grid_excursions(readings, crowded_rows=8)
    assert_matches_sql(result, awkward_dir, get_reference_sql(health.grid_excursions))
    assert split_flags[-2:] == [True, True]
    result = outage_intervals(status_log(messages), readings, crowded_rows=8)
    assert_matches_sql(result, awkward_dir, get_reference_sql(devices.outage_intervals))
    assert split_flags[-2:] == [True, True]


def test_join_summary_uses_adaptive_skew_join(spark, lopsided):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        joined = join_summary(
            lopsided, lopsided.groupBy("sensor_id").count(), ["sensor_id"]
        )
        assert len(joined.toArrow()) == 200_000
    assert "skew=true" in get_executed_plan(joined)
