"""Test the time-bucketed operators against plain Python reference implementations.

Bucket widths range from about one row per bucket to wider than the bulk of the data.
"""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import count_distinct, expr

from sunledger.operators.timelines import (
    SLICE_COLUMN,
    Timeline,
    detect_changes,
    collapse_runs,
    get_latest_rows,
    with_adjacent_rows,
)
from tests.helpers import assert_same_rows, at, create_dataframe, rows

BUCKET_WIDTHS = [
    timedelta(seconds=1),
    timedelta(seconds=7),
    timedelta(seconds=60),
    timedelta(days=9),
]


@pytest.fixture(scope="module")
def records():
    rng = Random(5)
    random_records = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            at("1970-01-01", seconds=rng.randrange(-150, 150)),
            event_id,
            rng.choice(["a", "a", "a", "a", "b", None]),
        )
        for event_id in range(600)
    ]
    return sorted([*random_records, (4, at("2023-01-01"), 600, None)])


@pytest.fixture(scope="module")
def events(spark, records):
    shuffled = Random(6).sample(records, len(records))
    return create_dataframe(
        spark, "sensor_id BIGINT, time TIMESTAMP, id BIGINT, value STRING", shuffled
    )


@pytest.fixture(scope="module", params=[*BUCKET_WIDTHS, "cut"], ids=str)
def timeline(request, events):
    if request.param != "cut":
        return Timeline(ties=["id"], slice_width=request.param)
    fitted_timeline = Timeline(ties=["id"], slice_width=BUCKET_WIDTHS[-1]).fitted(
        events, crowded_rows=20
    )
    assert fitted_timeline.sliced(events).select(SLICE_COLUMN).distinct().count() > 50
    return fitted_timeline


def group_by_sensor(records):
    return [list(group) for _, group in groupby(records, key=lambda record: record[0])]


def test_with_adjacent_rows_adds_lag_lead_and_row_number(events, records, timeline):
    offsets = {"far": -3, "near": -1, "ahead": 2}
    result_df = with_adjacent_rows(
        events, timeline, ["id"], offsets, position="position"
    )
    expected = [
        (
            record[2],
            index + 1,
            *(
                group[index + offset][2] if 0 <= index + offset < len(group) else None
                for offset in offsets.values()
            ),
        )
        for group in group_by_sensor(records)
        for index, record in enumerate(group)
    ]
    columns = ["id", "position", *(f"{name}.id AS {name}" for name in offsets)]
    assert_same_rows(rows(result_df.selectExpr(*columns)), expected)


def test_detect_changes_returns_first_row_of_each_run(events, records, timeline):
    result_df = detect_changes(events, timeline, ["value"])
    expected = [
        next(run)
        for _, run in groupby(records, key=lambda record: (record[0], record[3]))
    ]
    assert_same_rows(rows(result_df.drop("previous")), expected)


def test_row_numbers_count_filtered_out_rows(events, records):
    timeline = Timeline(by=(), ties=["id"], slice_width=BUCKET_WIDTHS[2])
    result_df = with_adjacent_rows(
        events, timeline, ["id"], {}, expr("value = 'b'"), "position"
    )
    sorted_records = sorted(records, key=lambda record: record[1:3])
    expected = [
        (record[2], position)
        for position, record in enumerate(sorted_records, 1)
        if record[3] == "b"
    ]
    assert_same_rows(rows(result_df, "id", "position"), expected)


@pytest.mark.parametrize(
    ("max_gap", "min_rows"), [(None, 1), (None, 4), (timedelta(seconds=2), 2)]
)
def test_collapse_runs_respects_max_gap_and_min_rows(
    events, records, timeline, max_gap, min_rows
):
    runs = []
    for record in records:
        previous = runs[-1][-1] if runs else None
        is_same_key = previous and (previous[0], previous[3]) == (record[0], record[3])
        if is_same_key and (max_gap is None or record[1] - previous[1] <= max_gap):
            runs[-1].append(record)
        else:
            runs.append([record])
    expected = [
        (*run[0], run[-1][1], len(run), max(record[2] % 17 for record in run))
        for run in runs
        if len(run) >= min_rows
    ]
    input_df = events.selectExpr("*", "id % 17 AS level")
    result_df = collapse_runs(
        input_df, timeline, ["value"], max_gap, min_rows, highest=["level"]
    )
    assert_same_rows(rows(result_df), expected)


def test_get_latest_rows_returns_last_n_per_sensor(events, records):
    expected = [record for group in group_by_sensor(records) for record in group[-3:]]
    assert_same_rows(rows(get_latest_rows(events, Timeline(ties=["id"]), 3)), expected)


def test_splits_all_buckets_when_many_are_oversized(spark):
    input_df = spark.range(1500 * 100).selectExpr(
        "id % 1500 AS sensor_id", "timestamp_seconds(0) AS time", "id"
    )
    bucketed_df = (
        Timeline(ties=["id"]).fitted(input_df, crowded_rows=20).sliced(input_df)
    )
    counts_df = bucketed_df.groupBy("sensor_id").agg(
        count_distinct(SLICE_COLUMN).alias("parts")
    )
    assert (
        len(bucket_counts := rows(counts_df, "parts")) == 1500
        and bucket_counts[0][0] > 4
    )


def test_collapse_runs_with_distinct_ignores_duplicates(events, timeline):
    duplicated_df = events.union(events).union(events.filter("id % 3 = 0"))
    result_df = collapse_runs(
        duplicated_df, timeline, ["value"], min_rows=3, distinct=True
    )
    assert rows(result_df) == rows(
        collapse_runs(events, timeline, ["value"], min_rows=3)
    )
