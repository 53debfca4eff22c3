"""Check as-of joins, interval joins, medians and connected components against brute force."""

import statistics
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline

from sunledger.functions.aggregates import min_struct, max_struct
from sunledger.operators.components import connected_components
from sunledger.operators.joins import (
    TimelineSegments,
    aggregate_covering_spans,
    asof_join,
    join_summary,
    intersect_keys,
)
from sunledger.operators.medians import exact_median
from sunledger.operators.timelines import Timeline
from tests.helpers import assert_same_rows, at, create_dataframe, rows


def timestamp_from_millis(milliseconds):
    return at("1970-01-01", milliseconds=milliseconds)


@pytest.mark.parametrize("thinned", [False, True])
@pytest.mark.parametrize("width_ms", [1, 16, 10_000])
def test_asof_join_finds_nearest_preceding_and_following_rows(spark, width_ms, thinned):
    rng = Random(width_ms)
    left = [
        (id, rng.randint(1, 4), timestamp_from_millis(rng.randrange(-120, 120)))
        for id in range(150)
    ]
    right = [
        (rng.randint(1, 3), timestamp_from_millis(rng.randrange(-99, 99)), tiebreaker)
        for tiebreaker in range(120)
    ]
    expected = []
    for id, sensor_id, time in left:
        candidates = [row[1:] for row in right if row[0] == sensor_id]
        before = max(
            (row for row in candidates if row[0] <= time), default=(None, None)
        )
        after = min((row for row in candidates if row[0] >= time), default=(None, None))
        expected.append((id, before[1], after[1]))

    left = create_dataframe(spark, "id INT, sensor_id INT, time TIMESTAMP", left)
    right = create_dataframe(spark, "sensor_id INT, time TIMESTAMP, tie INT", right)
    if thinned:
        endpoints = array(min_struct("time", "tie"), max_struct("time", "tie")).alias(
            "ends"
        )
        segments = TimelineSegments(left).label(right).groupBy("sensor_id", "stretch")
        right = segments.agg(endpoints).select("sensor_id", inline("ends"))
    joined = asof_join(
        left,
        right,
        Timeline(ties=["tie"], slice_width=timedelta(milliseconds=width_ms)),
        before="before",
        after="after",
    )
    assert_same_rows(
        rows(joined.selectExpr("id", "before.tie AS b", "after.tie AS a")), expected
    )


def test_rows_in_segment_have_same_order_relative_to_every_event(spark):
    rng = Random(3)

    def sample_timestamp():
        return timestamp_from_millis(
            rng.randrange(-200, 200) * 60_000 + rng.choice([-1, 0, 0, 1, 30_000])
        )

    events = [(rng.randint(1, 2), sample_timestamp()) for _ in range(30)]
    points = [*events, *((rng.randint(1, 3), sample_timestamp()) for _ in range(3000))]
    schema = "sensor_id INT, time TIMESTAMP"
    labelled = TimelineSegments(create_dataframe(spark, schema, events)).label(
        create_dataframe(spark, schema, points)
    )

    orderings_by_segment = defaultdict(set)
    for sensor_id, time, segment in rows(labelled):
        sensor_events = [event for id, event in events if id == sensor_id]
        orderings_by_segment[sensor_id, segment].add(
            tuple((event < time, event == time) for event in sensor_events)
        )
    assert rows(labelled, "sensor_id", "time") == sorted(points)
    assert {len(orderings) for orderings in orderings_by_segment.values()} == {1}
    assert len(orderings_by_segment) < len(points) / 10


def test_intersect_keys_returns_distinct_keys(spark):
    incoming, existing = (
        create_dataframe(spark, "id INT", zip(ids)) for ids in ([1, 2, 2], [2, 2, 3])
    )
    assert rows(intersect_keys(incoming, existing, ["id"])) == [(2,)]


@pytest.mark.parametrize("longest_ms", [1, 31, 32, 100, 10_000_000])
def test_covering_spans_are_each_counted_once(spark, longest_ms):
    rng = Random(longest_ms)
    bound_ms = max(200, 2 * longest_ms)
    points = [
        (rng.randint(1, 3), timestamp_from_millis(rng.randrange(-bound_ms, bound_ms)))
        for _ in range(300)
    ]
    spans = []
    for _ in range(500):
        start = rng.randrange(-bound_ms, bound_ms)
        end = start + rng.choice([-1, 0, longest_ms, rng.randint(0, longest_ms)])
        level = rng.choice([None, rng.random()])
        spans.append(
            (
                rng.randint(1, 2),
                timestamp_from_millis(start),
                timestamp_from_millis(end),
                1,
                level,
            )
        )
    expected = []
    for sensor_id, time in set(points):
        covering = [
            span
            for span in spans
            if span[0] == sensor_id and span[1] <= time <= span[2]
        ]
        levels = [span[4] for span in covering if span[4] is not None]
        expected.append(
            (sensor_id, time, len(covering) or None, max(levels, default=None))
        )

    span_schema = (
        "sensor_id INT, valid_from TIMESTAMP, valid_to TIMESTAMP, n INT, level DOUBLE"
    )
    result = aggregate_covering_spans(
        create_dataframe(spark, "sensor_id INT, time TIMESTAMP", points),
        create_dataframe(spark, span_schema, spans),
        {"n": F.sum, "level": F.max},
        timedelta(milliseconds=longest_ms),
    )
    assert_same_rows(rows(result), expected)


def test_join_summary_is_null_safe(spark):
    items = create_dataframe(
        spark, "kind STRING, id INT", [("a", 1), (None, 2), (None, 3), ("b", 4)]
    )
    counts = items.filter("id < 4").groupBy("kind").count()
    result = join_summary(items, counts, ["kind"], "left")
    assert rows(result, "id", "count") == [(1, 1), (2, 2), (3, 2), (4, None)]


@pytest.mark.parametrize("resolution", [1, 1024])
def test_exact_median(spark, resolution):
    rng = Random(resolution)
    samplers = [
        lambda: rng.gauss(0, 1),
        lambda: rng.choice([-1.0, 0.0, 0.0, 2.0]),
        lambda: 1e12 + rng.random(),
        lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
    ]
    groups = {
        key
        or None: [samplers[key % 4]() for _ in range(rng.choice([1, 2, 3, 4, 50, 501]))]
        for key in range(60)
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = create_dataframe(spark, "key INT, value DOUBLE", [*values, (99, None)])
    medians = dict(rows(exact_median(df, ["key"], "value", "median", resolution)))
    assert medians == {key: statistics.median(group) for key, group in groups.items()}

    counts = df.groupBy("key", "value").count()
    assert (
        dict(rows(exact_median(counts, ["key"], "value", "m", resolution, "count")))
        == medians
    )


def test_long_chain_is_single_connected_component(spark):
    result = connected_components(
        spark.range(300_000).selectExpr("id", "id + 1 AS next")
    )
    assert rows(result.groupBy("component").count()) == [(0, 300_001)]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = Random(2)
    chain = [(node, node + 1) for node in range(-5, 400)]
    star = [(1500, node) for node in range(1000, 2000)]
    random_edges = [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    edges = [*chain, *star, *random_edges, (9000, 9000), (9001, 9002), (9002, 9001)]

    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    expected = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in expected:
                expected[node] = start
                stack += neighbours[node]

    result = connected_components(create_dataframe(spark, "a BIGINT, b BIGINT", edges))
    assert rows(result) == sorted(expected.items())
