"""Skew-aware joins and join types that Spark does not provide."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    lit,
    shiftright,
    struct,
    unix_millis,
)

from sunledger.functions.timestamps import MILLISECOND
from sunledger.operators.timelines import SLICE_COLUMN, Timeline
from sunledger.schemas import SENSOR_KEY
from sunledger.sources.scratch import materialize

# Tens of megabytes, assuming rows of a few numbers and short strings.
MAX_BROADCAST_KEYS = 1_000_000


def broadcast_keys_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Materialize join keys and add a broadcast hint if there are at most `max_rows`.

    The keys must have a bounded row size. Broadcasting avoids shuffling the large table they
    filter. Otherwise the join shuffles both sides as usual.
    """
    keys = materialize(keys)
    return broadcast(keys) if keys.count() <= max_rows else keys


def intersect_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct values of `key` that occur in both DataFrames.

    Only keys are shuffled. Spark knows the actual size of the incoming keys and of the result, so
    it need not shuffle the existing table for a small load, or the incoming rows for a small overlap.
    """
    incoming_keys = materialize(incoming.select(*key).distinct())
    return materialize(
        existing.select(*key).join(incoming_keys, list(key), "left_semi").distinct()
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary with one row per group, using null-safe key equality.

    Adaptive execution can split a hot key only if both sides come straight from a shuffle. A plain
    join would reuse the partitioning of the aggregate behind `summary` and lose that ability. The
    null-safe condition hashes differently, which forces a new shuffle of the small side.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined = df.join(summary.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


class TimelineSegments:
    """Splits each timeline into segments at events identified by key and `time`.

    All rows in a segment have the same ordering relative to every event. They can therefore be
    pre-aggregated before being matched to events, with any of their timestamps as representative.

    Events are indexed by minute in one bitmask per key and hour, which stays small regardless of
    the event count. Within a minute that contains an event, each timestamp is its own segment.
    """

    def __init__(self, events: DataFrame, by: Sequence[str] = SENSOR_KEY):
        self._key = [*by, "_hour"]
        hourly_events = self._placed(events, "time").groupBy(*self._key)
        self._marks = broadcast_keys_if_small(
            hourly_events.agg(bit_or("_minute").alias("_marked"))
        )

    def label(
        self,
        df: DataFrame,
        time_col: str = "time",
        output_col: str = "stretch",
        quiet_hours: bool = True,
    ) -> DataFrame:
        """Add a per-key segment ID as `output_col`. `quiet_hours` keeps hours without events."""
        how = "left" if quiet_hours else "inner"
        prior_event_minutes = "coalesce(bit_count(_marked & (_minute - 1)), 0)"
        segment_id = f"""CASE WHEN _marked & _minute <> 0 THEN 2 * unix_micros(`{time_col}`) + 1
                           ELSE 2 * (60 * _hour + {prior_event_minutes}) END"""
        joined = self._placed(df, time_col).join(self._marks, self._key, how)
        return joined.select(*df.columns, expr(segment_id).alias(output_col))

    @staticmethod
    def _placed(df: DataFrame, time_col: str) -> DataFrame:
        seconds = f"unix_seconds(`{time_col}`)"
        return df.selectExpr(
            "*",
            f"floor({seconds} / 3600) AS _hour",
            f"shiftleft(1L, int(pmod({seconds}, 3600) div 60)) AS _minute",
        )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    timeline: Timeline,
    columns: Sequence[str] = (),
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Join each left row to the nearest right rows with the same key, at any time distance.

    `before` names a struct column for the last right row at or before the left row's time, and
    `after` one for the first at or after it. Each holds the timeline's order columns and
    `columns`, or null if there is no such row.

    Both sides are unioned per time slice, along with the nearest right rows outside that slice,
    which avoids a pairwise join. Both sides are read more than once; materialize costly inputs first.
    """
    slice_key = [*timeline.by, SLICE_COLUMN]
    directions = {before: (F.max, asc), after: (F.min, desc)}
    directions.pop(None, None)

    left = timeline.sliced(left).withColumn("_left", lit(True))
    match_struct = struct(*timeline.order, *columns)
    right = timeline.sliced(right).select(
        *slice_key, timeline.time, *(match_struct.alias(name) for name in directions)
    )
    left_slices = left.select(*slice_key, "_left").distinct()

    # A left slice sorts before its own right-side aggregate, so its frame covers only other slices.
    boundary_rows = (
        right.groupBy(*slice_key)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in directions.items()))
        .unionByName(left_slices, allowMissingColumns=True)
    )
    for name, (agg_fn, sort_fn) in directions.items():
        key_window = Window.partitionBy(*timeline.by).orderBy(
            sort_fn(SLICE_COLUMN), desc("_left")
        )
        boundary_rows = boundary_rows.withColumn(name, agg_fn(name).over(key_window))
    boundary_rows = boundary_rows.filter("_left").drop("_left")

    # Boundary rows have a null time and sort first. The default window frame includes ties.
    merged = left.unionByName(right, allowMissingColumns=True).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    for name, (agg_fn, sort_fn) in directions.items():
        has_time = col(timeline.time).isNotNull()
        slice_window = Window.partitionBy(*slice_key).orderBy(
            has_time, sort_fn(timeline.time)
        )
        merged = merged.withColumn(name, agg_fn(name).over(slice_window))
    return merged.filter("_left").drop("_left", SLICE_COLUMN)


def aggregate_covering_spans(
    points: DataFrame,
    spans: DataFrame,
    aggregates: Mapping[str, Callable[[str], Column]],
    longest: timedelta,
    by: Sequence[str] = SENSOR_KEY,
) -> DataFrame:
    """For each distinct key and `time` of `points`, aggregate the spans that cover that time.

    A span covers `valid_from` to `valid_to` inclusive, at millisecond precision, and must be no
    longer than `longest`. `aggregates` maps its value columns to `F.sum`, `F.min` or `F.max`.

    A range join would pair every point with every span covering it, which is quadratic for a hot
    key. Instead, time is divided into blocks of 1, 2, 4, ... milliseconds. Each span is split at
    its coarsest block boundary into a suffix of one block and a prefix of the next. These are
    combined by running aggregates within each block, and a point probes one block of each size.
    """
    max_level = (longest // MILLISECOND).bit_length()
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]

    timestamps = (
        points.select(*by, "time").distinct().withColumn("_at", unix_millis("time"))
    )
    candidate_blocks = timestamps.selectExpr(
        *by,
        f"explode(array(shiftright(_at, {max_level}) - 1, shiftright(_at, {max_level}))) AS _start",
    )
    spans = (
        spans.filter("valid_from <= valid_to")
        .withColumn("_start", shiftright(unix_millis("valid_from"), max_level))
        .join(
            broadcast_keys_if_small(candidate_blocks.distinct()),
            [*by, "_start"],
            "left_semi",
        )
    )
    segments = TimelineSegments(points, by)
    span_parts = (
        segments.label(
            segments.label(spans, "valid_from", "_opens"), "valid_to", "_closes"
        )
        .groupBy(*by, "_opens", "_closes")
        .agg(
            unix_millis(F.max("valid_from")).alias("_from"),
            unix_millis(F.max("valid_to")).alias("_to"),
            *agg_exprs,
        )
        .withColumn("_level", expr(f"least(length(bin(_from ^ _to)) - 1, {max_level})"))
        .selectExpr("*", "stack(2, 1, _from, -1, _to) AS (_side, _at)")
        .filter("_from < _to OR _side = 1")
        .select(*by, "_level", "_side", "_at", *aggregates)
    )
    # Between the finest and coarsest levels, suffixes lie in even blocks and prefixes in odd ones.
    probes = (
        timestamps.selectExpr("*", f"explode(sequence(0, {max_level})) AS _level")
        .selectExpr("*", "explode(array(1, -1)) AS _side")
        .filter(
            f"_level IN (0, {max_level}) OR (_side = 1) = (shiftright(_at, _level) & 1 = 0)"
        )
    )
    block_window = Window.partitionBy(
        *by, "_level", "_side", expr("shiftright(_at, _level)")
    )
    running_window = block_window.orderBy(expr("_side * _at"))
    return (
        span_parts.unionByName(probes, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .filter("time IS NOT NULL")
        .groupBy(*by, "time")
        .agg(*agg_exprs)
    )
