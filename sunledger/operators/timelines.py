"""Order-dependent operators that handle data skew, such as one sensor having most of the rows.

A window partitioned by sensor would sort all of a sensor's rows in one task. These operators
split each timeline into time slices and run in two passes. The first processes each slice
independently, resolving all rows except those at slice boundaries. The second brings a timeline's
boundary rows (a few per slice, regardless of its size) into one partition, while interior rows
stay partitioned by slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    get,
    lag,
    lead,
    least,
    lit,
    rand,
    size,
    sort_array,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from sunledger.functions.timestamps import (
    HOUR,
    MILLISECOND,
    fixed_bucket,
    millis_between,
)
from sunledger.schemas import SENSOR_KEY
from sunledger.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# A slice with more rows than this is considered skewed.
SKEW_THRESHOLD_ROWS = 100_000

# Approximate cap on split points for a skewed slice, which gets about four per
# `SKEW_THRESHOLD_ROWS` rows.
_SPLIT_POINTS_PER_SLICE = 8192
# Multiplier for slice ids, which leaves room for sub-slice ids between them.
_MAX_PARTS = 2 * _SPLIT_POINTS_PER_SLICE
# Above this many split points, use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_SPLIT_POINTS = 200_000


@dataclass(frozen=True)
class _SplitPoints:
    """Sorted split points for each skewed slice, keyed by the slice hash `cell`."""

    cell: Column
    place: Column
    by_cell: DataFrame
    most: int

    def passed(self, df: DataFrame) -> DataFrame:
        """Add `_part`, the number of split points at or before each row, using binary search."""
        df = df.withColumns({"_cell": self.cell, "_part": lit(0)})
        df = df.join(self.by_cell, "_cell", "left")
        for bit in reversed(range(self.most.bit_length())):
            candidate = col("_part") + 2**bit
            in_range = get("_cuts", candidate - 1) <= self.place
            df = df.withColumn(
                "_part", when(in_range, candidate).otherwise(col("_part"))
            )
        return df.drop("_cell", "_cuts")


@dataclass(frozen=True)
class Timeline:
    """A row ordering: partitioned by `by`, sorted by `time` and then `ties`, nulls first.

    `slice_width` controls partition granularity. `cuts`, set by `fitted`, holds the split points
    that subdivide skewed slices. Neither affects results.
    """

    by: Sequence[str] = SENSOR_KEY
    time: str = "time"
    ties: Sequence[str] = ()
    slice_width: timedelta = HOUR
    cuts: _SplitPoints | None = None

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.ties)

    def fitted(
        self, df: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
    ) -> Timeline:
        """Return this timeline with randomly sampled split points for the skewed slices in `df`.

        Time slicing alone cannot fix skew from a stuck clock or a burst of redeliveries. Detecting
        skew costs one scan of the key and time columns.
        """
        slice_hash = xxhash64(*self.by, fixed_bucket(self.time, self.slice_width))
        skewed_slices = df.groupBy(slice_hash.alias("_cell")).agg(
            count("*").alias("_rows")
        )
        skewed_slices = skewed_slices.filter(col("_rows") > crowded_rows)
        n_splits = least(4 * col("_rows") / crowded_rows, lit(_SPLIT_POINTS_PER_SLICE))
        if skewed_slices.isEmpty():
            return self
        skewed_slices = materialize(skewed_slices)
        can_broadcast = (
            skewed_slices.agg(F.sum(n_splits)).first()[0] <= _MAX_BROADCAST_SPLIT_POINTS
        )
        maybe_broadcast = broadcast if can_broadcast else lambda table: table
        sort_key = struct(*self.order)
        splits = materialize(
            df.withColumns({"_cell": slice_hash, "_draw": rand(0)})
            .join(maybe_broadcast(skewed_slices), "_cell")
            .filter(col("_draw") * col("_rows") < n_splits)
            .groupBy("_cell")
            .agg(sort_array(collect_set(sort_key)).alias("_cuts"))
        )
        max_splits = splits.agg(F.max(size("_cuts"))).first()[0] or 0
        return replace(
            self,
            cuts=_SplitPoints(
                slice_hash, sort_key, maybe_broadcast(splits), max_splits
            ),
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add a slice id that increases monotonically along each timeline."""
        base_id = unix_millis(fixed_bucket(self.time, self.slice_width)) * _MAX_PARTS
        if self.cuts is None:
            return df.withColumn(SLICE_COLUMN, base_id)
        return (
            self.cuts.passed(df)
            .withColumn(SLICE_COLUMN, base_id + col("_part"))
            .drop("_part")
        )

    def within_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.by, SLICE_COLUMN).orderBy(*self.order)

    def along_edges(self) -> WindowSpec:
        """Return a window that partitions `_edge` rows by key and other rows by key and slice."""
        partition_key = expr(f"CASE WHEN NOT _edge THEN {SLICE_COLUMN} END")
        return Window.partitionBy(*self.by, partition_key).orderBy(*self.order)


def with_adjacent_rows(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    offsets: Mapping[str, int],
    keep: Column | None = None,
    position: str | None = None,
) -> DataFrame:
    """Add lag/lead structs containing the `columns` of adjacent rows.

    `offsets` maps output column names to row offsets: `{"previous": -1, "following": 1}` adds the
    previous and next rows, or null at the ends of the timeline. `keep` filters the result and may
    reference those columns; it is also applied early to reduce the input to the second pass.
    `position` names an optional column holding the 1-based row number before filtering.
    """
    value = struct(*columns)
    slice_window = timeline.within_slices()
    edge_window = timeline.along_edges()
    max_offset = max(map(abs, offsets.values()), default=1)
    is_edge = (
        lag(SLICE_COLUMN, max_offset).over(slice_window).isNull()
        | lead(SLICE_COLUMN, max_offset).over(slice_window).isNull()
    )

    first_pass, second_pass = {"_edge": is_edge}, {}
    for name, offset in offsets.items():
        first_pass[name] = lead(value, offset).over(slice_window)
        second_pass[name] = coalesce(name, lead(value, offset).over(edge_window))
    if position is not None:
        row_number = F.row_number().over(slice_window)
        first_pass["_place"] = row_number
        first_pass["_size"] = when(
            lead(SLICE_COLUMN).over(slice_window).isNull(), row_number
        )
        preceding_window = edge_window.rowsBetween(Window.unboundedPreceding, -1)
        second_pass["_passed"] = F.sum("_size").over(preceding_window)

    df = timeline.sliced(df).withColumns(first_pass)
    if keep is not None:
        df = df.filter(col("_edge") | keep)
    df = df.withColumns(second_pass)
    if position is not None:
        slice_offset = F.max("_passed").over(
            Window.partitionBy(*timeline.by, SLICE_COLUMN)
        )
        df = df.withColumn(position, coalesce(slice_offset, lit(0)) + col("_place"))
    if keep is not None:
        df = df.filter(keep)
    return df.drop(SLICE_COLUMN, "_edge", "_place", "_size", "_passed")


def with_row_number(df: DataFrame, timeline: Timeline, output_column: str) -> DataFrame:
    """Add a 1-based row number within each timeline."""
    return with_adjacent_rows(df, timeline, timeline.order, {}, position=output_column)


def detect_changes(
    df: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Keep each timeline's first row and rows whose `columns` differ from the previous row.

    The `previous` struct holds the previous row's values.
    """
    has_changed = ~col("previous").eqNullSafe(struct(*columns))
    return with_adjacent_rows(df, timeline, columns, {"previous": -1}, keep=has_changed)


def get_latest_rows(df: DataFrame, timeline: Timeline, n: int = 1) -> DataFrame:
    """Return the latest `n` rows per timeline. Spark also applies the limit before the shuffle."""
    newest_first = Window.partitionBy(*timeline.by).orderBy(*map(desc, timeline.order))
    ranked = df.withColumn("_age", F.row_number().over(newest_first))
    return ranked.filter(col("_age") <= n).drop("_age")


def collapse_runs(
    df: DataFrame,
    timeline: Timeline,
    run_columns: Sequence[str],
    max_gap: timedelta | None = None,
    min_rows: int = 1,
    highest: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Collapse each maximal run of consecutive rows with equal `run_columns` (gaps and islands).

    If `max_gap` is set, a longer gap also ends a run. The result has the key, the order columns of
    the run's first row, `run_columns`, `ended_at` (the time of its last row), `n_rows`, and the
    maximum of each column in `highest`. Runs with fewer than `min_rows` rows are dropped. With
    `distinct`, rows with the same sort key count once, avoiding a separate deduplication shuffle.
    """
    slice_window = timeline.within_slices()
    edge_window = timeline.along_edges()
    start_columns = [name for name in timeline.order if name not in run_columns]

    def continues_run(window: WindowSpec) -> Column:
        matches_previous = (
            lag(struct(*run_columns)).over(window).eqNullSafe(struct(*run_columns))
        )
        if max_gap is None:
            return matches_previous
        gap_ms = millis_between(lag("ended_at").over(window), timeline.time)
        return matches_previous & (gap_ms <= max_gap // MILLISECOND)

    def merge_runs(
        partials: DataFrame, window: WindowSpec, group_key: Column | str
    ) -> DataFrame:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            partials.withColumn("_run", count_if("_opens").over(cumulative_window))
            .groupBy(*timeline.by, group_key, "_run", *run_columns)
            .agg(
                *(
                    expr(f"max(if(_opens, `{name}`, NULL)) AS `{name}`")
                    for name in start_columns
                ),
                *(F.max(name).alias(name) for name in ("ended_at", "_edge", *highest)),
                F.sum("n_rows").alias("n_rows"),
            )
        )

    sliced_df = timeline.sliced(df).withColumn("ended_at", col(timeline.time))
    sort_key = struct(*timeline.order)
    is_counted = (
        ~lag(sort_key).over(slice_window).eqNullSafe(sort_key)
        if distinct
        else lit(True)
    )
    is_edge = (
        lag(SLICE_COLUMN).over(slice_window).isNull()
        | lead(SLICE_COLUMN).over(slice_window).isNull()
    )
    matches_next = (
        lead(struct(*run_columns)).over(slice_window).eqNullSafe(struct(*run_columns))
    )
    flagged_df = sliced_df.withColumns(
        dict(
            n_rows=is_counted.cast("int"),
            _opens=~continues_run(slice_window),
            _goes_on=matches_next,
            _edge=is_edge,
        )
    )
    if min_rows > 1:
        flagged_df = flagged_df.filter("_edge OR _goes_on OR NOT _opens")
    partial_runs = merge_runs(flagged_df, slice_window, SLICE_COLUMN).filter(
        f"_edge OR n_rows >= {min_rows}"
    )

    # Merge only across slices. Runs in the same slice are already known to be separate, even if
    # the rows between them were filtered out or are now in another window partition.
    crosses_slice = continues_run(edge_window) & (
        lag(SLICE_COLUMN).over(edge_window) != col(SLICE_COLUMN)
    )
    partition_key = expr(f"CASE WHEN NOT _edge THEN {SLICE_COLUMN} END AS _lane")
    runs = merge_runs(
        partial_runs.withColumn("_opens", ~crosses_slice), edge_window, partition_key
    )
    return runs.filter(f"n_rows >= {min_rows}").select(
        *timeline.by, *start_columns, *run_columns, "ended_at", "n_rows", *highest
    )
