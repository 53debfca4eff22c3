"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sunledger.operators.joins import join_summary, broadcast_keys_if_small

# Bins per doubling of the value: narrow for a few huge groups, wide for many small ones.
NARROW_BINS = 1024
WIDE_BINS = 16


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    resolution: int = NARROW_BINS,
    weight: str | None = None,
) -> DataFrame:
    """Compute the median of `value_col` per group, averaging the middle two for an even count."""
    middle = middle_values(df, group_cols, value_col, resolution, weight)
    return middle.selectExpr(
        *group_cols, f"middle_low / 2 + middle_high / 2 AS `{output_col}`"
    )


def middle_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    resolution: int = NARROW_BINS,
    weight: str | None = None,
) -> DataFrame:
    """Return `middle_low`, `middle_high` and `n_values` for each group with non-null values.

    `weight` names an optional column of frequency weights.

    Spark's `median` holds all of a group's values in the memory of one task. This builds a
    log-scale histogram instead and finds the bins that contain the middle ranks. A second pass over
    `df` then sorts only the distinct values in those bins.
    """
    row_weight = lit(1) if weight is None else col(weight)
    values = (
        df.filter(col(value_col).isNotNull())
        .select(*group_cols, col(value_col).alias("_value"), row_weight.alias("_n"))
        .withColumn(
            "_bin",
            expr(f"floor(signum(_value) * log2(1 + abs(_value)) * {resolution})"),
        )
    )
    window = Window.partitionBy(*group_cols)
    total = F.sum("_in_bin").over(window)
    middle_bins = (
        values.groupBy(*group_cols, "_bin")
        .agg(F.sum("_n").alias("_in_bin"))
        .withColumns(
            {"_through": F.sum("_in_bin").over(window.orderBy("_bin")), "_total": total}
        )
        .selectExpr("*", "_through - _in_bin AS _below")
        .filter("_through >= (_total + 1) div 2 AND _below <= _total div 2")
        .select(*group_cols, "_bin", "_below", "_total")
    )
    rank_window = window.orderBy("_value")
    return (
        join_summary(
            values, broadcast_keys_if_small(middle_bins), [*group_cols, "_bin"]
        )
        .groupBy(*group_cols, "_value", "_below", "_total")
        .agg(F.sum("_n").alias("_n"))
        .withColumn(
            "_rank", F.min("_below").over(rank_window) + F.sum("_n").over(rank_window)
        )
        .groupBy(*group_cols)
        .agg(
            expr(
                "min(_value) FILTER (WHERE _rank >= (_total + 1) div 2) AS middle_low"
            ),
            expr("min(_value) FILTER (WHERE _rank > _total div 2) AS middle_high"),
            F.max("_total").alias("n_values"),
        )
    )
