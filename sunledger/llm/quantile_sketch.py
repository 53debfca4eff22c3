"""DDSketch (Masson, Rim and Lee, 2019) stored as a DataFrame of counts per logarithmic bucket.

A sketch consists of the (`value`, `n`) rows for one key and has at most a few thousand rows.
Merging sums the counts, so the result is independent of row order and partitioning.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, when

RELATIVE_ERROR = 0.005


def build_sketches(
    df: DataFrame, group_keys: Sequence[str], relative_error: float = RELATIVE_ERROR
) -> DataFrame:
    """Sketch the non-negative `value` column per group within `relative_error`, ignoring nulls."""
    gamma = (1 + relative_error) / (1 - relative_error)
    upper_bound = F.pow(gamma, ceil(F.log("value") / log(gamma)))
    bucket_value = when(col("value") > 0, upper_bound * (1 - relative_error)).otherwise(
        0.0
    )
    non_null = df.filter("value IS NOT NULL")
    return non_null.groupBy(*group_keys, bucket_value.alias("value")).agg(
        count("*").alias("n")
    )


def merge(sketches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same `group_keys` by summing their bucket counts."""
    return sketches.groupBy(*group_keys, "value").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total count `n` and one quantile column per name in `probabilities`.

    Each quantile is the smallest value whose cumulative frequency reaches the given probability.
    """
    window = Window.partitionBy(*group_keys)
    cdf = F.sum("n").over(window.orderBy("value")) / F.sum("n").over(window)
    quantiles = (
        F.min(when(col("reached") >= probability, col("value"))).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_keys)
        .agg(F.sum("n").alias("n"), *quantiles)
    )
