"""Least squares in one aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Sums differ in their last bits from run to run. Rounded weights make predictions repeatable.
WEIGHT_DECIMALS = 6


def fit_linear(
    rows: DataFrame, features: Sequence[str], targets: Sequence[str], ridge: float = 1.0
) -> dict[str, dict[str, float]]:
    """Per target, the weights of the features that predict it best, without an intercept.

    Only sums of products leave the executors. Rows with a null are skipped. `ridge` draws the
    weights toward zero, which matters only while there are few rows.
    """
    pairs = [*combinations_with_replacement(features, 2), *product(features, targets)]
    complete = rows.dropna(subset=[*features, *targets])
    totals = complete.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0d)" for a, b in pairs)
    ).first()
    sums = {frozenset(pair): total for pair, total in zip(pairs, totals)}

    def matrix(columns: Sequence[str]) -> np.ndarray:
        return np.array([[sums[frozenset((a, b))] for b in columns] for a in features])

    weights = np.linalg.solve(
        matrix(features) + ridge * np.eye(len(features)), matrix(targets)
    )
    return {
        target: dict(zip(features, column))
        for target, column in zip(targets, weights.T)
    }


def weighted_sum(weights: Mapping[str, float]) -> Column:
    terms = (
        f"({weight:.{WEIGHT_DECIMALS}f}d) * {name}" for name, weight in weights.items()
    )
    return expr(" + ".join(terms))
