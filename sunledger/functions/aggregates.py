"""Deterministic first and last aggregates.

Spark's `first` and `last` depend on row order, and `min_by` breaks ties arbitrarily. These helpers
compare whole structs instead, nulls first, so the result is independent of partitioning and
supports partial aggregation before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when


def min_struct(*order_cols: Column | str, where: Column | None = None) -> Column:
    """Return the minimum struct of the given columns, or null if no row matches `where`."""
    return F.min(_conditional_struct(order_cols, where))


def max_struct(*order_cols: Column | str, where: Column | None = None) -> Column:
    """Return the maximum struct of the given columns, or null if no row matches `where`."""
    return F.max(_conditional_struct(order_cols, where))


def energy_counter_delta(where: Column | None = None) -> Column:
    """Return the last `total_energy` minus the first.

    The result is null if either boundary reading is null. A counter reset gives a negative value.
    """
    first = min_struct("time", "total_energy", where=where)
    last = max_struct("time", "total_energy", where=where)
    return last["total_energy"] - first["total_energy"]


def _conditional_struct(
    order_cols: tuple[Column | str, ...], where: Column | None
) -> Column:
    struct_col = struct(*order_cols)
    return struct_col if where is None else when(where, struct_col)
