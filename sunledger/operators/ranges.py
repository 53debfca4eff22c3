"""Time range filters that support predicate pushdown and date partition pruning."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sunledger.functions.timestamps import as_utc, timestamp_literal, period_start


def filter_time_range(
    df: DataFrame,
    start: datetime | None,
    end: datetime | None,
    time_col: str = "time",
    include_end: bool = True,
) -> DataFrame:
    """Keep rows from `start` to `end`; None leaves that side unbounded.

    Spark cannot infer that a partition column is derived from `time_col`, so `utc_date` and
    `utc_year` are also filtered when present. They must be derived from `time_col`.
    """
    columns = df.columns
    if start is not None:
        start = as_utc(start)
        df = df.filter(col(time_col) >= timestamp_literal(start))
        if "utc_date" in columns:
            df = df.filter(f"utc_date >= DATE '{start.date()}'")
        if "utc_year" in columns:
            df = df.filter(f"utc_year >= {start.year}")
    if end is not None:
        end = as_utc(end)
        upper_bound = timestamp_literal(end)
        df = df.filter(
            col(time_col) <= upper_bound if include_end else col(time_col) < upper_bound
        )
        if "utc_date" in columns:
            df = df.filter(f"utc_date <= DATE '{end.date()}'")
        if "utc_year" in columns:
            df = df.filter(f"utc_year <= {end.year}")
    return df


def filter_period_to_date(
    df: DataFrame,
    unit: str,
    now: datetime,
    tz: str = "UTC",
    include_start: bool = False,
) -> DataFrame:
    """Keep rows in the current day, month or year up to `now`.

    To match the dashboard, the period start is exclusive unless `include_start` is set.
    """
    start = period_start(now, unit, tz)
    df = filter_time_range(df, start, now)
    return df if include_start else df.filter(col("time") > timestamp_literal(start))
