"""Helpers for tracking a stream's watermark."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

# Sentinel for a stream with no data yet: earlier than any record, but safe to subtract from.
MIN_TIMESTAMP = datetime(1900, 1, 1, tzinfo=UTC)


def get_max_timestamp(
    df: DataFrame, column: str, minus: timedelta = timedelta(0)
) -> datetime:
    """Return the latest timestamp in `column` less `minus`, or `MIN_TIMESTAMP` if there is none."""
    micros = df.agg(unix_micros(F.max(column))).first()[0]
    if micros is None:
        return MIN_TIMESTAMP
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros) - minus
