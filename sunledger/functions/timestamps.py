"""Time bucketing and timestamp conversions.

All calculations are epoch-based, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
)

MILLISECOND = timedelta(milliseconds=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
CALENDAR_UNITS = ("day", "month", "year")

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def floor_to(dt: datetime, interval: timedelta) -> datetime:
    """Return the last bucket boundary at or before `dt`."""
    dt = as_utc(dt)
    return dt - (dt - _EPOCH) % interval


def ceil_to(dt: datetime, interval: timedelta) -> datetime:
    """Return the first bucket boundary at or after `dt`."""
    dt = as_utc(dt)
    return dt + (_EPOCH - dt) % interval


def period_start(dt: datetime, unit: str, tz: str = "UTC") -> datetime:
    """Truncate `dt` to the start of its day, month or year in `tz`, and return it in UTC."""
    _check_unit(unit)
    local_dt = as_utc(dt).astimezone(ZoneInfo(tz))
    month = 1 if unit == "year" else local_dt.month
    day = local_dt.day if unit == "day" else 1
    return datetime(local_dt.year, month, day, tzinfo=local_dt.tzinfo).astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return lit(as_utc(dt))


def fixed_bucket(time: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its fixed-width bucket, aligned to UTC midnight."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(interval // _MICROSECOND)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of UTC midnight at the start of `date`."""
    return timestamp_micros(unix_date(date) * (DAY // _MICROSECOND))


def utc_hours(time: Column | str) -> Column:
    """Return the fractional hours since UTC midnight."""
    return pmod(unix_micros(time), lit(DAY // _MICROSECOND)) / (HOUR // _MICROSECOND)


def local_date(time: Column | str, tz: str) -> Column:
    """Return the local date of a timestamp in `tz`."""
    return utc_date(time if tz == "UTC" else from_utc_timestamp(time, tz))


def calendar_start(date: Column | str, unit: str, tz: str = "UTC") -> Column:
    """Return the start timestamp of the day, month or year containing a local date in `tz`."""
    _check_unit(unit)
    midnight = utc_midnight(date if unit == "day" else trunc(date, unit))
    return midnight if tz == "UTC" else to_utc_timestamp(midnight, tz)


def calendar_bucket(time: Column | str, unit: str, tz: str = "UTC") -> Column:
    """Truncate `time` to the start of its calendar day, month or year in `tz`."""
    return calendar_start(local_date(time, tz), unit, tz)


def shift_timestamp(time: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by exactly `delta`. Adding a SQL interval would be affected by DST."""
    return timestamp_micros(unix_micros(time) + delta // _MICROSECOND)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from `start` to `end`."""
    return unix_millis(end) - unix_millis(start)


def format_iso_seconds(time: Column | str) -> Column:
    """An instant cut to seconds and written like 2023-01-09T07:05:00Z."""
    timestamp_ntz = timestamp_add(
        "SECOND", unix_seconds(time), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return concat(replace(timestamp_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def _check_unit(unit: str) -> None:
    if unit not in CALENDAR_UNITS:
        raise ValueError(f"unit must be one of {CALENDAR_UNITS}, not {unit!r}")
