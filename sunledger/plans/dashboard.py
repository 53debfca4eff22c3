"""Dashboard panel queries, computed for all inverters."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sunledger import defaults
from sunledger.defaults import NOW
from sunledger.functions.timestamps import DAY, period_start
from sunledger.operators import panels
from sunledger.operators.ledger import monthly_totals
from sunledger.operators.ranges import filter_time_range
from sunledger.operators.rollups import power_rollup
from sunledger.sources.history import load_ledger
from sunledger.sources.warehouse import load

_CHART_COLUMNS = ("energy", "credit")


def latest_reading(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: timedelta = defaults.LATEST_RANGE,
) -> DataFrame:
    """Return each inverter's latest counter, grid power and power band within `span`."""
    return panels.latest_reading(load(spark, data_dir, "readings"), now - span, now)


def energy_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW, tz: str = "UTC"
) -> DataFrame:
    """Return the energy produced by each inverter since midnight."""
    return panels.energy_today(load(spark, data_dir, "readings"), now, tz)


def month_to_date_credit(
    spark: SparkSession, data_dir: str, now: datetime = NOW, tz: str = "UTC"
) -> DataFrame:
    """Return each inverter's month-to-date credit."""
    ledger = load_ledger(spark, data_dir, start=period_start(now, "month", tz), end=now)
    return panels.month_to_date_credit(ledger.rows, now, tz)


def average_monthly_credit(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each inverter's mean monthly credit over its full history."""
    return panels.average_monthly_credit(
        monthly_totals(load_ledger(spark, data_dir).rows), now
    )


def daily_series(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: timedelta = defaults.DAILY_CHART_RANGE,
) -> DataFrame:
    """Return each inverter's daily energy and credit time series."""
    ledger = load_ledger(spark, data_dir, start=now - span, end=now)
    points = panels.chart_series(ledger.rows, now - span, now, _CHART_COLUMNS)
    return points.select("sensor_id", "point_no", "time", *_CHART_COLUMNS)


def monthly_series(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: timedelta = defaults.MONTHLY_CHART_RANGE,
) -> DataFrame:
    """Return each inverter's monthly series, excluding months that start before `now - span`."""
    ledger = load_ledger(spark, data_dir, start=now - span, end=_last_day_of_month(now))
    return panels.chart_series(
        monthly_totals(ledger.rows), now - span, now, _CHART_COLUMNS
    )


def power_series(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: timedelta = defaults.POWER_CHART_RANGE,
) -> DataFrame:
    """Return each inverter's five-minute power series, up to the last finalized bucket."""
    start, end = panels.power_chart_range(now, span)
    readings = filter_time_range(
        load(spark, data_dir, "readings"), start, end, include_end=False
    )
    power = power_rollup(readings).selectExpr(
        "sensor_id", "bucket_5m AS time", "power_5m AS power"
    )
    return panels.chart_series(power, start, end, ["power"])


def moving_power(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: timedelta = defaults.MOVING_POWER_RANGE,
) -> DataFrame:
    """Return a five-reading moving average of each DC string's recent power."""
    return panels.moving_power(load(spark, data_dir, "readings"), now - span, now)


def series_summary(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the mean, min, max and sum of each inverter's daily and monthly chart series."""
    daily_start = now - defaults.DAILY_CHART_RANGE
    monthly_start = now - defaults.MONTHLY_CHART_RANGE
    ledger = load_ledger(
        spark, data_dir, start=monthly_start, end=_last_day_of_month(now)
    )
    return panels.series_summary(ledger.rows, daily_start, monthly_start, now)


def power_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each inverter's daily readings per power band (low, medium, high)."""
    return panels.power_band_shares(load(spark, data_dir, "readings"))


def downsample_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each inverter's power to the first, last, min and max points per hour."""
    return panels.downsample_power(load(spark, data_dir, "readings"))


def fill_power_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inverter's five-minute power, interpolating gaps of up to 30 minutes."""
    return panels.fill_power_gaps(power_rollup(load(spark, data_dir, "readings")))


def _last_day_of_month(now: datetime) -> datetime:
    return period_start(period_start(now, "month") + 31 * DAY, "month") - DAY
