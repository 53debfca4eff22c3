"""Metrics and time series for the dashboard panels."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    trunc,
    when,
)

from sunledger import defaults
from sunledger.functions.aggregates import energy_counter_delta, min_struct, max_struct
from sunledger.functions.electrical import power_band
from sunledger.functions.timestamps import (
    FIVE_MINUTES,
    HOUR,
    MILLISECOND,
    as_utc,
    calendar_bucket,
    ceil_to,
    fixed_bucket,
    floor_to,
    timestamp_literal,
    millis_between,
    period_start,
    utc_date,
)
from sunledger.operators.ranges import filter_period_to_date, filter_time_range
from sunledger.operators.rollups import aggregate_counter_partials
from sunledger.operators.timelines import Timeline, with_adjacent_rows
from sunledger.schemas import SENSOR_KEY

# Sort key, including tie-breakers, that selects the latest reading for the gauges.
GAUGE_ORDER = ("time", "total_energy", "grid_power")


def latest_reading(
    readings: DataFrame, start: datetime, end: datetime, by: Sequence[str] = SENSOR_KEY
) -> DataFrame:
    """Return the counter, grid power and power band of each sensor's latest reading in range."""
    return (
        filter_time_range(readings, start, end)
        .groupBy(*by)
        .agg(max_struct(*GAUGE_ORDER).alias("newest"))
        .filter("newest IS NOT NULL")
        .select(*by, "newest.*", power_band(col("newest.grid_power")).alias("band"))
    )


def energy_today(
    readings: DataFrame, now: datetime, tz: str = "UTC", by: Sequence[str] = SENSOR_KEY
) -> DataFrame:
    """Compute the energy counter delta since midnight in `tz`.

    `energy_today` excludes a reading at exactly midnight to match the dashboard;
    `energy_inclusive` includes it.
    """
    midnight = timestamp_literal(period_start(now, "day", tz))
    today_readings = filter_period_to_date(readings, "day", now, tz, include_start=True)
    partials = aggregate_counter_partials(
        today_readings, [*by, (col("time") > midnight).alias("counts")]
    )
    delta_template = "max(closing).total_energy - min({}).total_energy"
    return partials.groupBy(*by).agg(
        midnight.alias("time"),
        expr(delta_template.format("if(counts, opening, NULL)")).alias("energy_today"),
        expr(delta_template.format("opening")).alias("energy_inclusive"),
    )


def month_to_date_credit(
    ledger: DataFrame, now: datetime, tz: str = "UTC", by: Sequence[str] = SENSOR_KEY
) -> DataFrame:
    """Sum the credit earned in the current month.

    Ledger days are timestamped at midnight, so in UTC `credit` excludes the first of the month,
    matching the dashboard. `credit_inclusive` includes it.
    """
    month_start = timestamp_literal(period_start(now, "month", tz))
    return (
        filter_period_to_date(ledger, "month", now, tz, include_start=True)
        .groupBy(*by)
        .agg(
            month_start.alias("time"),
            F.sum(when(col("time") > month_start, col("credit"))).alias("credit"),
            F.sum("credit").alias("credit_inclusive"),
        )
    )


def average_monthly_credit(
    monthly: DataFrame, now: datetime, by: Sequence[str] = SENSOR_KEY
) -> DataFrame:
    """Average the non-null monthly credits, including partial months."""
    return monthly.groupBy(*by).agg(
        timestamp_literal(now).alias("time"),
        avg("credit").alias("average_credit"),
        count("credit").alias("n_months"),
    )


def dashboard_values(
    sensors: DataFrame,
    readings: DataFrame,
    ledger: DataFrame,
    now: datetime,
    tz: str = "UTC",
) -> DataFrame:
    """Compute all single-value panels for every registered sensor, scanning each input once.

    The current day and month are determined in `tz`.
    """
    time = col("time")
    midnight = period_start(now, "day", tz)
    freshness_cutoff = as_utc(now) - defaults.LATEST_RANGE
    live_metrics = (
        filter_time_range(readings, min(midnight, freshness_cutoff), now)
        .groupBy("sensor_id")
        .agg(
            max_struct(
                *GAUGE_ORDER, where=time >= timestamp_literal(freshness_cutoff)
            ).alias("newest"),
            energy_counter_delta(where=time > timestamp_literal(midnight)).alias(
                "energy_today"
            ),
        )
    )
    in_current_month = (time > timestamp_literal(period_start(now, "month", tz))) & (
        time <= timestamp_literal(now)
    )
    credit_metrics = (
        ledger.groupBy("sensor_id", trunc(utc_date(time), "month"))
        .agg(
            F.sum("credit").alias("credit"),
            F.sum(when(in_current_month, col("credit"))).alias("current"),
        )
        .groupBy("sensor_id")
        .agg(
            avg("credit").alias("average_credit"),
            F.sum("current").alias("current_credit"),
        )
    )
    return (
        sensors.selectExpr("id AS sensor_id")
        .join(live_metrics, "sensor_id", "left")
        .join(credit_metrics, "sensor_id", "left")
        .select(
            "sensor_id",
            "newest.total_energy",
            "newest.grid_power",
            "energy_today",
            "average_credit",
            "current_credit",
        )
    )


def build_panels_from_reports(
    daily: DataFrame,
    monthly: DataFrame,
    power: DataFrame,
    readings: DataFrame,
    now: datetime,
    tz: str = "UTC",
) -> DataFrame:
    """Build one table of chart and credit panels from precomputed reports and five-minute power.

    Returns one row per sensor, `panel` and period, timestamped at the period start. The panels are
    'daily', 'monthly' and 'power' for the charts, 'current' for the current month in `tz`,
    'average' for the mean monthly credit, and 'today', the only one that reads `readings`.
    Metrics that do not apply to a panel are null.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("energy", "credit")]
    monthly_totals = monthly.selectExpr(
        "sensor_id", "time", "energy_sum AS energy", "credit"
    )
    month_start = timestamp_literal(period_start(now, "month", tz)).alias("time")
    recent_days = filter_time_range(daily, now - defaults.DAILY_CHART_RANGE, now)
    month_to_date = filter_period_to_date(daily, "month", now, tz)
    power_buckets = filter_time_range(
        power, *power_chart_range(now), "bucket_5m", include_end=False
    )
    today = energy_today(filter_period_to_date(readings, "day", now, tz), now, tz)
    average_credit = average_monthly_credit(monthly_totals, now)
    panels = {
        "daily": recent_days.groupBy("sensor_id", "time").agg(*sum_exprs),
        "monthly": filter_time_range(
            monthly_totals, now - defaults.MONTHLY_CHART_RANGE, now
        ),
        "current": month_to_date.groupBy("sensor_id", month_start).agg(*sum_exprs),
        "average": average_credit.selectExpr(
            "sensor_id", "time", "average_credit AS credit"
        ),
        "today": today.selectExpr("sensor_id", "time", "energy_today AS energy"),
        "power": power_buckets.selectExpr(
            "sensor_id", "bucket_5m AS time", "power_5m AS power"
        ),
    }
    labelled = (df.withColumn("panel", lit(name)) for name, df in panels.items())
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    )
    return combined.select("sensor_id", "panel", "time", "energy", "credit", "power")


def power_chart_range(
    now: datetime, lookback: timedelta = defaults.POWER_CHART_RANGE
) -> tuple[datetime, datetime]:
    """Return the start of the power chart's first bucket and the end of its last finalized one."""
    return ceil_to(now - lookback, FIVE_MINUTES), floor_to(
        now - defaults.POWER_LAG, FIVE_MINUTES
    )


def chart_series(
    rollup: DataFrame,
    start: datetime,
    end: datetime,
    value_cols: Sequence[str],
    by: Sequence[str] = SENSOR_KEY,
) -> DataFrame:
    """Return the rollup buckets that start in the range, numbered in time order as `point_no`.

    Each sensor has one or two rows per bucket, so the range bounds the window partition size.
    """
    window = Window.partitionBy(*by).orderBy("time", *value_cols)
    point_no = row_number().over(window).cast("bigint").alias("point_no")
    return filter_time_range(rollup, start, end).select(
        *by, "time", point_no, *value_cols
    )


def series_summary(
    ledger: DataFrame,
    daily_start: datetime,
    monthly_start: datetime,
    now: datetime,
    by: Sequence[str] = SENSOR_KEY,
) -> DataFrame:
    """Compute legend statistics for the daily and monthly energy and credit charts in one pass.

    Each month yields one point of the monthly chart and partial aggregates for the daily chart.
    """
    time = col("time")
    month = calendar_bucket(time, "month")

    def build_chart_stats(metric: str) -> list[Column]:
        daily_point = when(
            time.between(timestamp_literal(daily_start), timestamp_literal(now)),
            struct(metric),
        )
        value, total = daily_point[metric], F.sum(metric)
        month_in_range = F.min(month).between(
            timestamp_literal(monthly_start), timestamp_literal(now)
        )
        daily_stats = (
            count(daily_point) > 0,
            count(value),
            F.min(value),
            F.max(value),
            F.sum(value),
        )
        monthly_stats = (
            month_in_range,
            total.isNotNull().cast("bigint"),
            total,
            total,
            total,
        )
        fields = ("shown", "n", "low", "high", "total")
        return [
            struct(
                lit(f"{chart}_{metric}").alias("series"),
                *(stat.alias(field) for stat, field in zip(stats, fields)),
            )
            for chart, stats in (("daily", daily_stats), ("monthly", monthly_stats))
        ]

    return (
        filter_time_range(ledger, min(daily_start, monthly_start), None)
        .groupBy(*by, month)
        .agg(
            array(*build_chart_stats("energy"), *build_chart_stats("credit")).alias(
                "parts"
            )
        )
        .select(*by, inline("parts"))
        .filter("shown")
        .groupBy(*by, "series")
        .agg(
            F.sum("n").alias("n_values"),
            expr("sum(total) / sum(n) AS value_mean"),
            F.min("low").alias("value_min"),
            F.max("high").alias("value_max"),
            F.sum("total").alias("value_sum"),
        )
    )


def moving_power(
    readings: DataFrame,
    start: datetime,
    end: datetime,
    window_size: int = 5,
    by: Sequence[str] = SENSOR_KEY,
) -> DataFrame:
    """Compute each DC string's trailing moving average power over `window_size` readings.

    The range filter is applied first, so the earliest readings average fewer values.
    """
    power_cols = ("power_p1", "power_p2")
    lag_offsets = {f"back_{lag}": -lag for lag in range(1, window_size)}
    # The order of duplicates is irrelevant, but splitting them across slices needs a tie-breaker.
    tie_breaker = monotonically_increasing_id().alias("copy")
    filtered = filter_time_range(readings, start, end).select(
        *by, "time", *power_cols, tie_breaker
    )
    timeline = Timeline(by, ties=(*power_cols, "copy")).fitted(filtered)
    with_lags = with_adjacent_rows(
        filtered, timeline, power_cols, lag_offsets, position="point_no"
    )

    def moving_average(power_col: str) -> Column:
        values = [power_col, *(f"{lag_col}.{power_col}" for lag_col in lag_offsets)]
        sum_sql = " + ".join(f"coalesce({value}, 0)" for value in values)
        count_sql = " + ".join(f"int({value} IS NOT NULL)" for value in values)
        return expr(f"try_divide({sum_sql}, {count_sql})")

    return with_lags.select(
        *by,
        "point_no",
        "time",
        moving_average("power_p1").alias("pin1"),
        moving_average("power_p2").alias("pin2"),
    )


def power_band_shares(readings: DataFrame) -> DataFrame:
    """Compute the share of readings in each of the gauge's power bands, per sensor and UTC date."""
    band = power_band(col("grid_power")).alias("band")
    daily_count = F.sum("n_readings").over(Window.partitionBy("sensor_id", "utc_date"))
    return (
        readings.filter("grid_power IS NOT NULL")
        .groupBy("sensor_id", utc_date("time").alias("utc_date"), band)
        .agg(count("*").alias("n_readings"), avg("grid_power").alias("power_avg"))
        .withColumn("share", col("n_readings") / daily_count)
        .select("sensor_id", "utc_date", "band", "n_readings", "share", "power_avg")
    )


def downsample_power(readings: DataFrame, bucket_width: timedelta = HOUR) -> DataFrame:
    """Downsample each sensor's power curve to the first, last, min and max point per bucket.

    When a bucket is one pixel wide, the resulting line chart looks the same as one of all readings
    (M4 aggregation: Jugel et al., 2014).
    """
    flag_to_point = {
        "is_first": "opening",
        "is_last": "closing",
        "is_min": "dip",
        "is_max": "peak",
    }
    return (
        readings.filter("grid_power IS NOT NULL")
        .groupBy("sensor_id", fixed_bucket("time", bucket_width))
        .agg(
            min_struct("time", "grid_power").alias("opening"),
            max_struct("time", "grid_power").alias("closing"),
            min_struct("grid_power", "time").alias("low"),
            min_struct(expr("-grid_power AS negated"), "time").alias("high"),
        )
        .selectExpr(
            "sensor_id",
            "opening",
            "closing",
            "named_struct('time', low.time, 'grid_power', low.grid_power) AS dip",
            "named_struct('time', high.time, 'grid_power', -high.negated) AS peak",
        )
        .selectExpr(
            "*",
            f"explode(array_distinct(array({', '.join(flag_to_point.values())}))) AS point",
        )
        .selectExpr(
            "sensor_id",
            "point.*",
            *(
                f"point = {point_col} AS {flag}"
                for flag, point_col in flag_to_point.items()
            ),
        )
    )


def fill_power_gaps(
    power: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Fill gaps of up to `max_gap` in a five-minute rollup by linear interpolation.

    A sensor has at most 288 buckets a day at any reporting rate, so window partitions stay small.
    """
    window = Window.partitionBy("sensor_id").orderBy("bucket_5m")
    gap_ms = millis_between("bucket_5m", lead("bucket_5m").over(window))
    bucket_ms = FIVE_MINUTES // MILLISECOND
    steps = (
        when(gap_ms <= max_gap // MILLISECOND, gap_ms / bucket_ms)
        .otherwise(1)
        .cast("bigint")
    )
    return (
        power.filter("power_5m IS NOT NULL")
        .withColumns({"steps": steps, "target": lead("power_5m").over(window)})
        .selectExpr("*", "explode(sequence(0, steps - 1)) AS step")
        .selectExpr(
            "sensor_id",
            f"timestamp_millis(unix_millis(bucket_5m) + step * {bucket_ms}) AS bucket_5m",
            "if(step = 0, power_5m, power_5m + (target - power_5m) * step / steps) AS power",
            "step > 0 AS filled",
        )
    )
