"""Estimate annual degradation rates of solar installations."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    expr,
    month,
    percentile,
    unix_date,
    year,
)

from sunledger.functions.timestamps import utc_date
from sunledger.models.soiling import DAYS_PER_YEAR, fit_ageing
from sunledger.operators.joins import join_summary, broadcast_keys_if_small
from sunledger.sources.scratch import materialize

# Prior for regional degradation: the median annual loss from field studies (Jordan and Kurtz, 2013)
# and its expected spread across regions. It matters where weather variation masks the true trend.
TYPICAL_ANNUAL_LOSS = 0.005
TYPICAL_ANNUAL_LOSS_SPREAD = 0.005
# A sensor is flagged as ageing faster if its loss relative to peers exceeds both thresholds, given
# in percent per year and in standard errors.
_SIGNIFICANT_LOSS = 0.5
_SIGNIFICANT_Z_SCORE = 3

_NUM_ITERATIONS = 5
_REGION_DAY_KEY = ["region", "day"]
_FITTED_SCHEMA = """sensor_id BIGINT, region STRING, day INT, value DOUBLE, residual DOUBLE, weight DOUBLE,
             trend DOUBLE, error DOUBLE, n_cleanings BIGINT"""


def degradation_rates(archive: DataFrame, sensors: DataFrame) -> DataFrame:
    """Estimate each archived sensor's yield loss in percent per year.

    Seasonality, weather and soiling are removed by alternating two steps. First, each sensor's
    daily yield is fitted with a trend, seasonality and soiling between cleanings (see `soiling`).
    Second, each grid's weighted mean daily residual is taken as the weather effect and subtracted
    before the next fit. Outliers are downweighted rather than dropped. There is one row per sensor
    and day, so task memory is bounded by the number of days covered.

    This yields `loss_vs_peers`, relative to the grid median, and its `std_error`. Degradation
    common to all sensors is absorbed by the weather effect, so it is estimated separately and added
    to give `loss_per_year`. Sensors with no estimate have the `reason` 'no_yield' or 'under_a_year'
    (too short to separate degradation from seasonality). Estimates with the reason 'no_peers' are
    not adjusted for weather.
    """
    region = "coalesce(concat('grid ', grid_standard), concat('sensor ', sensor_id)) AS region"
    daily_df = (
        archive.where("energy_1d > 0")
        .join(
            sensors.selectExpr("id AS sensor_id", "grid_standard"), "sensor_id", "left"
        )
        .withColumn("day", unix_date(utc_date("bucket_1d")))
        .selectExpr(
            "sensor_id",
            region,
            "day",
            "ln(energy_1d) AS value",
            "double(NULL) AS weather",
        )
    )
    for _ in range(_NUM_ITERATIONS):
        fitted_df = materialize(
            daily_df.groupBy("sensor_id").applyInPandas(_fit_sensor, _FITTED_SCHEMA)
        )
        mean_residual = (
            "if(count(*) > 1, sum(weight * residual) / sum(weight), NULL) AS weather"
        )
        weather_df = broadcast_keys_if_small(
            fitted_df.groupBy(*_REGION_DAY_KEY).agg(expr(mean_residual))
        )
        daily_df = fitted_df.select("sensor_id", *_REGION_DAY_KEY, "value").join(
            weather_df, _REGION_DAY_KEY
        )

    sensor_trends_df = materialize(
        fitted_df.groupBy("sensor_id", "region", "trend", "error", "n_cleanings").agg(
            count("*").alias("n_days"), expr("max(day) - min(day) >= 365 AS has_year")
        )
    )
    comparison_df = join_summary(
        sensor_trends_df,
        _regional_trends(sensor_trends_df, weather_df),
        ["region"],
        "left",
    )
    reason = """CASE WHEN has_year IS NULL THEN 'no_yield' WHEN NOT has_year THEN 'under_a_year'
                     WHEN n_sensors = 1 THEN 'no_peers' END"""
    ages_faster = f"loss_vs_peers > greatest({_SIGNIFICANT_LOSS}d, {_SIGNIFICANT_Z_SCORE} * std_error)"
    return (
        archive.select("sensor_id")
        .distinct()
        .join(comparison_df, "sensor_id", "left")
        .selectExpr(
            "sensor_id",
            "coalesce(n_days, 0) AS n_days",
            "n_cleanings",
            "if(has_year, -100 * expm1(trend - typical + regional), NULL) AS loss_per_year",
            "if(has_year AND n_sensors > 1, -100 * expm1(trend - typical), NULL) AS loss_vs_peers",
            "if(has_year, 100 * error, NULL) AS std_error",
            f"{reason} AS reason",
        )
        .withColumn("ages_faster", expr(ages_faster))
    )


def _fit_sensor(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    adjusted_log_yield = (days.value - days.weather.fillna(0)).to_numpy()
    fit = fit_ageing(
        days.day.to_numpy(), adjusted_log_yield, days.weather.notna().to_numpy()
    )
    return days.drop(columns="weather").assign(
        # Until weather is estimated, keep seasonality in the residual to pool it across peers too.
        residual=days.value - fit.fitted + fit.season * days.weather.isna().all(),
        # Normalize weights per sensor so that a close fit cannot dominate its own weather estimate.
        weight=fit.weight / np.max(fit.weight) * min(1, len(days) / DAYS_PER_YEAR),
        trend=fit.trend,
        error=fit.error,
        n_cleanings=fit.n_cleanings,
    )


def _regional_trends(sensor_trends: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each region's median fitted trend (`typical`) and degradation trend (`regional`).

    The fits cannot distinguish consecutive sunny years from a performance gain. The best day of
    each month is assumed to have clear skies, so year-over-year drift in the weather effect on
    those days is attributed to the panels.
    """
    date = date_from_unix_date("day")
    prior_year_window = (
        Window.partitionBy("region").orderBy("month").rangeBetween(-12, -12)
    )
    drift_df = (
        weather.groupBy("region", (year(date) * 12 + month(date)).alias("month"))
        .agg(F.max("weather").alias("best"))
        .withColumn("change", col("best") - F.max("best").over(prior_year_window))
        .groupBy("region")
        .agg(
            percentile("change", [0.25, 0.5, 0.75]).alias("q"),
            count("change").alias("n"),
        )
        # The standard error of the median is approximately 0.93 * IQR / sqrt(n).
        .selectExpr("*", "try_divide(0.93d * (q[2] - q[0]), sqrt(n - 1)) AS doubt")
    )
    std_error = "coalesce(doubt, error)"
    data_weight = f"{TYPICAL_ANNUAL_LOSS_SPREAD**2}d / ({TYPICAL_ANNUAL_LOSS_SPREAD**2}d + {std_error} * {std_error})"
    observed_trend = "typical + coalesce(q[1], 0)"
    return (
        sensor_trends.where("has_year")
        .groupBy("region")
        .agg(
            expr("approx_percentile(trend, 0.5) AS typical"),
            avg("error").alias("error"),
            count("*").alias("n_sensors"),
        )
        .join(drift_df, "region")
        .selectExpr(
            "region",
            "n_sensors",
            "typical",
            f"{data_weight} * ({observed_trend} + {TYPICAL_ANNUAL_LOSS}d) - {TYPICAL_ANNUAL_LOSS}d AS regional",
        )
    )
