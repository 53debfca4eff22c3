"""Day-ahead energy forecasts from each inverter's recent history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, unix_date

from sunledger.functions.timestamps import DAY, timestamp_literal, utc_date
from sunledger.models.linear import fit_linear, weighted_sum
from sunledger.operators.archive import filter_usable_days
from sunledger.operators.ranges import filter_time_range

# Lookback window, in days, for each rolling feature.
_ROLLING_WINDOW_DAYS = {"week_mean": 7, "month_mean": 28, "clear_day": 14}


def forecast_daily_energy(archive: DataFrame, train_until: datetime) -> DataFrame:
    """Forecast each day from `train_until` on that follows a usable day, using only earlier data.

    Weather is autocorrelated but reverts to its seasonal level, so the forecast is the previous
    day's energy adjusted toward the rolling means and rolling maximum by fitted weights. Training
    errors are normalised by each sensor's mean so that large installations do not dominate the fit.
    """
    feature_cols = [f"{name}_gap" for name in _ROLLING_WINDOW_DAYS]
    training = _with_history_features(
        filter_time_range(archive, None, train_until, "bucket_1d", include_end=False)
    )
    normalised = training.selectExpr(
        *(f"{feature} / (month_mean + 1) AS {feature}" for feature in feature_cols),
        "(energy_1d - energy_previous) / (month_mean + 1) AS change",
    )
    weights = fit_linear(normalised, feature_cols, ["change"])["change"]
    forecast = greatest(lit(0.0), col("energy_previous") + weighted_sum(weights))
    lookback = max(_ROLLING_WINDOW_DAYS.values()) * DAY
    return (
        _with_history_features(
            filter_time_range(archive, train_until - lookback, None, "bucket_1d")
        )
        .filter(col("bucket_1d") >= timestamp_literal(train_until))
        .withColumn("energy_forecast", forecast)
        .select(
            "sensor_id", "bucket_1d", "energy_1d", "energy_previous", "energy_forecast"
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the RMSE of the forecasts and of a persistence (previous-day) baseline."""
    return forecasts.selectExpr(
        "count(*) AS n_days",
        "sqrt(avg(pow(energy_forecast - energy_1d, 2))) AS rmse",
        "sqrt(avg(pow(energy_previous - energy_1d, 2))) AS baseline_rmse",
    )


def _with_history_features(archive: DataFrame) -> DataFrame:
    sensor_window = Window.partitionBy("sensor_id").orderBy("day_no")

    def rolling_max(days: int) -> Column:
        return F.max("energy_1d").over(sensor_window.rangeBetween(-days, -1))

    def rolling_mean(days: int) -> Column:
        # Subtract cumulative sums: Spark updates them incrementally, but recomputes a sliding
        # frame for every row.
        all_prior_days = sensor_window.rangeBetween(Window.unboundedPreceding, -1)
        before_lookback = sensor_window.rangeBetween(
            Window.unboundedPreceding, -days - 1
        )
        total, count = (
            agg.over(all_prior_days) - coalesce(agg.over(before_lookback), lit(0))
            for agg in (F.sum("energy_1d"), F.count("energy_1d"))
        )
        return try_divide(total, count)

    features = {
        "energy_previous": rolling_max(1),
        "week_mean": rolling_mean(_ROLLING_WINDOW_DAYS["week_mean"]),
        "month_mean": rolling_mean(_ROLLING_WINDOW_DAYS["month_mean"]),
        "clear_day": rolling_max(_ROLLING_WINDOW_DAYS["clear_day"]),
    }
    return (
        filter_usable_days(archive)
        .withColumn("day_no", unix_date(utc_date("bucket_1d")))
        .withColumns(features)
        .filter("energy_previous IS NOT NULL")
        .selectExpr(
            "*",
            *(
                f"{name} - energy_previous AS {name}_gap"
                for name in _ROLLING_WINDOW_DAYS
            ),
        )
    )
