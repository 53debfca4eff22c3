"""Imputation of mean and peak power for archived days that only record energy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    month,
    trunc,
)

from sunledger.functions.timestamps import utc_date
from sunledger.models.linear import fit_linear, weighted_sum
from sunledger.operators.archive import filter_usable_days

# W per kWh for a twelve-hour sinusoidal power curve. The model fits a multiplier on these ratios.
_TYPICAL_RATIO = {"power_avg": 83.3, "power_max": 130.9}
_ESTIMATES = {"power_avg": "avg_estimate", "power_max": "max_estimate"}
_FEATURES = ("intercept", "dullness", "winter", "winter_squared")

# Shrinkage strength: with this many training days, a sensor's own data and the fleet model have
# equal weight.
_PRIOR_DAYS = 2


def impute_archive_power(archive: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Estimate mean and peak power for days missing either, and for holdout days for validation.

    Mean power is energy divided by daylight hours, and the peak-to-mean ratio is higher on cloudy
    days. Location and weather are unknown, so daily energy is a proxy for both: the ratio of the
    monthly maximum to the sensor's maximum indicates season, and the ratio of a day to its monthly
    maximum indicates cloud cover. A fleet-wide regression on these features is then bias-corrected
    per sensor and calendar month.
    """
    days = _with_features(_with_split_role(archive, holdout_every))
    targets = {metric: f"{metric}_factor" for metric in _TYPICAL_RATIO}
    weights = fit_linear(days, _FEATURES, list(targets.values()))
    calendar_month_window = Window.partitionBy("sensor_id", month("date"))

    def estimate_power(metric: str) -> Column:
        fleet_prediction = weighted_sum(weights[targets[metric]])
        residual = col(targets[metric]) - fleet_prediction
        sensor_bias = F.sum(residual).over(calendar_month_window) / (
            count(residual).over(calendar_month_window) + _PRIOR_DAYS
        )
        factor = exp(fleet_prediction + F.round(coalesce(sensor_bias, lit(0.0)), 6))
        return coalesce(factor * col("energy_1d") * _TYPICAL_RATIO[metric], lit(0.0))

    return (
        days.withColumns(
            {
                estimate_col: estimate_power(metric)
                for metric, estimate_col in _ESTIMATES.items()
            }
        )
        .filter("role <> 'training'")
        .selectExpr(
            "sensor_id",
            "bucket_1d",
            "role",
            *_ESTIMATES,
            "avg_estimate",
            "greatest(avg_estimate, max_estimate) AS max_estimate",
        )
    )


def imputation_errors(
    estimates: DataFrame, archive: DataFrame, holdout_every: int = 5
) -> DataFrame:
    """Return the holdout MAE of the estimates and of a per-sensor training-mean baseline."""
    training = _with_split_role(archive, holdout_every).filter("role = 'training'")
    mean_exprs = [avg(metric).alias(f"mean_{metric}") for metric in _ESTIMATES]
    fleet_means = training.agg(*mean_exprs).first()
    error_exprs = []
    for metric, estimate_col in _ESTIMATES.items():
        baseline = coalesce(f"mean_{metric}", lit(fleet_means[f"mean_{metric}"]))
        error_exprs += [
            avg(F.abs(col(estimate_col) - col(metric))).alias(f"{metric}_mae"),
            avg(F.abs(baseline - col(metric))).alias(f"{metric}_baseline_mae"),
        ]
    return (
        estimates.filter("role = 'holdout'")
        .join(training.groupBy("sensor_id").agg(*mean_exprs), "sensor_id", "left")
        .agg(count("*").alias("n_days"), *error_exprs)
    )


def _with_split_role(archive: DataFrame, holdout_every: int) -> DataFrame:
    role_sql = f"""CASE WHEN power_avg IS NULL OR power_max IS NULL THEN 'missing'
                    WHEN day(date) % {holdout_every} = 0 THEN 'holdout'
                    ELSE 'training' END"""
    usable_days = filter_usable_days(archive).withColumn("date", utc_date("bucket_1d"))
    return usable_days.withColumn("role", expr(role_sql))


def _with_features(days: DataFrame) -> DataFrame:
    """Add feature columns (null for days without energy) and targets for the training days."""
    target_exprs = (
        f"if(role = 'training', ln(try_divide({metric}, energy_1d * {ratio})), NULL)"
        f" AS {metric}_factor"
        for metric, ratio in _TYPICAL_RATIO.items()
    )
    sensor_month_window = Window.partitionBy("sensor_id", trunc("date", "month"))
    return (
        days.withColumn(
            "best", F.max("energy_1d").over(Window.partitionBy("sensor_id"))
        )
        .withColumn("month_best", F.max("energy_1d").over(sensor_month_window))
        .selectExpr(
            "*",
            "1d AS intercept",
            "1 - try_divide(energy_1d, month_best) AS dullness",
            "1 - try_divide(month_best, best) AS winter",
            *target_exprs,
        )
        .selectExpr("*", "winter * winter AS winter_squared")
    )
