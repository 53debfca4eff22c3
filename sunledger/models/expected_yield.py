"""Model daily yield as the product of installation size and regional weather factors."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from sunledger.operators.archive import with_grid_standard
from sunledger.sources.scratch import cached, materialize

_REGION_DAY_KEY = ["grid_standard", "bucket_1d"]

# Day factors are broadcast up to this size; larger tables use a shuffle join.
_MAX_BROADCAST_BYTES = 32 * 2**20


def expected_daily_yield(
    archive: DataFrame,
    sensors: DataFrame,
    tolerance: float = 9e-4,
    max_passes: int = 500,
) -> DataFrame:
    """Compute `sensor_factor`, `day_factor` and their product for each day with positive yield.

    The factors are fitted so that expected and actual energy totals match within `tolerance`, both
    per sensor and per region and day. Unlike simple means, they are not biased by sensors with only
    winter data or by days on which only large installations reported.

    Uses iterative proportional fitting: fit the sensor factors, then correct each day factor by its
    residual error. Barzilai-Borwein step sizes greatly reduce the number of iterations.
    """
    daily_df = (
        with_grid_standard(archive.filter("energy_1d > 0"), sensors)
        .select("sensor_id", "bucket_1d", "grid_standard", "energy_1d")
        .repartition("sensor_id")
        .sortWithinPartitions("sensor_id")
    )
    with cached(daily_df):
        fitted_df = _fit_sensor_factors(
            daily_df.selectExpr("*", "1d AS day_factor", "0d AS error")
        )
        step_size = 1.0
        for iteration in range(max_passes):
            errors_df, metrics = _compute_day_factor_errors(fitted_df)
            if metrics["worst"] is None or metrics["worst"] <= tolerance:
                return fitted_df.selectExpr(
                    *daily_df.columns,
                    "sensor_factor",
                    "day_factor",
                    "sensor_factor * day_factor AS energy_expected",
                )
            if iteration >= 2 and metrics["change"] > 0:
                step_size = max(
                    1.0,
                    min(
                        step_size * metrics["progress"] / metrics["change"],
                        1 / metrics["worst"],
                    ),
                )
            factors_df = errors_df.withColumn(
                "day_factor", expr(f"day_factor * exp({step_size}d * error)")
            )
            if metrics["bytes"] <= _MAX_BROADCAST_BYTES:
                factors_df = broadcast(factors_df)
            fitted_df = _fit_sensor_factors(daily_df.join(factors_df, _REGION_DAY_KEY))
    raise RuntimeError(
        f"factors are still off by {metrics['worst']:.2%} after {max_passes} passes"
    )


def _fit_sensor_factors(df: DataFrame) -> DataFrame:
    sensor_window = Window.partitionBy("sensor_id")
    sensor_factor = F.sum("energy_1d").over(sensor_window) / F.sum("day_factor").over(
        sensor_window
    )
    return df.withColumn("sensor_factor", sensor_factor)


def _compute_day_factor_errors(df: DataFrame) -> tuple[DataFrame, dict]:
    """Return the day factors with their log-ratio errors, plus convergence and size metrics."""
    observation = Observation()
    errors_df = (
        df.groupBy(*_REGION_DAY_KEY)
        .agg(
            F.max("day_factor").alias("day_factor"),
            F.max("error").alias("error_before"),
            F.sum("energy_1d").alias("weight"),
            expr("ln(sum(energy_1d) / sum(sensor_factor * day_factor)) AS error"),
        )
        .observe(
            observation,
            expr("max(abs(error)) AS worst"),
            expr("sum(weight * error_before * (error_before - error)) AS progress"),
            expr("sum(weight * pow(error_before - error, 2)) AS change"),
            expr("sum(octet_length(grid_standard) + 48) AS bytes"),
        )
        .select(*_REGION_DAY_KEY, "day_factor", "error")
    )
    return materialize(errors_df), observation.get
