"""Multivariate anomaly detection for readings, relative to each inverter's own baseline."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    collect_list,
    element_at,
    expr,
    greatest,
    lit,
    sort_array,
)

from sunledger.functions.timestamps import HOUR, fixed_bucket
from sunledger.operators.joins import broadcast_keys_if_small
from sunledger.operators.quality import with_copy_number

# Raw and derived signals as (SQL expression, minimum standard deviation). The watt offsets in the
# denominators keep the ratios stable at dawn and dusk.
SIGNALS = {
    "string_1_meter": (
        "(power_p1 - voltage_p1 * current_p1) / (abs(power_p1) + 100)",
        0.01,
    ),
    "string_2_meter": (
        "(power_p2 - voltage_p2 * current_p2) / (abs(power_p2) + 100)",
        0.01,
    ),
    "grid_meter": (
        "(grid_power - grid_voltage * grid_current) / (abs(grid_power) + 100)",
        0.01,
    ),
    "conversion": (
        "(power_p1 + power_p2 - grid_power) / (abs(power_p1 + power_p2) + 500)",
        0.01,
    ),
    "string_power": (
        "(power_p1 - power_p2) / (abs(power_p1) + abs(power_p2) + 1)",
        0.04,
    ),
    "string_voltage": (
        "(voltage_p1 - voltage_p2) / (abs(voltage_p1) + abs(voltage_p2) + 1)",
        0.02,
    ),
    "heat": ("inverter_temp", 1.0),
    "booster_heat": ("inverter_temp - booster_temp", 1.0),
    "grid_voltage": ("grid_voltage", 2.0),
    "frequency": ("frequency", 0.03),
    "insulation": ("log1p(abs(r_iso))", 0.1),
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Signals are regressed on DC load in kW, which is the first element of every feature vector.
_LOAD_FEATURE = {"load": ("coalesce(power_p1 + power_p2, grid_power) / 1000", 0.05)}
_FEATURES = _LOAD_FEATURE | SIGNALS
# Readings beyond this many standard deviations from a baseline are excluded from the covariance.
_OUTLIER_THRESHOLD = 6
# The 90th and 99.99th percentiles of the score, respectively, assuming normally distributed
# residuals.
_NORMAL_DECILE, THRESHOLD = 4.16, 6.1

_MODEL_SCHEMA = """usual_load DOUBLE, level ARRAY<DOUBLE>, slope ARRAY<DOUBLE>, spread ARRAY<DOUBLE>,
            whitening ARRAY<DOUBLE>"""
# Each sensor's model is about 2 kB.
_MAX_BROADCAST_SENSORS = 25_000


def reading_anomaly_scores(
    readings: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute a multivariate anomaly score for each reading, given its inverter and load.

    Each signal is regressed on load. `score` is the Mahalanobis distance of the residuals under the
    inverter's own covariance, which detects unusual combinations such as high temperature at low
    load even if each value is normal on its own. Scores are scaled down for inverters with
    heavier-than-normal tails, so one `threshold` applies to all. `signal` names the signal with the
    largest absolute residual, and `deviation` is that residual in standard deviations.

    Input columns are preserved, and rows are keyed by `sensor_id`, `time`, `stored_at` and
    `copy_no`. Null signals count as zero residuals; the score is null if all signals are null.
    """

    def with_signals(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *(f"{sql} AS _{name}" for name, (sql, _) in _FEATURES.items())
        )

    models_df = broadcast_keys_if_small(
        _fit_sensor_models(with_signals(readings)), _MAX_BROADCAST_SENSORS
    )
    p90_scores_df = (
        _score_signals(with_signals(readings), models_df)
        .groupBy("sensor_id")
        .agg(approx_percentile("score", 0.9, 1000).alias("_decile"))
    )
    numbered_df = with_copy_number(readings)
    score = col("score") / greatest(col("_decile") / _NORMAL_DECILE, lit(1.0))
    abs_residuals = array(*(F.abs(f"_{name}") for name in SIGNALS))
    max_index = array_position(abs_residuals, array_max(abs_residuals)).cast("int")
    return (
        _score_signals(with_signals(numbered_df), models_df)
        .join(broadcast_keys_if_small(p90_scores_df), "sensor_id")
        .select(
            *numbered_df.columns,
            score.alias("score"),
            element_at(lit(list(SIGNALS)), max_index).alias("signal"),
            element_at(array(*(f"_{name}" for name in SIGNALS)), max_index).alias(
                "deviation"
            ),
            (score > threshold).alias("anomalous"),
        )
    )


def _score_signals(signals: DataFrame, models: DataFrame) -> DataFrame:
    """Replace each signal with its standardised residual and add the Mahalanobis `score`."""
    residuals = {
        f"_{name}": expr(
            f"(_{name} - level[{i}] - slope[{i}] * coalesce(_load - usual_load, 0)) / spread[{i}]"
        )
        for i, name in enumerate(SIGNALS)
    }
    values = [f"coalesce(_{name}, 0)" for name in SIGNALS]
    whitened = (
        " + ".join(
            f"whitening[{i * len(values) + j}] * {values[j]}" for j in range(i + 1)
        )
        for i in range(len(values))
    )
    squared_distance = " + ".join(f"pow({component}, 2)" for component in whitened)
    score = (
        f"if(coalesce({', '.join(residuals)}) IS NULL, NULL, sqrt({squared_distance}))"
    )
    joined_df = signals.join(models, "sensor_id")
    return joined_df.withColumns(residuals).withColumn("score", expr(score))


def _fit_sensor_models(signals: DataFrame) -> DataFrame:
    """Fit each sensor's regression and covariance from sums pre-aggregated before the shuffle."""
    baselines_df = broadcast_keys_if_small(
        _compute_sensor_baselines(signals), _MAX_BROADCAST_SENSORS
    )
    centred_cols = {
        f"_{name}": expr(f"coalesce(_{name} - {name}_level, 0)") for name in _FEATURES
    }
    is_outlier = " OR ".join(
        f"abs(_{name}) > {_OUTLIER_THRESHOLD} * {name}_spread" for name in _FEATURES
    )
    term_pairs = combinations_with_replacement(["1d", *centred_cols], 2)
    levels = array(*(expr(f"coalesce(max({name}_level), 0)") for name in _FEATURES))
    moments_df = (
        signals.join(baselines_df, "sensor_id")
        .withColumns(centred_cols)
        .withColumn("_counts", expr(f"double(NOT ({is_outlier}))"))
        .groupBy("sensor_id")
        .agg(
            array(*(expr(f"sum(_counts * {a} * {b})") for a, b in term_pairs)).alias(
                "sums"
            ),
            levels.alias("levels"),
        )
    )
    model = arrow_udf(_solve_regressions, _MODEL_SCHEMA)("sums", "levels")
    return moments_df.withColumn("model", model).select("sensor_id", "model.*")


def _solve_regressions(sums: pa.Array, levels: pa.Array) -> pa.Array:
    moments = np.zeros((len(sums), len(_FEATURES) + 1, len(_FEATURES) + 1))
    row, column = np.triu_indices(len(_FEATURES) + 1)
    upper = sums.flatten().to_numpy().reshape(len(sums), -1)
    moments[:, row, column] = moments[:, column, row] = upper / np.maximum(
        upper[:, :1], 1
    )
    means = moments[:, 0, 1:]
    variance_floor = np.diag([min_std**2 for _, min_std in _FEATURES.values()])
    covariance = (
        moments[:, 1:, 1:] - means[:, :, None] * means[:, None] + variance_floor
    )

    slope = covariance[:, 0, 1:] / covariance[:, 0, :1]
    residual_cov = covariance[:, 1:, 1:] - slope[:, :, None] * covariance[:, :1, 1:]
    residual_std = np.sqrt(residual_cov.diagonal(axis1=1, axis2=2))
    whitening = np.linalg.inv(np.linalg.cholesky(residual_cov)) * residual_std[:, None]
    level = levels.flatten().to_numpy().reshape(means.shape) + means
    fields = {
        "level": level[:, 1:],
        "slope": slope,
        "spread": residual_std,
        "whitening": whitening,
    }
    arrays = (pa.array(list(field.reshape(len(sums), -1))) for field in fields.values())
    return pa.StructArray.from_arrays([level[:, 0], *arrays], ["usual_load", *fields])


def _compute_sensor_baselines(signals: DataFrame) -> DataFrame:
    """Compute each sensor's baseline `<signal>_level` and `<signal>_spread`.

    Both use quartiles of hourly aggregates, which makes them robust to faulty hours and bounds task
    memory by the number of hours covered. The spread combines the between-hour variance with the
    median within-hour variance.
    """
    hourly_aggs = {name: f"avg(_{name})" for name in _FEATURES}
    hourly_aggs |= {f"{name}_var": f"var_pop(_{name})" for name in _FEATURES}
    sorted_stats_df = (
        signals.groupBy("sensor_id", fixed_bucket("time", HOUR))
        .agg(*(expr(sql).alias(name) for name, sql in hourly_aggs.items()))
        .groupBy("sensor_id")
        .agg(*(sort_array(collect_list(name)).alias(name) for name in hourly_aggs))
    )

    def build_quartile_sql(name: str, quartile: int) -> str:
        return f"get({name}, int(size({name}) * {quartile} / 4))"

    baseline_exprs = []
    for name, (_, min_std) in _FEATURES.items():
        between_var = f"pow(({build_quartile_sql(name, 3)} - {build_quartile_sql(name, 1)}) / {_NORMAL_IQR}d, 2)"
        within_var = build_quartile_sql(f"{name}_var", 2)
        baseline_exprs += [
            f"{build_quartile_sql(name, 2)} AS {name}_level",
            f"sqrt(greatest({between_var} + {within_var}, pow({min_std}d, 2))) AS {name}_spread",
        ]
    return sorted_stats_df.selectExpr("sensor_id", *baseline_exprs)
