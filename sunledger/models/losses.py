"""Quadratic model of inverter conversion loss as a function of DC power."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_distinct, covar_pop, expr, var_pop

from sunledger.functions.electrical import dc_power
from sunledger.operators.diagnostics import with_inverter_type
from sunledger.sources.scratch import materialize


def inverter_loss_model(
    readings: DataFrame, sensors: DataFrame, min_loads: int = 10
) -> DataFrame:
    """Fit a least-squares quadratic of loss (W) on DC power `x` (kW) for each inverter type.

    The three terms model self-consumption, switching losses and resistive losses. Readings whose
    output exceeds twice their input are excluded as spikes. Types with fewer than `min_loads`
    distinct loads are also excluded.

    A single aggregation computes central moments, avoiding the catastrophic cancellation of raw
    fourth-power sums. The loss is then projected onto `x - mean` and its orthogonal quadratic.
    """
    samples = (
        with_inverter_type(readings, sensors.filter("inverter_type IS NOT NULL"))
        .withColumn("dc", dc_power())
        .filter("grid_power > 0 AND grid_power <= 2 * dc")
        .selectExpr("inverter_type", "dc / 1000 AS x", "dc - grid_power AS loss")
    )
    moments = samples.groupBy("inverter_type").agg(
        count("*").alias("n_readings"),
        expr("bit_count(bit_or(shiftleft(1L, hash(x) & 63))) AS least_loads"),
        avg("x").alias("mean_x"),
        var_pop("x").alias("m2"),
        expr("skewness(x) * pow(var_pop(x), 1.5) AS m3"),
        expr("(kurtosis(x) + 3) * pow(var_pop(x), 2) AS m4"),
        avg("loss").alias("mean_loss"),
        var_pop("loss").alias("var_loss"),
        covar_pop("x", "loss").alias("along_line"),
        expr(
            "covar_pop(x * x, loss) - 2 * avg(x) * covar_pop(x, loss) AS along_square"
        ),
    )
    return (
        _filter_by_distinct_loads(materialize(moments), samples, min_loads)
        .selectExpr("*", "along_square - m3 / m2 * along_line AS along_bend")
        .selectExpr(
            "*",
            "coalesce(try_divide(along_bend, m4 - m3 * m3 / m2 - m2 * m2), 0) AS bend",
        )
        .selectExpr("*", "(along_line - bend * m3) / m2 AS slope")
        .selectExpr(
            "inverter_type",
            "n_readings",
            "mean_loss - slope * mean_x + bend * (mean_x * mean_x - m2) AS loss_fixed",
            "slope - 2 * bend * mean_x AS loss_linear",
            "bend AS loss_square",
            "sqrt(greatest(0, var_loss - pow(along_line, 2) / m2 - bend * along_bend)) AS rmse",
        )
    )


def _filter_by_distinct_loads(
    moments: DataFrame, samples: DataFrame, min_loads: int
) -> DataFrame:
    """Keep inverter types with at least `min_loads` distinct loads.

    `least_loads` counts occupied hash buckets, a lower bound that suffices for nearly every type.
    The readings are rescanned for an exact distinct count only if a type's bound is too low.
    """
    unverified_types = moments.filter(f"least_loads < {min_loads}")
    if unverified_types.isEmpty():
        return moments
    excluded_types = (
        samples.join(unverified_types, "inverter_type", "left_semi")
        .groupBy("inverter_type")
        .agg(count_distinct("x").alias("n_loads"))
        .filter(f"n_loads < {min_loads}")
    )
    return moments.join(excluded_types, "inverter_type", "left_anti")
