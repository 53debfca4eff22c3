"""Fleet-wide statistics that use mergeable sketches to avoid shuffling raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, hll_sketch_agg

from sunledger.functions.timestamps import HOUR, fixed_bucket, utc_date
from sunledger.schemas import MEASURES


def measure_quantiles(readings: DataFrame, sketch_size: int = 8000) -> DataFrame:
    """Compute the count, min, max and 1st, 50th and 99th percentiles per measure and UTC date.

    Percentiles are estimated with randomised KLL sketches. At the default size, the normalised
    rank error is below 0.04% with 99% confidence. The other statistics are exact.
    """
    summaries = (
        expr(
            f"""struct(count({name}) AS n_values,
                       min({name}) AS value_min,
                       max({name}) AS value_max,
                       kll_sketch_agg_double({name}, {sketch_size}) AS sketch) AS {name}"""
        )
        for name in MEASURES
    )
    return (
        readings.groupBy(utc_date("time").alias("utc_date"))
        .agg(*summaries)
        .unpivot("utc_date", list(MEASURES), "measure", "summary")
        .select("utc_date", "measure", "summary.*")
        .filter("n_values > 0")
        .selectExpr(
            "*",
            "kll_sketch_get_quantile_double(sketch, array(0.01d, 0.5d, 0.99d)) AS q",
        )
        .selectExpr("* EXCEPT (sketch, q)", "q[0] AS p01", "q[1] AS p50", "q[2] AS p99")
    )


def active_sensors(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct sensors with positive grid power per UTC hour and trailing 24 hours.

    Each hour has a HyperLogLog sketch of `2 ** precision` registers (0.8% standard error by
    default), which is replicated to the next 23 hours to build the rolling window.
    """
    hourly_sketches = (
        readings.filter("grid_power > 0")
        .groupBy(fixed_bucket("time", HOUR).alias("hour"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("sensor_id", precision).alias("sketch"),
        )
    )
    return (
        hourly_sketches.selectExpr("*", "explode(sequence(0, 23)) AS age")
        .groupBy(
            expr("timestamp_seconds(unix_seconds(hour) + age * 3600) AS hour_start")
        )
        .agg(
            expr("sum(n) FILTER (WHERE age = 0) AS n_readings"),
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS sensors_1h"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS sensors_24h"),
        )
        .filter("n_readings IS NOT NULL")
    )
