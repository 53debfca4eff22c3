"""Compare output with nameplate ratings: inverter clipping and specific yield."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit, try_divide, when

from sunledger.functions.timestamps import (
    FIVE_MINUTES,
    HOUR,
    calendar_bucket,
    fixed_bucket,
)
from sunledger.operators.archive import filter_usable_days
from sunledger.operators.joins import broadcast_keys_if_small
from sunledger.operators.medians import exact_median
from sunledger.sources.scratch import materialize

# Fractions of rated output: clipping starts at CLIPPED_LOAD; above PLAUSIBLE_LOAD is an outlier.
CLIPPED_LOAD, PLAUSIBLE_LOAD = 0.99, 1.1
# Load range in which output is proportional to irradiance.
LINEAR_LOAD_RANGE = (0.5, 0.9)


def power_clipping(samples: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute clipped minutes and kWh lost for each hour in which an inverter ran at rated power.

    Potential output is estimated as irradiance times the plant's median gain at medium load.
    Distinct samples are weighted equally within each five-minute bucket, so the logger's reporting
    rate does not bias the result.
    """
    ac_ratings = ratings.filter("ac_rated > 0").select("sensor_id", "ac_rated")
    valid_samples = materialize(
        samples.select("sensor_id", "time", "grid_power", "irradiance")
        .join(broadcast_keys_if_small(ac_ratings), "sensor_id")
        .withColumn("load", try_divide("grid_power", "ac_rated"))
        .filter(col("load") <= PLAUSIBLE_LOAD)
        .drop("ac_rated")
        .distinct()
    )
    linear_samples = valid_samples.filter(
        col("load").between(*LINEAR_LOAD_RANGE) & (col("irradiance") > 0)
    )
    ratios = linear_samples.withColumn("ratio", try_divide("grid_power", "irradiance"))
    gains = exact_median(ratios, ["sensor_id"], "ratio", "gain")

    is_clipped = col("load") >= CLIPPED_LOAD
    excess_watts = expr("gain * irradiance - grid_power")
    lost_watts = when(
        is_clipped & excess_watts.isNotNull(), greatest(excess_watts, lit(0.0))
    )
    bucket_hours = FIVE_MINUTES / HOUR
    return (
        valid_samples.join(broadcast_keys_if_small(gains), "sensor_id", "left")
        .groupBy("sensor_id", fixed_bucket("time", FIVE_MINUTES).alias("bucket"))
        .agg(
            avg(is_clipped.cast("int")).alias("share"),
            (F.sum(lost_watts) / count("*")).alias("watts"),
        )
        .filter("share > 0")
        .groupBy("sensor_id", fixed_bucket("bucket", HOUR).alias("hour_start"))
        .agg(
            (F.sum("share") * 60 * bucket_hours).alias("clipped_minutes"),
            (F.sum("watts") * bucket_hours / 1000).alias("energy_lost"),
        )
    )


def specific_yield(
    archive: DataFrame, ratings: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Compute kWh per installed kW and capacity factor for each rated sensor and UTC month.

    `peer_ratio` compares that yield with the median on the same grid on the same days. Unlike a
    comparison with a sensor's own best day, it reveals installations that always underperformed.
    """
    region_day_key = ["grid_standard", "bucket_1d"]
    regions = sensors.selectExpr("id AS sensor_id", "grid_standard")
    plants = ratings.filter("dc_rated > 0").join(regions, "sensor_id", "left")
    daily = filter_usable_days(archive).join(
        broadcast_keys_if_small(plants), "sensor_id"
    )
    daily = daily.withColumn("yield", expr("try_divide(energy_1d, dc_rated / 1000)"))
    benchmarks = exact_median(daily, region_day_key, "yield", "benchmark")
    rated_energy_sql = "24 * count(*) * max(if(ac_rated > 0, ac_rated, NULL)) / 1000"
    return (
        daily.join(broadcast_keys_if_small(benchmarks), region_day_key, "left")
        .groupBy("sensor_id", calendar_bucket("bucket_1d", "month").alias("time"))
        .agg(
            count("*").alias("n_days"),
            F.sum("yield").alias("specific_yield"),
            expr(f"try_divide(sum(energy_1d), {rated_energy_sql}) AS capacity_factor"),
            expr("try_divide(sum(yield), sum(benchmark)) AS peer_ratio"),
        )
    )
