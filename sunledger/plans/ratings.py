"""Production metrics relative to each installation's rated power."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import ratings
from sunledger.sources.warehouse import load


def power_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an inverter clipped at its rated power and estimate the energy lost."""
    return ratings.power_clipping(
        load(spark, data_dir, "plant_samples"), load(spark, data_dir, "sensor_ratings")
    )


def specific_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly yield per installed kW, capacity factor and yield relative to grid peers."""
    table_names = ("archive_days", "sensor_ratings", "sensors")
    return ratings.specific_yield(
        *(load(spark, data_dir, name) for name in table_names)
    )
