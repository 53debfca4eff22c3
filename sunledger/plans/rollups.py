"""Energy and power rollups over all readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import rollups
from sunledger.operators.ledger import join_tariff, with_credit
from sunledger.sources.warehouse import load


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy, opening counter and grid power per UTC day, inverter and tariff plan."""
    return rollups.daily_rollup(load(spark, data_dir, "readings"))


def daily_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy and credit from the readings per UTC day, inverter and known tariff plan."""
    daily_with_tariff = join_tariff(
        daily_rollup(spark, data_dir), load(spark, data_dir, "tariff_plans")
    )
    return with_credit(daily_with_tariff).select(
        "sensor_id", "plan_id", "time", "energy", "payment", "credit"
    )


def power_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute mean grid and string power per inverter."""
    return rollups.power_rollup(load(spark, data_dir, "readings"))


def fleet_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute fleet-wide power as pooled means and total feed-in."""
    return rollups.fleet_power(load(spark, data_dir, "readings"))


def local_calendar_energy(
    spark: SparkSession,
    data_dir: str,
    time_zones: Sequence[str] = ("Europe/Berlin", "Australia/Adelaide"),
) -> DataFrame:
    """Aggregate energy per inverter by local calendar day, month and year in each time zone."""
    return rollups.local_calendar_energy(load(spark, data_dir, "readings"), time_zones)
