"""Model-based estimates of quantities that the fleet does not report directly."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger import defaults
from sunledger.functions.timestamps import FIVE_MINUTES, shift_timestamp
from sunledger.models import (
    alarm_losses,
    anomalies,
    degradation,
    expected_yield,
    losses,
    profiles,
    sites,
)
from sunledger.models.weather_peers import weather_peers
from sunledger.operators.messages import extract_state_log
from sunledger.operators.rollups import power_rollup
from sunledger.sources.history import get_archive_bounds
from sunledger.sources.warehouse import Warehouse, load


def sun_altitude_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inverter's five-minute power with the solar altitude at its site.

    The sensor registry has no coordinates, so locations are estimated from all readings with a
    plausible event time: at most one retention period before arrival and five minutes after it.
    """
    readings = load(spark, data_dir, "readings")
    min_time = shift_timestamp("stored_at", -defaults.READINGS_RETENTION)
    valid_readings = readings.filter(
        col("time").between(min_time, shift_timestamp("stored_at", FIVE_MINUTES))
    )
    site_locations = sites.locate_sites(power_rollup(valid_readings))
    return sites.sun_altitude_overlay(power_rollup(readings), site_locations)


def degradation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each installation's annual yield loss, adjusted for season, weather and soiling."""
    return degradation.degradation_rates(
        load(spark, data_dir, "archive_days"), load(spark, data_dir, "sensors")
    )


def weather_peers_approx(
    spark: SparkSession, data_dir: str, cutover: datetime | None = None
) -> DataFrame:
    """Find each inverter's three closest peers by yield pattern in the archive's last 28 days."""
    warehouse = Warehouse(spark, data_dir)
    return weather_peers(
        warehouse.read("archive_days"), get_archive_bounds(warehouse, cutover).cutover
    )


def expected_daily_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected energy per archived day from installation size and regional weather."""
    return expected_yield.expected_daily_yield(
        load(spark, data_dir, "archive_days"), load(spark, data_dir, "sensors")
    )


def production_profile_clusters(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Cluster inverters by daily production profile, which reflects their site and orientation."""
    profiles_df = profiles.production_profiles(load(spark, data_dir, "readings"))
    return profiles.cluster_profiles(profiles_df, k)


def inverter_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model conversion loss as a function of DC power for each inverter type."""
    return losses.inverter_loss_model(
        load(spark, data_dir, "readings"), load(spark, data_dir, "sensors")
    )


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against its inverter's baseline to detect faults that raise no alarm."""
    return anomalies.reading_anomaly_scores(load(spark, data_dir, "readings"))


def alarm_energy_losses(
    spark: SparkSession, data_dir: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Estimate the energy and credit lost to each device alarm, for prioritizing repairs."""
    state_log = extract_state_log(load(spark, data_dir, "messages"))
    input_dfs = (
        load(spark, data_dir, name) for name in ("readings", "sensors", "tariff_plans")
    )
    return alarm_losses.alarm_energy_losses(state_log, *input_dfs, now)
