"""Health checks on raw readings, covering counters, data delivery, hardware and the grid."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sunledger.defaults import DAILY_HORIZON, NOW
from sunledger.functions.timestamps import DAY, as_utc, floor_to
from sunledger.operators import clocks, counters, diagnostics, quality, sketches
from sunledger.sources.warehouse import load


def uncredited_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counter increase between days, which the daily rollup does not credit."""
    return counters.uncredited_energy(
        load(spark, data_dir, "readings"), load(spark, data_dir, "tariff_plans")
    )


def late_data_losses(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = NOW,
    horizon: timedelta = DAILY_HORIZON,
) -> DataFrame:
    """Compute the energy and credit that a daily refresh misses due to late-arriving readings.

    Assumes the refresh runs daily at the same time of day as `run_time`.
    """
    midnight = floor_to(run_time, DAY)
    cutoff_offset = horizon - (midnight + horizon - as_utc(run_time)) % DAY
    return counters.late_data_losses(
        load(spark, data_dir, "readings"),
        load(spark, data_dir, "tariff_plans"),
        cutoff_offset,
    )


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lifetime counter decreases and classify each as a reset, a glitch or unconfirmed."""
    return counters.counter_drops(load(spark, data_dir, "readings"))


def energy_from_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate each inverter's power into daily energy for comparison with its counter."""
    return counters.energy_from_power(load(spark, data_dir, "readings"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (sensor_id, time) keys in the readings, which skew mean power."""
    return quality.duplicate_keys(
        load(spark, data_dir, "readings"), ["sensor_id", "time"]
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per arrival day by whether they were in time for the rollups or too late."""
    return quality.arrival_delays(load(spark, data_dir, "readings"))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logger's daily clock offset and count the rows that arrived in backlogs."""
    readings, samples = (
        load(spark, data_dir, name).select("sensor_id", "time", "stored_at")
        for name in ("readings", "plant_samples")
    )
    return clocks.clock_offsets(readings.union(samples))


def efficiency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion efficiency per inverter type and DC load bucket."""
    return diagnostics.efficiency_curve(
        load(spark, data_dir, "readings"), load(spark, data_dir, "sensors")
    )


def string_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily balance of each inverter's two DC strings and flag any weak string."""
    return diagnostics.string_imbalance(load(spark, data_dir, "readings"))


def grid_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which grid voltage or frequency was out of range."""
    return diagnostics.grid_excursions(load(spark, data_dir, "readings"))


def insulation_trend(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute each inverter's insulation resistance level and slope over the last ten days."""
    return diagnostics.insulation_trend(load(spark, data_dir, "readings"), now)


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a logger repeatedly sent identical values."""
    return diagnostics.stuck_readings(load(spark, data_dir, "readings"))


def measure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet-wide quantiles per measure, for setting limits and detecting drift."""
    return sketches.measure_quantiles(load(spark, data_dir, "readings"))


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of inverters feeding the grid per hour and trailing 24-hour window."""
    return sketches.active_sensors(load(spark, data_dir, "readings"))
