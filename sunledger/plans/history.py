"""Yield comparisons and data quality checks on the daily archive."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import archive
from sunledger.sources.warehouse import load


def top_producers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` inverters by energy for each inverter type and archived month."""
    return archive.top_producers(
        load(spark, data_dir, "archive_days"), load(spark, data_dir, "sensors"), top_n
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inverter's monthly yield with the prior year and add year-to-date totals."""
    return archive.year_over_year(load(spark, data_dir, "archive_days"))


def archive_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive gaps and days whose energy does not reconcile with the next day's counter."""
    return archive.archive_continuity(load(spark, data_dir, "archive_days"))


def peer_underperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an inverter's relative yield was below half the median of its grid peers."""
    return archive.peer_underperformance(
        load(spark, data_dir, "archive_days"), load(spark, data_dir, "sensors")
    )
