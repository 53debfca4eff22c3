"""Earnings reports built on the ledger of archived and computed days.

`cutover` is the last day of the archive. It defaults to the value recorded in the stored archive.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import ledger, tariffs
from sunledger.sources.history import load_ledger
from sunledger.sources.warehouse import load


def daily_ledger(
    spark: SparkSession, data_dir: str, cutover: datetime | None = None
) -> DataFrame:
    """Return all archived days and computed post-cutover days, each priced at its tariff."""
    return load_ledger(spark, data_dir, cutover).rows


def monthly_rollup(
    spark: SparkSession, data_dir: str, cutover: datetime | None = None
) -> DataFrame:
    """Aggregate energy, credit and power statistics per inverter and month."""
    return ledger.monthly_rollup(load_ledger(spark, data_dir, cutover).days)


def yearly_rollup(
    spark: SparkSession, data_dir: str, cutover: datetime | None = None
) -> DataFrame:
    """Aggregate energy, credit, power statistics and day counts per inverter and year."""
    return ledger.yearly_rollup(load_ledger(spark, data_dir, cutover).days)


def ledger_conflicts(
    spark: SparkSession, data_dir: str, cutover: datetime | None = None
) -> DataFrame:
    """Find duplicate (inverter, day) keys in the ledger and classify their cause."""
    return ledger.ledger_conflicts(load_ledger(spark, data_dir, cutover).recent)


def tariff_settlement(
    spark: SparkSession, data_dir: str, cutover: datetime | None = None
) -> DataFrame:
    """Aggregate fleet energy and credit by year, month and rate, with subtotals."""
    return ledger.tariff_settlement(load_ledger(spark, data_dir, cutover).rows)


def reprice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of pending tariff edits on each inverter's archived yearly credit."""
    return tariffs.reprice_history(
        load(spark, data_dir, "archive_days"),
        load(spark, data_dir, "tariff_plans"),
        load(spark, data_dir, "tariff_edits"),
    )


def tariff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inverter's tariff plan periods and the credit earned in each."""
    return tariffs.tariff_history(
        load(spark, data_dir, "archive_days"), load(spark, data_dir, "tariff_plans")
    )
