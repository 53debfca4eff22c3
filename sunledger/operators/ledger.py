"""The ledger of daily energy and credit, and the reports built on it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    min_by,
    month,
    year,
)

from sunledger.functions.timestamps import calendar_bucket, timestamp_literal, utc_date
from sunledger.schemas import DAY_COLUMNS, SENSOR_KEY


@dataclass(frozen=True)
class Ledger:
    """Priced daily rows, split in two so that deduplication need not shuffle years of history.

    `settled` has one row per sensor and day. `recent` holds the later days, on which a sensor can
    have several rows: one per tariff, or conflicting archived and computed rows.
    """

    settled: DataFrame
    recent: DataFrame

    @classmethod
    def split(cls, df: DataFrame, settled_through: datetime) -> Ledger:
        is_settled = col("time") <= timestamp_literal(settled_through)
        return cls(df.filter(is_settled), df.filter(~is_settled))

    @property
    def rows(self) -> DataFrame:
        return self.settled.unionByName(self.recent)

    @property
    def days(self) -> DataFrame:
        """One row per sensor and day."""
        return self.settled.drop("payment").unionByName(merge_days(self.recent))


def daily_ledger(
    archive: DataFrame,
    daily: DataFrame,
    plans: DataFrame,
    cutover: datetime,
    settled_through: datetime | None = None,
) -> Ledger:
    """Union all archived days with the computed days after the cutover, and price them.

    Identical rows are deduplicated. The archive must have one row per sensor and day up to
    `settled_through`, which defaults to the cutover and must not be later.
    """
    archived = Ledger.split(price_days(archive, plans), settled_through or cutover)
    computed = price_days(filter_after_cutover(daily, cutover), plans)
    # One shuffle serves both deduplication and the later merge or comparison of a day's rows.
    recent = archived.recent.unionByName(computed).repartition("sensor_id", "time")
    return Ledger(archived.settled, recent.distinct())


def filter_after_cutover(daily: DataFrame, cutover: datetime) -> DataFrame:
    """Return the days strictly after the cutover, the last archived day."""
    return daily.filter(col("bucket_1d") > timestamp_literal(cutover))


def join_tariff(days: DataFrame, plans: DataFrame, how: str = "inner") -> DataFrame:
    """Add the plan's `payment`. Plans have no validity dates, so an edit reprices all history."""
    return days.join(plans.selectExpr("id AS plan_id", "payment"), "plan_id", how)


def with_credit(priced: DataFrame) -> DataFrame:
    """Add the unrounded `credit` and rename columns to match the ledger schema."""
    return priced.withColumn("credit", expr("energy_1d * payment")).withColumnsRenamed(
        {"bucket_1d": "time", "energy_1d": "energy"}
    )


def price_days(days: DataFrame, plans: DataFrame) -> DataFrame:
    """Convert archived or computed days to ledger rows, dropping days with an unknown plan."""
    return with_credit(join_tariff(days.select(*DAY_COLUMNS), plans)).select(
        "sensor_id",
        "time",
        "energy",
        "credit",
        "total",
        "payment",
        "power_avg",
        "power_max",
    )


def merge_days(df: DataFrame) -> DataFrame:
    """Merge ledger rows per sensor and day, such as those before and after a tariff change."""
    return df.groupBy("sensor_id", "time").agg(
        F.sum("energy").alias("energy"),
        F.sum("credit").alias("credit"),
        F.min("total").alias("total"),
        avg("power_avg").alias("power_avg"),
        F.max("power_max").alias("power_max"),
    )


def monthly_rollup(
    days: DataFrame, group_cols: Sequence[str] = SENSOR_KEY
) -> DataFrame:
    """Aggregate energy, credit and power per UTC month. Expects one row per key and day."""
    return _period_rollup(days, "month", group_cols).drop("days")


def yearly_rollup(days: DataFrame, group_cols: Sequence[str] = SENSOR_KEY) -> DataFrame:
    """Compute the `monthly_rollup` statistics per UTC year, plus the number of days present."""
    return _period_rollup(days, "year", group_cols)


def _period_rollup(days: DataFrame, unit: str, group_cols: Sequence[str]) -> DataFrame:
    return days.groupBy(*group_cols, calendar_bucket("time", unit).alias("time")).agg(
        count("*").alias("days"),
        F.sum("energy").alias("energy_sum"),
        F.sum("credit").alias("credit"),
        min_by("total", "time").alias("total"),
        F.min("energy").alias("energy_min"),
        avg("energy").alias("energy_avg"),
        F.max("energy").alias("energy_max"),
        avg("power_avg").alias("power_avg"),
        F.max("power_max").alias("power_max"),
    )


def monthly_totals(df: DataFrame, group_cols: Sequence[str] = SENSOR_KEY) -> DataFrame:
    """Sum energy and credit per UTC month. Ledger rows need not be merged by day first."""
    return df.groupBy(*group_cols, calendar_bucket("time", "month").alias("time")).agg(
        F.sum("energy").alias("energy"), F.sum("credit").alias("credit")
    )


def ledger_conflicts(df: DataFrame) -> DataFrame:
    """Find sensor days with multiple ledger rows.

    Rows at different payments are a harmless 'tariff_split'. Two at the same payment are a
    'conflict': the day would be paid twice.
    """
    per_payment = df.groupBy("sensor_id", "time", "payment").agg(
        count("*").alias("n"),
        F.min("energy").alias("low"),
        F.max("energy").alias("high"),
    )
    return (
        per_payment.groupBy("sensor_id", "time")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("if(max(n) > 1, 'conflict', 'tariff_split') AS kind"),
            F.min("low").alias("energy_min"),
            F.max("high").alias("energy_max"),
        )
        .filter("n_rows > 1")
    )


def tariff_settlement(df: DataFrame) -> DataFrame:
    """Compute the fleet's credit per year, month and rate, with subtotals and a grand total.

    Counter glitches produce huge daily values of either sign, so a plain sum would lose precision
    on the small ones. Integer parts, which add up exactly, are summed separately from fractions.
    """
    date = utc_date("time")
    amounts = ("energy", "credit")
    # Pre-aggregate by sensor and month, because the rollup expands each input row into four.
    sensor_months = (
        df.filter("credit IS NOT NULL")
        .groupBy(
            "sensor_id",
            year(date).alias("year_no"),
            month(date).alias("month_no"),
            "payment",
        )
        .agg(
            *(expr(f"sum(rint({name})) AS {name}_whole") for name in amounts),
            *(
                expr(f"sum({name} - rint({name})) AS {name}_fraction")
                for name in amounts
            ),
            count("*").alias("n_rows"),
        )
    )
    grain = """CASE grouping_id() WHEN 0 THEN 'rate' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
               ELSE 'all' END"""
    rollup_cols = ("year_no", "month_no", "payment")
    return (
        sensor_months.rollup(*rollup_cols)
        .agg(
            expr(grain).alias("grain"),
            *(
                expr(f"sum({name}_whole) + sum({name}_fraction) AS {name}")
                for name in amounts
            ),
            F.sum("n_rows").alias("n_rows"),
            count_distinct("sensor_id").alias("n_sensors"),
        )
        .select("grain", *rollup_cols, *amounts, "n_rows", "n_sensors")
    )
