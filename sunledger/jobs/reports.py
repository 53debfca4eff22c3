"""Jobs that publish the tables behind the dashboard."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunledger import defaults
from sunledger.functions.timestamps import DAY, floor_to
from sunledger.operators.ledger import (
    Ledger,
    ledger_conflicts,
    monthly_rollup,
    yearly_rollup,
)
from sunledger.operators.panels import dashboard_values, build_panels_from_reports
from sunledger.operators.ranges import filter_time_range
from sunledger.operators.rollups import power_rollup
from sunledger.sources.history import get_archive_bounds, load_ledger
from sunledger.sources.scratch import materialize, run_concurrently
from sunledger.sources.warehouse import Warehouse, load


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: datetime | None = None,
    through: datetime | None = None,
) -> DataFrame:
    """Rebuild the daily, monthly and yearly reports and publish them atomically to `reports`.

    Readers see the previous snapshot until all three are written. If a day would be credited twice,
    its sensor is excluded from every report and the day is recorded in the snapshot's `conflicts`
    table. Readings for days after `through` are excluded. Returns the energy and credit from all
    three reports.
    """
    ledger = load_ledger(spark, data_dir, cutover, computed_through=through)
    recent = materialize(ledger.recent)
    conflicts = materialize(ledger_conflicts(recent).filter("kind = 'conflict'"))
    reports: dict[str, DataFrame] = {}

    def write_report(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{snapshot_dir}/{name}")
        reports[name] = spark.read.schema(df.schema).parquet(f"{snapshot_dir}/{name}")

    with Warehouse.for_output(spark, output_dir).snapshots(
        "reports"
    ).publish() as snapshot_dir:
        write_report(
            "daily",
            ledger.settled.unionByName(recent).join(
                conflicts, "sensor_id", "left_anti"
            ),
        )
        bounds = get_archive_bounds(Warehouse(spark, data_dir), cutover)
        days = Ledger.split(reports["daily"], bounds.settled_through).days
        run_concurrently(
            spark,
            partial(write_report, "monthly", monthly_rollup(days)),
            partial(write_report, "yearly", yearly_rollup(days)),
            partial(write_report, "conflicts", conflicts),
        )

    def select_report(name: str, payment_expr: str, energy_expr: str) -> DataFrame:
        return reports[name].selectExpr(
            f"'{name}' AS report",
            "sensor_id",
            "time",
            f"{payment_expr} AS payment",
            f"{energy_expr} AS energy",
            "credit",
        )

    return (
        select_report("daily", "payment", "energy")
        .union(select_report("monthly", "NULL", "energy_sum"))
        .union(select_report("yearly", "NULL", "energy_sum"))
    )


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the 'daily', 'monthly', 'yearly' or 'conflicts' table from the current snapshot."""
    snapshot_dir = Warehouse(spark, output_dir).snapshots("reports").current()
    return spark.read.parquet(f"{snapshot_dir}/{name}")


def serve_stored_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = defaults.NOW,
    tz: str = defaults.VIEWER_ZONE,
) -> DataFrame:
    """Build the dashboard panels from `reports` and `power_rollup` in the output directory.

    All daily and monthly metrics come from one snapshot; only today's energy comes from readings.
    The refresh jobs keep both tables up to date, so this job builds a table only if it is missing:
    the reports from completed days, and the power rollup for dates within the retention period.
    """
    warehouse = Warehouse.for_output(spark, output_dir)
    readings = load(spark, data_dir, "readings")
    snapshots = warehouse.snapshots("reports")
    power_table = warehouse.table("power_rollup")
    if not snapshots.exists:
        last_day = floor_to(now - defaults.DAILY_LAG, DAY) - DAY
        refresh_reports(spark, data_dir, warehouse.folder, through=last_day)
    if not power_table.exists:
        first_day = floor_to(now - defaults.POWER_RETENTION, DAY)
        power_table.replace(power_rollup(filter_time_range(readings, first_day, now)))
    snapshot_dir = snapshots.current()
    daily, monthly = (
        spark.read.parquet(f"{snapshot_dir}/{name}") for name in ("daily", "monthly")
    )
    return build_panels_from_reports(
        daily, monthly, power_table.read(), readings, now, tz
    )


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = defaults.NOW,
    tz: str = "UTC",
) -> DataFrame:
    """Overwrite `dashboard` with the single-value panels for every registered inverter."""
    table = Warehouse.for_output(spark, output_dir).table("dashboard")
    sensors = load(spark, data_dir, "sensors")
    readings = load(spark, data_dir, "readings")
    table.replace(
        dashboard_values(sensors, readings, load_ledger(spark, data_dir).rows, now, tz)
    )
    return table.read()
