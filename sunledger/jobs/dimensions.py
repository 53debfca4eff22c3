"""Jobs that maintain the sensor registry and tariff dimension tables.

Each job updates its table in the output directory, initializing it from the input if it is missing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunledger.operators.messages import extract_identity_reports
from sunledger.operators.register import classify_submissions, sync_identity
from sunledger.operators.tariffs import apply_edits, with_ambiguity_flag
from sunledger.schemas import IDENTITY_COLUMNS
from sunledger.sources.scratch import materialize, run_concurrently
from sunledger.sources.tables import Table
from sunledger.sources.warehouse import Warehouse


def load_sensor_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid submissions into `sensors` and quarantine the rest in `rejected_submissions`.

    Returns the registry, with `submission_id` set for devices added from a submission.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    registry = target.table("sensors")
    quarantine = target.table("rejected_submissions")
    sensors = _read_current_registry(registry, source)
    submissions = registry.without_stored(
        source.read("sensor_submissions"), ["submission_id"]
    )
    classified = materialize(classify_submissions(submissions, sensors))
    accepted = classified.filter("reason IS NULL").selectExpr(
        "sensor_id AS id", *IDENTITY_COLUMNS, "submission_id"
    )
    # Rejection reasons depend on the current registry state, so write them before updating it.
    quarantine.append_new(classified.filter("reason IS NOT NULL"), ["submission_id"])
    _replace_dimension(registry, sensors.unionByName(accepted))
    return registry.read()


def sync_sensor_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each inverter's latest reported identity into `sensors`.

    Returns the registry with the action this run applied to each row.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    registry = target.table("sensors")
    sensors = _read_current_registry(registry, source)
    synced = materialize(
        sync_identity(sensors, extract_identity_reports(source.read("messages")))
    )
    _replace_dimension(registry, synced.select(*sensors.columns))
    return synced.drop("submission_id")


def merge_tariff_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each plan's latest edit into `tariff_plans`.

    Edits with a null `plan_id` are quarantined in `rejected_edits`. Returns the plans with the
    action this run applied to each and a flag for payments that are now ambiguous.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    plans_table = target.table("tariff_plans")
    plans = plans_table.read() if plans_table.exists else source.read("tariff_plans")
    edits = source.read("tariff_edits")
    merged = materialize(apply_edits(plans, edits))
    rejected = edits.filter("plan_id IS NULL").withColumn(
        "reason", lit("missing_plan_id")
    )
    run_concurrently(
        spark,
        lambda: _replace_dimension(plans_table, merged.select("id", "payment")),
        lambda: target.table("rejected_edits").append_new(rejected, ["edit_id"]),
    )
    return with_ambiguity_flag(merged)


def _read_current_registry(registry: Table, source: Warehouse) -> DataFrame:
    if registry.exists:
        return registry.read()
    return source.read("sensors").selectExpr("*", "bigint(NULL) AS submission_id")


def _replace_dimension(table: Table, df: DataFrame) -> None:
    """Store a dimension unless an id is missing or repeated, which would corrupt every join."""
    violations = df.groupBy("id").count().filter("id IS NULL OR count > 1")
    if (row := violations.first()) is not None:
        raise ValueError(
            f"id {row.id} is missing or repeated; {table.root.path} is unchanged"
        )
    table.replace(df)
