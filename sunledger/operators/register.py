"""Sensor registry operators: submission validation, identity tracking and hardware swaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sunledger.operators.components import connected_components
from sunledger.operators.joins import join_summary
from sunledger.operators.messages import MESSAGE_ORDER
from sunledger.operators.quality import validate_columns, with_exists_flag
from sunledger.operators.timelines import (
    collapse_runs,
    get_latest_rows,
    with_adjacent_rows,
)
from sunledger.schemas import IDENTITY_COLUMNS, MAX_IDENTITY_LENGTH
from sunledger.sources.scratch import materialize


def classify_submissions(submissions: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each submission, or null if it can be registered.

    If several valid submissions request the same new id, only the earliest is accepted.
    """
    validated = validate_columns(
        submissions, ["sensor_id"], dict.fromkeys(IDENTITY_COLUMNS, MAX_IDENTITY_LENGTH)
    )
    earliest = (
        validated.filter("reason IS NULL")
        .groupBy("sensor_id")
        .agg(F.min("submission_id").alias("earliest_id"))
    )
    requested_ids = with_exists_flag(earliest, "sensor_id", sensors, "registered")
    reason_sql = """CASE WHEN reason IS NOT NULL THEN reason
                     WHEN registered THEN 'already_registered'
                     WHEN submission_id > earliest_id THEN 'id_taken' END"""
    return (
        join_summary(validated, requested_ids, ["sensor_id"], "left")
        .withColumn("reason", expr(reason_sql))
        .drop("earliest_id", "registered")
    )


def sync_identity(sensors: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert each sensor's latest identity report into the registry and add the `action` taken."""
    fields = ", ".join(IDENTITY_COLUMNS)
    latest_reports = get_latest_rows(reports, MESSAGE_ORDER).selectExpr(
        "sensor_id AS id", f"struct({fields}) AS reported", "time AS reported_at"
    )
    action_sql = """CASE WHEN registered IS NULL THEN 'inserted'
                     WHEN reported <> registered THEN 'updated'
                     ELSE 'unchanged' END"""
    other_columns = [
        name for name in sensors.columns if name not in ("id", *IDENTITY_COLUMNS)
    ]
    return (
        sensors.selectExpr("id", f"struct({fields}) AS registered", *other_columns)
        .join(latest_reports, "id", "full")
        .selectExpr("*", "coalesce(reported, registered) AS identity")
        .selectExpr(
            "id", "identity.*", *other_columns, f"{action_sql} AS action", "reported_at"
        )
    )


def identity_history(reports: DataFrame) -> DataFrame:
    """Return each sensor's identity versions with their validity periods (SCD Type 2)."""
    timeline = MESSAGE_ORDER.fitted(reports)
    versions = with_adjacent_rows(
        collapse_runs(reports, timeline, IDENTITY_COLUMNS),
        timeline,
        ["time"],
        {"following": 1},
        position="version_no",
    )
    return versions.selectExpr(
        "sensor_id",
        "version_no",
        *IDENTITY_COLUMNS,
        "time AS valid_from",
        "following.time AS valid_to",
        "n_rows AS n_reports",
    )


def hardware_swap_groups(sensor_serials: DataFrame) -> DataFrame:
    """Group sensors into connected components linked by shared serial numbers.

    `sensor_serials` has `sensor_id` and `serial_num`. The group id is the group's smallest sensor
    id. Each sensor is linked only to the smallest id with the same serial number, so the edge
    count stays linear rather than quadratic when thousands of devices share a placeholder.
    """
    sensor_serials = materialize(
        sensor_serials.filter("sensor_id IS NOT NULL").distinct()
    )
    with_serial = sensor_serials.filter("serial_num <> ''")
    min_ids = with_serial.groupBy("serial_num").agg(
        F.min("sensor_id").alias("smallest_id")
    )
    edges = join_summary(with_serial, min_ids, ["serial_num"]).select(
        "sensor_id", "smallest_id"
    )
    members = (
        sensor_serials.selectExpr("sensor_id", "sensor_id AS group_id")
        .union(connected_components(edges))
        .groupBy("sensor_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_summary(members, group_sizes, ["group_id"])
