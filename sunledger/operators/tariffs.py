"""Edits to the feed-in tariffs and their effect on earnings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, year

from sunledger.functions.aggregates import max_struct
from sunledger.functions.timestamps import utc_date
from sunledger.operators.joins import join_summary
from sunledger.operators.ledger import join_tariff
from sunledger.operators.quality import duplicate_keys


def apply_edits(plans: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest edit per plan, returning all plans with `old_payment` and `action`."""
    latest_edits = (
        edits.filter("plan_id IS NOT NULL")
        .groupBy(col("plan_id").alias("id"))
        .agg(max_struct("edited_at", "edit_id", "payment").alias("edit"))
    )
    action_sql = """CASE WHEN existed IS NULL THEN 'inserted'
                     WHEN payment <=> old_payment THEN 'unchanged'
                     ELSE 'updated' END"""
    return (
        plans.selectExpr("id", "payment AS old_payment", "true AS existed")
        .join(latest_edits, "id", "full")
        .selectExpr("*", "if(edit IS NULL, old_payment, edit.payment) AS payment")
        .selectExpr("id", "payment", "old_payment", f"{action_sql} AS action")
    )


def with_ambiguity_flag(plans: DataFrame) -> DataFrame:
    """Flag plans with duplicate payments, since ingestion looks up plans by payment alone."""
    duplicate_payments = duplicate_keys(
        plans.filter("payment IS NOT NULL"), ["payment"]
    )
    return join_summary(plans, duplicate_payments, ["payment"], "left").selectExpr(
        *plans.columns, "n_rows IS NOT NULL AS ambiguous"
    )


def reprice_history(
    archive: DataFrame, plans: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compute each sensor's yearly credit before and after the edits, for affected years only."""
    payments = apply_edits(plans, edits).withColumnRenamed("id", "plan_id")
    year_no = year(utc_date("bucket_1d")).alias("year_no")
    return (
        archive.groupBy("sensor_id", year_no, "plan_id")
        .agg(count("*").alias("days"), F.sum("energy_1d").alias("energy"))
        .join(payments, "plan_id")
        .groupBy("sensor_id", "year_no")
        .agg(
            expr("sum(if(payment <=> old_payment, 0, days)) AS days_affected"),
            expr("sum(energy * old_payment) AS old_credit"),
            expr("sum(energy * payment) AS new_credit"),
        )
        .filter("days_affected > 0")
    )


def tariff_history(archive: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each sensor's consecutive periods on one plan, with their energy and credit.

    Missing days do not end a period. The data is daily, which bounds the size of each sensor's
    window partition.
    """
    window = Window.partitionBy("sensor_id").orderBy("bucket_1d", "total", "plan_id")
    periods = (
        archive.withColumn(
            "switched", ~lag("plan_id").over(window).eqNullSafe(archive.plan_id)
        )
        .withColumn("period_no", count_if("switched").over(window))
        .groupBy("sensor_id", "period_no", "plan_id")
        .agg(
            F.min("bucket_1d").alias("first_day"),
            F.max("bucket_1d").alias("last_day"),
            count("*").alias("n_days"),
            F.sum("energy_1d").alias("energy"),
        )
    )
    return join_tariff(periods, plans, "left").selectExpr(
        *periods.columns, "payment", "energy * payment AS credit"
    )
