"""Jobs that convert polls to messages and ingest messages as readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sunledger import defaults
from sunledger.jobs.dimensions import merge_tariff_edits, sync_sensor_identity
from sunledger.operators import ingest
from sunledger.operators.ledger import join_tariff, with_credit
from sunledger.operators.messages import (
    MESSAGE_KEY,
    decode_live,
    scan_messages,
    with_digest,
)
from sunledger.operators.polls import build_poll_messages
from sunledger.operators.quality import find_duplicates_and_orphans
from sunledger.operators.rollups import day_partials, finish_days
from sunledger.sources.scratch import materialize, run_concurrently
from sunledger.sources.tables import CommitMetadata, Table
from sunledger.sources.warehouse import Warehouse


def publish_polls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = defaults.TOPIC_PREFIX,
) -> DataFrame:
    """Convert the poll log to live, state and status messages and append new ones to `messages`."""
    message_log = Warehouse.for_output(spark, output_dir).table("messages")
    polls = Warehouse(spark, data_dir).read("polls")
    messages = with_digest(build_poll_messages(polls, prefix))
    message_log.append(
        message_log.without_stored(
            messages, MESSAGE_KEY, _get_date_partitions(polls, message_log)
        )
    )
    return message_log.read().selectExpr(
        "poll_id", "topic", "sensor_id", "received_at AS time", "payload"
    )


def backfill_live_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a landed message log into `readings` and `rejected_messages`.

    Logs from multiple sites can be loaded even if their message IDs overlap. Returns the outcome
    of every live message loaded so far, as recorded in the two tables.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    _load_live_messages(source.read("messages"), source, target)
    value_cols = ("time", "plan_id", "total_energy", "grid_power")
    accepted = target.table("readings").read().withColumn("reason", lit("accepted"))
    rejected = target.table("rejected_messages").read()
    return accepted.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "message_id", "sensor_id", "reason AS outcome", *value_cols
    )


def recover_rejected_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repair: bool = True,
) -> DataFrame:
    """Reprocess quarantined messages and move those that are now valid to `readings`.

    Most rejections are caused by a stale sensor or tariff table. If `repair` is set, reported
    sensor identities and pending tariff edits are applied first. If the message log has never been
    loaded, it is loaded before either step. Returns each reprocessed message with its `old_reason`
    and new `outcome`.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    if not target.table("rejected_messages").exists:
        _load_live_messages(source.read("messages"), source, target)
    if repair:
        repair_jobs = (sync_sensor_identity, merge_tariff_edits)
        run_concurrently(
            spark,
            *(partial(job, spark, data_dir, target.folder) for job in repair_jobs),
        )
    sensors, plans = (
        (target if target.is_stored(name) else source).read(name)
        for name in ("sensors", "tariff_plans")
    )
    quarantine_table = target.table("rejected_messages")
    quarantined = quarantine_table.read()
    retried = materialize(
        ingest.classify_live(decode_live(quarantined), sensors, plans)
    )
    # Write the readings first so a message is only removed from quarantine once it is stored.
    target.table("readings").append_new(ingest.accepted_readings(retried), MESSAGE_KEY)
    quarantine_table.replace(ingest.rejected_messages(retried))
    old_reasons = quarantined.selectExpr(*MESSAGE_KEY, "reason AS old_reason")
    return retried.join(old_reasons, list(MESSAGE_KEY)).select(
        "message_id", "sensor_id", "old_reason", "outcome", "time", "plan_id"
    )


def polls_to_daily_credit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = defaults.TOPIC_PREFIX,
) -> DataFrame:
    """Publish polls, ingest the messages, and write priced daily rollups to `daily_credit`.

    Each stage reads the previous stage's stored output and is idempotent, so an interrupted run
    can be completed by rerunning it. Only the date partitions covered by the polls are reread and
    overwritten.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    publish_polls(spark, data_dir, target.folder, prefix)
    message_log = target.table("messages")
    partitions = _get_date_partitions(source.read("polls"), message_log)
    _load_live_messages(message_log.read(partitions), source, target)
    daily = finish_days(
        day_partials(target.table("readings").read(partitions)), extra=["n_readings"]
    )
    priced = with_credit(join_tariff(daily, source.read("tariff_plans")))
    metric_cols = ("n_readings", "energy", "credit", "total", "power_avg", "power_max")
    credit_table = target.table("daily_credit")
    credit_table.replace(
        priced.select("sensor_id", "plan_id", "time", *metric_cols), partitions
    )
    return credit_table.read().drop("utc_date")


def export_live_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = defaults.TOPIC_PREFIX,
) -> DataFrame:
    """Export readings to the `exported_messages` log for another site to ingest.

    Readings with an unknown sensor or plan get no payload and are written to `unexported_readings`.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    inputs = (
        source.read("readings"),
        source.read("sensors"),
        source.read("tariff_plans"),
    )
    duplicates, orphans = find_duplicates_and_orphans(*inputs)
    messages = ingest.build_live_payloads(*inputs, duplicates).select(
        "message_id",
        "sensor_id",
        col("time").alias("received_at"),
        lit(f"{prefix}/live").alias("topic"),
        "payload",
    )
    message_log = target.table("exported_messages")
    run_concurrently(
        spark,
        lambda: message_log.replace(messages),
        lambda: target.table("unexported_readings").replace(orphans),
    )
    return message_log.read().selectExpr("sensor_id", "received_at AS time", "payload")


def write_classified_messages(
    classified: DataFrame,
    readings_table: Table,
    quarantine_table: Table,
    metadata: CommitMetadata | None = None,
) -> None:
    """Append accepted messages to the readings table and rejected ones to the quarantine table."""
    quarantine_args = ingest.is_rejected(), quarantine_table, ingest.QUARANTINE_COLUMNS
    readings_table.append_or_divert(
        classified, ingest.READING_COLUMNS, *quarantine_args, metadata
    )


def _load_live_messages(
    messages: DataFrame, dimensions: Warehouse, target: Warehouse
) -> None:
    """Ingest live messages, skipping any already in their readings or quarantine date partition."""
    tables = target.table("readings"), target.table("rejected_messages")
    new_messages = live_messages = with_digest(scan_messages(messages, "live"))
    for table, df in zip(
        tables, (decode_live(live_messages), live_messages), strict=True
    ):
        new_messages = table.without_stored(
            new_messages, MESSAGE_KEY, table.partitions_of(df)
        )
    sensors = dimensions.read("sensors")
    plans = dimensions.read("tariff_plans")
    write_classified_messages(
        ingest.classify_live(decode_live(new_messages), sensors, plans), *tables
    )


def _get_date_partitions(polls: DataFrame, message_log: Table) -> list[str]:
    return message_log.partitions_of(polls.selectExpr("time AS received_at"))
