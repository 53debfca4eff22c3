"""Conversion between live messages and readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, xxhash64

from sunledger.functions.json_text import string_object
from sunledger.functions.numbers import format_plain_decimal
from sunledger.operators.messages import MESSAGE_KEY, encode_live
from sunledger.operators.quality import Duplicates, with_copy_number, with_exists_flag
from sunledger.schemas import IDENTITY_COLUMNS, MEASURES

READING_COLUMNS = (*MESSAGE_KEY, "time", "sensor_id", "plan_id", *MEASURES, "stored_at")
# The quarantine keeps the whole message, so that it can be replayed.
QUARANTINE_COLUMNS = (
    *MESSAGE_KEY,
    *("sensor_id", "received_at", "topic", "payload"),
    *("reason", "time", "total_energy", "grid_power"),
)


def resolve_plan(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Look up the plan by the logger's configured `payment`, without join fan-out.

    `n_plans` counts the matches, null if none. `plan_id` is set if there is exactly one.
    """
    plans_by_payment = plans.groupBy("payment").agg(
        count("*").alias("n_plans"), expr("if(count(*) = 1, min(id), NULL) AS plan_id")
    )
    return df.join(plans_by_payment, "payment", "left")


def classify_live(
    decoded: DataFrame, sensors: DataFrame, plans: DataFrame
) -> DataFrame:
    """Validate each row from `decode_live` and add its `outcome`.

    An 'accepted' row gets its `plan_id` and a null `payload`, as only the quarantine needs the
    payload. Any other outcome is also stored as the rejection `reason`.
    """
    outcome = """CASE WHEN time IS NULL THEN 'bad_payload'
                      WHEN sensor_id IS NULL THEN 'missing_sensor'
                      WHEN NOT known_sensor THEN 'unknown_sensor'
                      WHEN n_plans IS NULL THEN 'unknown_plan'
                      WHEN n_plans > 1 THEN 'ambiguous_plan'
                      ELSE 'accepted' END"""
    return (
        with_exists_flag(
            resolve_plan(decoded, plans), "sensor_id", sensors, "known_sensor"
        )
        .withColumn("outcome", expr(outcome))
        .withColumn("plan_id", expr("if(outcome = 'accepted', plan_id, NULL)"))
        .withColumn("payload", expr("if(outcome = 'accepted', NULL, payload)"))
        .withColumn("reason", expr("nullif(outcome, 'accepted')"))
        .withColumn("stored_at", col("received_at"))
        .drop("known_sensor", "n_plans")
    )


def accepted_readings(classified: DataFrame) -> DataFrame:
    return classified.filter(~is_rejected()).select(*READING_COLUMNS)


def rejected_messages(classified: DataFrame) -> DataFrame:
    return classified.filter(is_rejected()).select(*QUARANTINE_COLUMNS)


def is_rejected() -> Column:
    return col("reason").isNotNull()


def build_live_payloads(
    readings: DataFrame,
    sensors: DataFrame,
    plans: DataFrame,
    duplicates: Duplicates | None = None,
) -> DataFrame:
    """Build the live payload for every reading whose sensor and plan exist.

    `message_id` is a hash of the reading's identifying columns, so it is stable across exports.
    `duplicates` is computed from the readings if not provided.
    """
    identities = sensors.select(
        col("id").alias("sensor_id"), string_object(IDENTITY_COLUMNS).alias("identity")
    )
    payments = plans.select(
        col("id").alias("plan_id"), format_plain_decimal("payment").alias("payment")
    )
    payload = encode_live(col("payment"), col("identity"))
    message_id = xxhash64("sensor_id", "time", "stored_at", "copy_no").alias(
        "message_id"
    )
    return (
        with_copy_number(readings, duplicates)
        .join(payments, "plan_id")
        .join(identities, "sensor_id")
        .select(message_id, "sensor_id", "time", payload.alias("payload"))
    )
