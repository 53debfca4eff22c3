"""Logger messages: topics, payload formats, encoding and decoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    sha2,
    struct,
    timestamp_millis,
    unhex,
    unix_millis,
    when,
    xxhash64,
)

from sunledger.functions.json_text import (
    raw_array,
    raw_object,
    parse_array_element,
    string_object,
)
from sunledger.functions.numbers import format_fixed_decimals
from sunledger.functions.timestamps import DAY, utc_date
from sunledger.operators.timelines import Timeline
from sunledger.schemas import (
    IDENTITY_COLUMNS,
    MAX_IDENTITY_LENGTH,
    MEASURES,
    STATE_COLUMNS,
)

# A topic is `<prefix>/<kind>`.
KINDS = ("live", "state", "status")

# Decimal places of each measure in a live message.
WIRE_DECIMALS = dict.fromkeys(MEASURES, 2) | {
    "current_p1": 5,
    "current_p2": 5,
    "grid_current": 5,
    "frequency": 3,
    "r_iso": 3,
}

# Schemas of the objects in each JSON payload. A live message's `time` is in epoch milliseconds.
LIVE_PAYLOAD_SCHEMA = (
    {"time": "BIGINT", **dict.fromkeys(MEASURES, "DOUBLE"), "payment": "DOUBLE"},
    dict.fromkeys(IDENTITY_COLUMNS, "STRING"),
)
STATE_PAYLOAD_SCHEMA = (dict.fromkeys(STATE_COLUMNS, "STRING"),)

# Sort order for decoded messages whose `time` is the receive timestamp.
MESSAGE_ORDER = Timeline(ties=("message_id",), slice_width=DAY)

# An ID is unique only within its log. The digest of the other fields makes the key globally unique.
MESSAGE_KEY = ("message_id", "digest")

_END_OF_YEAR_9999_MS = 253_402_300_799_999
_ENVELOPE_COLUMNS = ("message_id", "sensor_id", "received_at AS time")


def is_kind(kind: str) -> Column:
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    return col("topic").endswith(f"/{kind}")


def scan_messages(messages: DataFrame, kind: str) -> DataFrame:
    """Return the messages of one kind, regardless of topic prefix."""
    return messages.filter(is_kind(kind))


def with_digest(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "digest", xxhash64("sensor_id", "received_at", "topic", "payload")
    )


def format_wire_measures() -> dict[str, Column]:
    """Format each measure as a string in the live message wire format."""
    return {
        name: format_fixed_decimals(name, places)
        for name, places in WIRE_DECIMALS.items()
    }


def encode_live(payment: Column, identity: Column | None = None) -> Column:
    """Encode a row's `time` and measures as a live payload. `payment` is a string, used verbatim.

    `identity` is the second object as a JSON string. By default it is built from the row's columns.
    """
    tokens = {
        "time": unix_millis("time").cast("string"),
        **format_wire_measures(),
        "payment": payment,
    }
    return raw_array(
        raw_object(tokens),
        string_object(IDENTITY_COLUMNS) if identity is None else identity,
    )


def encode_state() -> Column:
    """Encode a row's state fields as a state payload."""
    return raw_array(string_object(STATE_COLUMNS))


def decode_live(messages: DataFrame) -> DataFrame:
    """Decode live messages into `time`, measures and `payment`, all null for an invalid payload."""
    live = with_digest(scan_messages(messages, "live"))
    parsed = _with_parsed(live, parse_array_element("payload", LIVE_PAYLOAD_SCHEMA, 0))
    return (
        parsed.withColumn(
            "parsed",
            expr(f"if(parsed.time BETWEEN 0 AND {_END_OF_YEAR_9999_MS}, parsed, NULL)"),
        )
        .select(
            *MESSAGE_KEY, "sensor_id", "received_at", "topic", "payload", "parsed.*"
        )
        .withColumn("time", timestamp_millis("time"))
    )


def decode_state(messages: DataFrame) -> DataFrame:
    """Decode state messages into state fields, with a rejection `reason` for invalid messages."""
    element = parse_array_element("payload", STATE_PAYLOAD_SCHEMA, 0)
    return _with_parsed(scan_messages(messages, "state"), element).selectExpr(
        *_ENVELOPE_COLUMNS,
        "topic",
        "payload",
        "parsed.*",
        """CASE WHEN parsed IS NULL THEN 'bad_payload'
                WHEN sensor_id IS NULL THEN 'missing_sensor' END AS reason""",
    )


def valid_states(decoded: DataFrame) -> DataFrame:
    """Return the rows from `decode_state` that were not rejected."""
    return decoded.filter("reason IS NULL").select(
        "message_id", "sensor_id", "time", *STATE_COLUMNS
    )


def extract_state_log(messages: DataFrame) -> DataFrame:
    """Extract the valid states from a message log."""
    return valid_states(decode_state(messages))


def status_log(messages: DataFrame) -> DataFrame:
    """Extract 'online' and 'offline' statuses from a message log, ignoring any other payload."""
    return (
        scan_messages(messages, "status")
        .filter("sensor_id IS NOT NULL AND payload IN ('online', 'offline')")
        .selectExpr(*_ENVELOPE_COLUMNS, "payload AS status")
    )


def extract_identity_reports(messages: DataFrame) -> DataFrame:
    """Extract live message identities that fit the sensor registry, even if measures are invalid."""
    live = scan_messages(messages, "live").filter("sensor_id IS NOT NULL")
    return (
        _with_parsed(live, parse_array_element("payload", LIVE_PAYLOAD_SCHEMA, 1))
        .selectExpr(*_ENVELOPE_COLUMNS, "parsed.*")
        .filter(
            " AND ".join(
                f"length({name}) <= {MAX_IDENTITY_LENGTH}" for name in IDENTITY_COLUMNS
            )
        )
    )


def message_traffic(messages: DataFrame) -> DataFrame:
    """Count messages, distinct payloads and bytes per sensor, UTC date and topic kind.

    Payloads are compared by their SHA-256 digests to avoid shuffling the payloads themselves.
    """
    kind = coalesce(*(when(is_kind(name), name) for name in KINDS), lit("other"))
    return messages.groupBy(
        "sensor_id", utc_date("received_at").alias("utc_date"), kind.alias("kind")
    ).agg(
        count("*").alias("n_messages"),
        count_distinct(unhex(sha2("payload", 256))).alias("n_payloads"),
        expr("coalesce(sum(octet_length(payload)), 0) AS payload_bytes"),
        F.max("received_at").alias("last_received"),
    )


def _with_parsed(messages: DataFrame, element: Column) -> DataFrame:
    # The optimizer inlines a plain column's expression into every filter that uses it. It cannot
    # do so with a generator's output, so each payload is parsed once.
    return messages.select("*", inline(array(struct(element.alias("parsed")))))
