"""Raw inverter polls: which are usable, what they publish and how they fail."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from sunledger import defaults
from sunledger.functions.electrical import dc_power, efficiency
from sunledger.functions.timestamps import DAY
from sunledger.operators.joins import join_summary
from sunledger.operators.messages import KINDS, encode_live, encode_state
from sunledger.operators.timelines import Timeline, detect_changes, with_adjacent_rows
from sunledger.schemas import POLLED_MEASURES, POLLED_TEXT_COLUMNS, STATE_COLUMNS

POLL_ORDER = Timeline(ties=("poll_id",), slice_width=DAY)

_POLL_COLUMNS = ("poll_id", "sensor_id", "time")

# Per device column, the condition under which its read has succeeded. NaN exceeds infinity.
_VALID_READ_CONDITIONS = {
    **{name: f"{name} IS NOT NULL" for name in POLLED_TEXT_COLUMNS},
    **{name: f"abs({name}) < double('infinity')" for name in POLLED_MEASURES},
}


def filter_complete_samples(polls: DataFrame) -> DataFrame:
    """The polls in which every read gave a value, and every number a finite one."""
    return polls.filter(" AND ".join(_VALID_READ_CONDITIONS.values()))


def drop_zero_dc(samples: DataFrame) -> DataFrame:
    """Drop the samples without DC input, which have no efficiency."""
    return samples.filter(dc_power() != 0)


def filter_valid_polls(polls: DataFrame) -> DataFrame:
    """The polls that a logger accepts."""
    return drop_zero_dc(filter_complete_samples(polls))


def filter_publishable_polls(polls: DataFrame) -> DataFrame:
    """The good polls that were taken while the logger was connected."""
    return filter_valid_polls(polls).filter("connection_no IS NOT NULL")


def with_efficiency(samples: DataFrame) -> DataFrame:
    return samples.withColumn("efficiency", efficiency())


def mfg_label() -> Column:
    """The manufacturing date as the register shows it, such as 'Year 14 Week 07'."""
    return expr("concat('Year ', mfg_year, ' Week ', mfg_week)")


def validate_polls(polls: DataFrame) -> DataFrame:
    """Each poll's outcome, the first read that failed, and what is derived from a good one."""
    good = expr("outcome = 'good'")
    return _with_outcome(polls).select(
        *_POLL_COLUMNS,
        "outcome",
        "failed_column",
        when(good, efficiency()).alias("efficiency"),
        when(good, mfg_label()).alias("mfg_date"),
    )


def polled_states(polls: DataFrame) -> DataFrame:
    """The state and connection that each publishing poll saw."""
    return filter_publishable_polls(polls).select(
        *_POLL_COLUMNS, "connection_no", *STATE_COLUMNS
    )


def state_changes(states: DataFrame, order: Timeline | None = None) -> DataFrame:
    """Reduce `polled_states` to those worth publishing.

    `cause` is 'connect' for the first state of a connection, even an unchanged one, and 'change'
    for any other that differs from the one before. An `order` that was fitted to the raw polls
    saves a pass over `states`.
    """
    order = order or POLL_ORDER.fitted(states)
    return detect_changes(states, order, ("connection_no", *STATE_COLUMNS)).selectExpr(
        *_POLL_COLUMNS,
        *STATE_COLUMNS,
        "if(previous.connection_no = connection_no, 'change', 'connect') AS cause",
    )


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """Every poll with the `reason` why it failed, which is null for a good one."""
    return _with_outcome(polls).selectExpr(
        *_POLL_COLUMNS, "nullif(outcome, 'good') AS reason", "error_text"
    )


def first_failures(
    outcomes: DataFrame, n: int = defaults.REPORTED_FAILURES
) -> DataFrame:
    """Of `poll_outcomes`, the first `n` failures of each run that no good poll interrupts."""
    earlier = {f"back_{steps}": -steps for steps in range(1, n + 1)}
    # A failure's number is its distance from the last good poll or from the start of the log.
    distances = " ".join(
        f"WHEN {row}.reason IS NULL THEN {-at}" for row, at in earlier.items()
    )
    failure_no = f"CASE {distances} END"
    reported = expr(f"reason IS NOT NULL AND {failure_no} IS NOT NULL")
    order = POLL_ORDER.fitted(outcomes)
    return with_adjacent_rows(
        outcomes, order, ["reason"], earlier, keep=reported
    ).selectExpr(*_POLL_COLUMNS, f"{failure_no} AS failure_no", "reason", "error_text")


def build_poll_messages(
    polls: DataFrame, prefix: str = defaults.TOPIC_PREFIX
) -> DataFrame:
    """The rows that the loggers add to the message log.

    Every publishing poll sends a live message, a state change also a state message, and a connect
    also the status 'online'. `message_id` is the `poll_id` followed by two bits for the kind.
    """
    kind_no = array_position(lit(list(KINDS)), col("kind"))

    def as_messages(rows: DataFrame, *content: Column) -> DataFrame:
        return rows.select(*_POLL_COLUMNS, *content).select(
            shiftleft("poll_id", 2).bitwiseOR(kind_no).alias("message_id"),
            "poll_id",
            "sensor_id",
            col("time").alias("received_at"),
            concat(lit(f"{prefix}/"), "kind").alias("topic"),
            "payload",
        )

    def message(kind: str, payload: Column) -> list[Column]:
        return [lit(kind).alias("kind"), payload.alias("payload")]

    samples = with_efficiency(filter_publishable_polls(polls)).withColumn(
        "mfg_date", mfg_label()
    )
    live = as_messages(samples, *message("live", encode_live(col("payment_kwh"))))

    state = struct(*message("state", encode_state()))
    online = struct(*message("status", lit("online")))
    sent = when(expr("cause = 'connect'"), array(state, online)).otherwise(array(state))
    changed = state_changes(polled_states(polls), POLL_ORDER.fitted(polls))
    return live.unionByName(as_messages(changed, inline(sent)))


def poll_error_summary(polls: DataFrame, sensors: DataFrame) -> DataFrame:
    """How often each class of read error occurs per registered inverter type and firmware.

    The class is the error text up to its first colon, trimmed and with ASCII in lower case.
    """
    model = ["inverter_type", "firmware"]
    error_class = translate(
        trim(substring_index("error_text", ":", 1)), ascii_uppercase, ascii_lowercase
    )
    per_sensor = (
        polls.groupBy("sensor_id", error_class.alias("error_class"))
        .agg(count("*").alias("n"))
        .join(sensors.selectExpr("id AS sensor_id", *model), "sensor_id")
    )
    errors = (
        per_sensor.filter("error_class IS NOT NULL")
        .groupBy(*model, "error_class")
        .agg(F.sum("n").alias("n_errors"), count("*").alias("n_sensors"))
    )
    totals = per_sensor.groupBy(*model).agg(F.sum("n").alias("n_polls"))
    return join_summary(errors, totals, model).selectExpr(
        *model,
        "error_class",
        "n_errors",
        "n_sensors",
        "n_errors / n_polls AS error_rate",
    )


def _with_outcome(polls: DataFrame) -> DataFrame:
    failures = (
        f"WHEN ({check}) IS NOT TRUE THEN '{name}'"
        for name, check in _VALID_READ_CONDITIONS.items()
    )
    outcome = (
        when(col("failed_column").isNotNull(), "failed_read")
        .when(dc_power() == 0, "zero_dc")
        .otherwise("good")
    )
    named = polls.withColumn("failed_column", expr(f"CASE {' '.join(failures)} END"))
    return named.withColumn("outcome", outcome)
