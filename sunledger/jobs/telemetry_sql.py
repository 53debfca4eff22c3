"""SQL equivalents of the jobs in `telemetry`."""

from sunledger.jobs.dimensions_sql import MERGE_TARIFF_EDITS, SYNC_SENSOR_IDENTITY
from sunledger.plans.devices_sql import STATE_CHANGES
from sunledger.plans.shared_sql import (
    FIRST_COUNTER,
    LAST_COUNTER,
    PARSED_MESSAGE,
    POLL,
    READING,
)
from sunledger.schemas import IDENTITY_COLUMNS, MEASURES, STATE_COLUMNS


def _format_number_sql(name: str) -> str:
    scale = 5 if "current" in name else 3 if name in ("frequency", "r_iso") else 2
    return f"{name}::VARCHAR::DECIMAL(38, {scale})::VARCHAR"


def _string_object_sql(columns: tuple[str, ...]) -> str:
    return (
        "json_object("
        + ", ".join(f"'{name}', {name}" for name in columns)
        + ")::VARCHAR"
    )


def _live_payload_sql(payment_expr: str) -> str:
    measure_fields = ", ".join(
        f"""',"{name}":', coalesce({_format_number_sql(name)}, 'null')"""
        for name in MEASURES
    )
    return f"""concat('[{{"time":', epoch_ms(time), {measure_fields}, ',"payment":', {payment_expr}, '}},',
                      {_string_object_sql(IDENTITY_COLUMNS)}, ']')"""


PUBLISH_POLLS = f"""
WITH {POLL}, changed AS ({STATE_CHANGES})
SELECT poll_id, 'pv/live' AS topic, sensor_id, time, {_live_payload_sql("payment_kwh")} AS payload
FROM poll WHERE outcome = 'good' AND connection_no IS NOT NULL
UNION ALL
SELECT poll_id, 'pv/state', sensor_id, time, '[' || {_string_object_sql(STATE_COLUMNS)} || ']' FROM changed
UNION ALL
SELECT poll_id, 'pv/status', sensor_id, time, 'online' FROM changed WHERE cause = 'connect'"""

_NUMBERS = (*MEASURES, "payment")
_NUMBER_VALUES = ", ".join(
    f"try_cast(document ->> '$[0].{name}' AS DOUBLE) AS {name}" for name in _NUMBERS
)
_NUMBER_CHECKS = " AND ".join(
    f"""(json_type(document, '$[0].{name}') = 'NULL' OR isfinite({name})
         AND json_type(document, '$[0].{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"""
    for name in _NUMBERS
)

CLASSIFIED_MESSAGE = f"""{PARSED_MESSAGE},
decoded AS (
    SELECT message_id, sensor_id, try_cast(document ->> '$[0].time' AS BIGINT) AS ms,
           {_NUMBER_VALUES},
           (json_type(document, '$[0].time') IN ('BIGINT', 'UBIGINT')
            AND ms BETWEEN 0 AND 253402300799999 AND {_NUMBER_CHECKS}) IS TRUE AS well_formed
    FROM parsed WHERE ends_with(topic, '/live')),
classified AS (
    SELECT decoded.*,
           CASE WHEN NOT well_formed THEN 'bad_payload'
                WHEN sensor_id IS NULL THEN 'missing_sensor'
                WHEN sensors.id IS NULL THEN 'unknown_sensor'
                WHEN ids IS NULL THEN 'unknown_plan'
                WHEN len(ids) > 1 THEN 'ambiguous_plan' ELSE 'accepted' END AS outcome,
           CASE WHEN well_formed THEN make_timestamp(ms * 1000) END AS time,
           CASE WHEN outcome = 'accepted' THEN ids[1] END AS plan_id
    FROM decoded LEFT JOIN sensors ON sensor_id = sensors.id
    LEFT JOIN (SELECT payment, list(id) AS ids FROM tariff_plans GROUP BY 1) USING (payment))"""

BACKFILL_LIVE_MESSAGES = f"""
WITH {CLASSIFIED_MESSAGE}
SELECT message_id, sensor_id, outcome, time, plan_id,
       CASE WHEN well_formed THEN total_energy END AS total_energy,
       CASE WHEN well_formed THEN grid_power END AS grid_power
FROM classified"""

RECOVER_REJECTED_MESSAGES = f"""
WITH {CLASSIFIED_MESSAGE},
plan AS (SELECT payment, list(id) AS ids FROM ({MERGE_TARIFF_EDITS}) GROUP BY 1),
retried AS (
    SELECT message_id, sensor_id, outcome AS old_reason, time, ids,
           CASE WHEN outcome IN ('bad_payload', 'missing_sensor') THEN outcome
                WHEN register.id IS NULL THEN 'unknown_sensor'
                WHEN ids IS NULL THEN 'unknown_plan'
                WHEN len(ids) > 1 THEN 'ambiguous_plan' ELSE 'accepted' END AS outcome
    FROM classified LEFT JOIN plan USING (payment)
    LEFT JOIN ({SYNC_SENSOR_IDENTITY}) AS register ON sensor_id = register.id
    WHERE classified.outcome <> 'accepted')
SELECT message_id, sensor_id, old_reason, outcome, time,
       CASE WHEN outcome = 'accepted' THEN ids[1] END AS plan_id
FROM retried"""

POLLS_TO_DAILY_CREDIT = rf"""
WITH {POLL},
plan AS (SELECT payment, min(id) AS plan_id FROM tariff_plans GROUP BY 1 HAVING count(*) = 1),
received AS (
    SELECT sensor_id, plan_id, payment, time, {_format_number_sql("grid_power")}::DOUBLE AS grid_power,
           {_format_number_sql("total_energy")}::DOUBLE AS total_energy
    FROM poll JOIN plan ON try_cast(payment_kwh AS DOUBLE) = payment
    WHERE outcome = 'good' AND connection_no IS NOT NULL AND sensor_id IN (SELECT id FROM sensors)
      AND regexp_full_match(payment_kwh, '\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*')),
earned AS (
    SELECT sensor_id, plan_id, time::DATE::TIMESTAMP AS day, count(*) AS n_readings,
           {LAST_COUNTER} - {FIRST_COUNTER} AS energy, energy * max(payment) AS credit,
           {FIRST_COUNTER} AS total, avg(grid_power) AS power_avg, max(grid_power) AS power_max
    FROM received GROUP BY 1, 2, 3)
SELECT * RENAME (day AS time) FROM earned"""

EXPORT_LIVE_PAYLOADS = f"""
WITH {READING}
SELECT sensor_id, time, {_live_payload_sql("coalesce(payment::VARCHAR, 'null')")} AS payload
FROM reading JOIN sensors ON sensor_id = sensors.id
JOIN tariff_plans ON plan_id = tariff_plans.id"""
