"""Common table expressions shared by the SQL queries, in the DuckDB dialect.

Inputs are views named after their tables. Timestamps are first converted to naive UTC timestamps
so that no query depends on the connection's time zone.
"""

from sunledger.schemas import (
    IDENTITY_COLUMNS,
    MEASURES,
    POLLED_MEASURES,
    POLLED_TEXT_COLUMNS,
    STATE_COLUMNS,
)

NOW = "TIMESTAMP '2023-01-20 12:00:00'"
CUTOVER = "TIMESTAMP '2023-01-10 00:00:00'"

MEASURE_LIST = ", ".join(MEASURES)
IDENTITY_LIST = ", ".join(IDENTITY_COLUMNS)
STATE_LIST = ", ".join(STATE_COLUMNS)


def build_utc_cte(name: str, table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in columns
    )
    return f"{name} AS (SELECT * REPLACE ({replacements}) FROM {table})"


READING = build_utc_cte("reading", "readings", "time", "stored_at")
ARCHIVED = build_utc_cte("archived", "archive_days", "bucket_1d")
MESSAGE = build_utc_cte("message", "messages", "received_at")
PING = build_utc_cte("ping", "heartbeats", "time")

FIRST_COUNTER = "first(total_energy ORDER BY time, total_energy NULLS FIRST)"
LAST_COUNTER = "last(total_energy ORDER BY time, total_energy NULLS FIRST)"
BAND = """CASE WHEN grid_power < 500 THEN 'low' WHEN grid_power < 2000 THEN 'medium'
               WHEN grid_power >= 2000 THEN 'high' END"""
NEWEST_FIRST = "time DESC, total_energy DESC NULLS LAST, grid_power DESC NULLS LAST"


def build_daily_rollup_sql(source: str) -> str:
    return f"""
    SELECT time::DATE::TIMESTAMP AS bucket_1d, sensor_id, plan_id,
           {LAST_COUNTER} - {FIRST_COUNTER} AS energy_1d, {FIRST_COUNTER} AS total,
           avg(grid_power) AS power_avg, max(grid_power) AS power_max
    FROM {source} GROUP BY 1, 2, 3"""


def build_power_rollup_sql(source: str) -> str:
    return f"""
    SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, time) AS bucket_5m,
           avg(grid_power) AS power_5m, avg(power_p1) AS power_p1, avg(power_p2) AS power_p2
    FROM {source} GROUP BY 1, 2"""


LEDGER = f"""{READING}, {ARCHIVED},
computed AS ({build_daily_rollup_sql("reading")}),
ledger AS (
    SELECT DISTINCT sensor_id, bucket_1d AS time, energy_1d AS energy,
           energy_1d * payment AS credit, total, payment, power_avg, power_max
    FROM (FROM archived UNION ALL FROM computed WHERE bucket_1d > {CUTOVER})
    JOIN tariff_plans ON plan_id = id),
ledger_month AS (
    SELECT sensor_id, date_trunc('month', time)::TIMESTAMP AS time,
           sum(energy) AS energy, sum(credit) AS credit
    FROM ledger GROUP BY 1, 2)"""

_FAILED_READS = " ".join(
    [f"WHEN {name} IS NULL THEN '{name}'" for name in POLLED_TEXT_COLUMNS]
    + [
        f"WHEN {name} IS NULL OR NOT isfinite({name}) THEN '{name}'"
        for name in POLLED_MEASURES
    ]
)

POLL = f"""{build_utc_cte("raw_poll", "polls", "time")},
poll AS (
    SELECT *, CASE {_FAILED_READS} END AS failed_column,
           CASE WHEN failed_column IS NOT NULL THEN 'failed_read'
                WHEN power_p1 + power_p2 = 0 THEN 'zero_dc' ELSE 'good' END AS outcome,
           CASE WHEN outcome = 'good' THEN grid_power / (power_p1 + power_p2) * 100
                END AS efficiency,
           CASE WHEN outcome = 'good' THEN 'Year ' || mfg_year || ' Week ' || mfg_week
                END AS mfg_date
    FROM raw_poll)"""

# DuckDB's parser allows NaN, infinity and trailing commas, which strict JSON does not.
PARSED_MESSAGE = rf"""{MESSAGE},
parsed AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
                            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                            '(?i)nan|inf|,\s*[\]}}]')
                   THEN payload END AS document
    FROM message)"""


def _build_string_fields_sql(
    index: int, fields: tuple[str, ...], topic_suffix: str
) -> str:
    select_list = ", ".join(
        f"document ->> '$[{index}].{name}' AS {name}" for name in fields
    )
    type_checks = " AND ".join(
        f"json_type(document, '$[{index}].{name}') = 'VARCHAR'" for name in fields
    )
    return f"""SELECT message_id, sensor_id, received_at AS time, {select_list} FROM parsed
               WHERE sensor_id IS NOT NULL AND ends_with(topic, '/{topic_suffix}') AND {type_checks}"""


STATE_MESSAGE = f"{PARSED_MESSAGE}, state AS ({_build_string_fields_sql(0, STATE_COLUMNS, 'state')})"

IDENTITY_REPORT = f"""{PARSED_MESSAGE},
report AS (
    FROM ({_build_string_fields_sql(1, IDENTITY_COLUMNS, "live")})
    WHERE {" AND ".join(f"length({name}) <= 50" for name in IDENTITY_COLUMNS)})"""

ALERT = f"""{MESSAGE},
status AS (
    SELECT message_id, sensor_id, received_at AS time, payload AS status FROM message
    WHERE sensor_id IS NOT NULL AND ends_with(topic, '/status')
      AND payload IN ('online', 'offline')),
alert AS (
    FROM status
    QUALIFY status <> lag(status, 1, 'online')
                      OVER (PARTITION BY sensor_id ORDER BY time, message_id))"""

EDITED_PLAN = """
edited_plan AS (
    SELECT coalesce(id, plan_id) AS id, id IS NULL AS is_new, plan.payment AS old_payment,
           CASE WHEN plan_id IS NULL THEN plan.payment ELSE edit.payment END AS payment
    FROM tariff_plans AS plan
    FULL JOIN (
        FROM tariff_edits WHERE plan_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY edited_at DESC, edit_id DESC) = 1
    ) AS edit ON id = plan_id)"""
