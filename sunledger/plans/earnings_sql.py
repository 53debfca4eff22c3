"""SQL equivalents of the queries in `earnings`."""

from sunledger.plans.shared_sql import ARCHIVED, EDITED_PLAN, LEDGER

DAILY_LEDGER = f"WITH {LEDGER} FROM ledger"


def _build_period_rollup_sql(unit: str) -> str:
    return f"""
    WITH {LEDGER},
    merged AS (
        SELECT sensor_id, time AS day, sum(energy) AS energy, sum(credit) AS credit,
               min(total) AS total, avg(power_avg) AS power_avg, max(power_max) AS power_max
        FROM ledger GROUP BY 1, 2)
    SELECT sensor_id, date_trunc('{unit}', day)::TIMESTAMP AS time, count(*) AS days,
           sum(energy) AS energy_sum, sum(credit) AS credit, first(total ORDER BY day) AS total,
           min(energy) AS energy_min, avg(energy) AS energy_avg, max(energy) AS energy_max,
           avg(power_avg) AS power_avg, max(power_max) AS power_max
    FROM merged GROUP BY 1, 2"""


MONTHLY_ROLLUP = f"SELECT * EXCLUDE (days) FROM ({_build_period_rollup_sql('month')})"

YEARLY_ROLLUP = _build_period_rollup_sql("year")

LEDGER_CONFLICTS = f"""
WITH {LEDGER}
SELECT sensor_id, time, count(*) AS n_rows,
       CASE WHEN count(DISTINCT [payment]) < count(*) THEN 'conflict' ELSE 'tariff_split'
            END AS kind,
       min(energy) AS energy_min, max(energy) AS energy_max
FROM ledger GROUP BY 1, 2 HAVING count(*) > 1"""

TARIFF_SETTLEMENT = f"WITH {LEDGER}" + " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {year}::INT AS year_no, {month}::INT AS month_no,
           {payment}::DOUBLE AS payment,
           sum(floor(energy)) + sum(energy - floor(energy)) AS energy,
           sum(floor(credit)) + sum(credit - floor(credit)) AS credit,
           count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors
    FROM ledger WHERE credit IS NOT NULL GROUP BY 1, 2, 3, 4"""
    for grain, year, month, payment in (
        ("rate", "year(time)", "month(time)", "payment"),
        ("month", "year(time)", "month(time)", "NULL"),
        ("year", "year(time)", "NULL", "NULL"),
        ("all", "NULL", "NULL", "NULL"),
    )
)

REPRICE_HISTORY = f"""
WITH {ARCHIVED}, {EDITED_PLAN}
SELECT sensor_id, year(bucket_1d)::INT AS year_no,
       count(*) FILTER (payment IS DISTINCT FROM old_payment) AS days_affected,
       sum(energy_1d * old_payment) AS old_credit, sum(energy_1d * payment) AS new_credit
FROM archived LEFT JOIN edited_plan ON plan_id = id
GROUP BY 1, 2 HAVING days_affected > 0"""

TARIFF_HISTORY = f"""
WITH {ARCHIVED},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY bucket_1d)
              - row_number() OVER (PARTITION BY sensor_id, plan_id ORDER BY bucket_1d) AS island
    FROM archived),
period AS (
    SELECT sensor_id, plan_id, min(bucket_1d) AS first_day, max(bucket_1d) AS last_day,
           count(*) AS n_days, sum(energy_1d) AS energy
    FROM numbered GROUP BY sensor_id, plan_id, island)
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY first_day) AS period_no,
       plan_id, first_day, last_day, n_days, energy, payment, energy * payment AS credit
FROM period LEFT JOIN tariff_plans ON plan_id = id"""
