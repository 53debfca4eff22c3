"""DuckDB reference SQL for the `dashboard` queries."""

from sunledger.plans.shared_sql import (
    BAND,
    FIRST_COUNTER,
    LAST_COUNTER,
    LEDGER,
    NEWEST_FIRST,
    NOW,
    READING,
    build_power_rollup_sql,
)

LATEST_READING = f"""
WITH {READING}
SELECT sensor_id, time, total_energy, grid_power, {BAND} AS band
FROM reading WHERE time BETWEEN {NOW} - INTERVAL 5 SECOND AND {NOW}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY {NEWEST_FIRST}) = 1"""

ENERGY_TODAY = f"""
WITH {READING},
today AS (
    SELECT sensor_id,
           {LAST_COUNTER} FILTER (time > {NOW}::DATE)
           - {FIRST_COUNTER} FILTER (time > {NOW}::DATE) AS energy_today,
           {LAST_COUNTER} - {FIRST_COUNTER} AS energy_inclusive
    FROM reading WHERE time BETWEEN {NOW}::DATE AND {NOW} GROUP BY 1)
SELECT sensor_id, {NOW}::DATE::TIMESTAMP AS time, energy_today, energy_inclusive FROM today"""

MONTH_TO_DATE_CREDIT = f"""
WITH {LEDGER}
SELECT sensor_id, date_trunc('month', {NOW})::TIMESTAMP AS time,
       sum(credit) FILTER (day(ledger.time) > 1) AS credit, sum(credit) AS credit_inclusive
FROM ledger WHERE ledger.time BETWEEN date_trunc('month', {NOW}) AND {NOW} GROUP BY 1"""

AVERAGE_MONTHLY_CREDIT = f"""
WITH {LEDGER}
SELECT sensor_id, {NOW} AS time, avg(credit) AS average_credit, count(credit) AS n_months
FROM ledger_month GROUP BY 1"""

DAILY_SERIES = f"""
WITH {LEDGER}
SELECT sensor_id,
       row_number() OVER (PARTITION BY sensor_id
                          ORDER BY time, energy NULLS FIRST, credit NULLS FIRST) AS point_no,
       time, energy, credit
FROM ledger WHERE time BETWEEN {NOW} - INTERVAL 12 DAY AND {NOW}"""

MONTHLY_SERIES = f"""
WITH {LEDGER}
SELECT sensor_id, time, row_number() OVER (PARTITION BY sensor_id ORDER BY time) AS point_no,
       energy, credit
FROM ledger_month WHERE time BETWEEN {NOW} - INTERVAL 366 DAY AND {NOW}"""

POWER_SERIES = f"""
WITH {READING}
SELECT sensor_id, bucket_5m AS time,
       row_number() OVER (PARTITION BY sensor_id ORDER BY bucket_5m) AS point_no, power_5m AS power
FROM ({build_power_rollup_sql("reading")})
WHERE bucket_5m >= {NOW} - INTERVAL 12 HOUR
  AND bucket_5m + INTERVAL 5 MINUTE <= {NOW} - INTERVAL 1 MINUTE"""

MOVING_POWER = f"""
WITH {READING},
numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY sensor_id ORDER BY time, power_p1 NULLS FIRST, power_p2 NULLS FIRST
           ) AS point_no
    FROM reading WHERE time BETWEEN {NOW} - INTERVAL 15 MINUTE AND {NOW})
SELECT sensor_id, point_no, time, avg(power_p1) OVER five AS pin1, avg(power_p2) OVER five AS pin2
FROM numbered WINDOW five AS (PARTITION BY sensor_id ORDER BY point_no ROWS 4 PRECEDING)"""

SERIES_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT sensor_id, '{chart}_{column}' AS series, count({column}) AS n_values,
           avg({column}) AS value_mean, min({column}) AS value_min, max({column}) AS value_max,
           sum({column}) AS value_sum
    FROM ({series_sql}) GROUP BY 1"""
    for chart, series_sql in (("daily", DAILY_SERIES), ("monthly", MONTHLY_SERIES))
    for column in ("energy", "credit")
)

POWER_BAND_SHARES = f"""
WITH {READING},
classed AS (
    SELECT sensor_id, time::DATE AS utc_date, {BAND} AS band, grid_power,
           count(*) OVER (PARTITION BY sensor_id, time::DATE) AS n_classed
    FROM reading WHERE grid_power IS NOT NULL)
SELECT sensor_id, utc_date, band, count(*) AS n_readings, count(*) / max(n_classed) AS share,
       avg(grid_power) AS power_avg
FROM classed GROUP BY 1, 2, 3"""

DOWNSAMPLE_POWER = f"""
WITH {READING}
SELECT *, row_number() OVER (hourly ORDER BY time, grid_power) = 1 AS is_first,
       row_number() OVER (hourly ORDER BY time DESC, grid_power DESC) = 1 AS is_last,
       row_number() OVER (hourly ORDER BY grid_power, time) = 1 AS is_min,
       row_number() OVER (hourly ORDER BY grid_power DESC, time) = 1 AS is_max
FROM (SELECT DISTINCT sensor_id, time, grid_power FROM reading WHERE grid_power IS NOT NULL)
WINDOW hourly AS (PARTITION BY sensor_id, date_trunc('hour', time))
QUALIFY is_first OR is_last OR is_min OR is_max"""

FILL_POWER_GAPS = f"""
WITH {READING},
measured AS (
    SELECT sensor_id, bucket_5m, power_5m, lead(power_5m) OVER onward AS next_power,
           date_diff('minute', bucket_5m, lead(bucket_5m) OVER onward) AS gap
    FROM ({build_power_rollup_sql("reading")}) WHERE power_5m IS NOT NULL
    WINDOW onward AS (PARTITION BY sensor_id ORDER BY bucket_5m))
SELECT sensor_id, bucket_5m, power_5m AS power, false AS filled FROM measured
UNION ALL
SELECT sensor_id, bucket_5m + to_minutes(passed),
       (power_5m * (gap - passed) + next_power * passed) / gap, true
FROM (SELECT *, unnest(range(5, gap, 5)) AS passed FROM measured WHERE gap <= 30)"""
