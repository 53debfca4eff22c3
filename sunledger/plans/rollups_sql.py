"""SQL equivalents of the queries in `rollups`."""

from sunledger.plans.shared_sql import (
    FIRST_COUNTER,
    LAST_COUNTER,
    READING,
    build_daily_rollup_sql,
    build_power_rollup_sql,
)

DAILY_ROLLUP = f"WITH {READING} {build_daily_rollup_sql('reading')}"

DAILY_CREDIT = f"""
SELECT sensor_id, plan_id, bucket_1d AS time, energy_1d AS energy, payment,
       energy_1d * payment AS credit
FROM ({DAILY_ROLLUP}) JOIN tariff_plans ON plan_id = id"""

POWER_ROLLUP = f"WITH {READING} {build_power_rollup_sql('reading')}"

FLEET_POWER = f"""
WITH {READING},
pooled AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time) AS bucket_5m, avg(grid_power) AS power_5m,
           avg(power_p1) AS power_p1, avg(power_p2) AS power_p2
    FROM reading GROUP BY 1),
summed AS (
    SELECT bucket_5m, sum(power_5m) AS power_total, count(power_5m) AS n_sensors
    FROM ({build_power_rollup_sql("reading")}) GROUP BY 1)
FROM pooled JOIN summed USING (bucket_5m)"""

LOCAL_CALENDAR_ENERGY = " UNION ALL ".join(
    f"""
    SELECT '{zone}' AS time_zone, '{unit}' AS unit, sensor_id,
           make_timestamp(epoch_us(timezone(
               '{zone}', date_trunc('{unit}', timezone('{zone}', time))::TIMESTAMP
           ))) AS period_start,
           {LAST_COUNTER} - {FIRST_COUNTER} AS energy, count(*) AS n_readings
    FROM readings GROUP BY 3, 4"""
    for zone in ("Europe/Berlin", "Australia/Adelaide")
    for unit in ("day", "month", "year")
)
