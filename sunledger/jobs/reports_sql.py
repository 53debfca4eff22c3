"""SQL equivalents of the jobs in `reports`."""

from sunledger.plans.dashboard_sql import (
    AVERAGE_MONTHLY_CREDIT,
    ENERGY_TODAY,
    LATEST_READING,
    MONTH_TO_DATE_CREDIT,
)
from sunledger.plans.shared_sql import CUTOVER, FIRST_COUNTER, LAST_COUNTER, LEDGER, NOW

REFRESH_REPORTS = f"""
WITH {LEDGER},
sound AS (
    FROM ledger WHERE sensor_id NOT IN (
        SELECT sensor_id FROM ledger GROUP BY sensor_id, time, payment HAVING count(*) > 1))
SELECT 'daily' AS report, sensor_id, time, payment, energy, credit FROM sound
UNION ALL
SELECT 'monthly', sensor_id, date_trunc('month', time), NULL, sum(energy), sum(credit)
FROM sound GROUP BY 2, 3
UNION ALL
SELECT 'yearly', sensor_id, date_trunc('year', time), NULL, sum(energy), sum(credit)
FROM sound GROUP BY 2, 3"""

# In winter, days in Berlin begin at 23:00 UTC.
SERVE_STORED_PANELS = f"""
WITH {LEDGER},
closed AS (
    SELECT DISTINCT sensor_id, bucket_1d AS time, energy_1d AS energy,
           energy_1d * payment AS credit, total, payment, power_avg, power_max
    FROM (FROM archived
          UNION ALL FROM computed WHERE bucket_1d > {CUTOVER} AND bucket_1d < '2023-01-20')
    JOIN tariff_plans ON plan_id = id),
sound AS (
    FROM closed WHERE sensor_id NOT IN (
        SELECT sensor_id FROM closed GROUP BY sensor_id, time, payment HAVING count(*) > 1)),
by_month AS (
    SELECT sensor_id, date_trunc('month', time)::TIMESTAMP AS time,
           sum(energy) AS energy, sum(credit) AS credit
    FROM sound GROUP BY 1, 2)
SELECT sensor_id, 'daily' AS panel, time, sum(energy) AS energy, sum(credit) AS credit,
       NULL::DOUBLE AS power
FROM sound WHERE time BETWEEN '2023-01-09' AND '2023-01-20' GROUP BY 1, 3
UNION ALL
SELECT sensor_id, 'monthly', time, energy, credit, NULL
FROM by_month WHERE time BETWEEN '2022-02-01' AND '2023-01-01'
UNION ALL
SELECT sensor_id, 'current', TIMESTAMP '2022-12-31 23:00:00', sum(energy), sum(credit), NULL
FROM sound WHERE time > '2022-12-31 23:00:00' AND time <= {NOW} GROUP BY 1
UNION ALL
SELECT sensor_id, 'average', {NOW}, NULL, avg(credit), NULL FROM by_month GROUP BY 1
UNION ALL
SELECT sensor_id, 'today', TIMESTAMP '2023-01-19 23:00:00', {LAST_COUNTER} - {FIRST_COUNTER},
       NULL, NULL
FROM reading WHERE time > '2023-01-19 23:00:00' AND time <= {NOW} GROUP BY 1
UNION ALL
SELECT sensor_id, 'power', time_bucket(INTERVAL 5 MINUTE, time), NULL, NULL, avg(grid_power)
FROM reading WHERE time >= '2023-01-20' AND time < '2023-01-20 11:55:00' GROUP BY 1, 3"""

DASHBOARD_SNAPSHOT = f"""
SELECT sensor_id, total_energy, grid_power, energy_today, average_credit, credit AS current_credit
FROM (SELECT id AS sensor_id FROM sensors)
LEFT JOIN ({LATEST_READING}) USING (sensor_id)
LEFT JOIN ({ENERGY_TODAY}) USING (sensor_id)
LEFT JOIN ({AVERAGE_MONTHLY_CREDIT}) USING (sensor_id)
LEFT JOIN ({MONTH_TO_DATE_CREDIT}) USING (sensor_id)"""
