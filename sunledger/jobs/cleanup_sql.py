"""Reference SQL for the jobs in `cleanup`."""

from sunledger.plans.shared_sql import ARCHIVED, MEASURE_LIST, READING
from sunledger.schemas import MEASURES

CHECK_REFERENCES = f"""
WITH {READING}, {ARCHIVED},
checked AS (
    SELECT *, sensor_id IN (SELECT id FROM sensors) AS has_sensor,
           plan_id IN (SELECT id FROM tariff_plans) AS has_plan
    FROM (SELECT 'readings' AS table_name, sensor_id, plan_id, time FROM reading
          UNION ALL SELECT 'archive_days', sensor_id, plan_id, bucket_1d FROM archived))
SELECT table_name, sensor_id, plan_id,
       CASE WHEN has_plan THEN 'unknown_sensor' WHEN has_sensor THEN 'unknown_plan' ELSE 'both'
            END AS reason,
       count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time
FROM checked WHERE NOT (has_sensor AND has_plan) GROUP BY 1, 2, 3, 4"""

COMPACT_READINGS = f"""
WITH {READING},
counted AS (
    SELECT sensor_id, time, count(*) AS copies,
           count(DISTINCT (plan_id, {MEASURE_LIST})) AS versions
    FROM reading GROUP BY 1, 2)
SELECT sensor_id, time, plan_id, {MEASURE_LIST}, stored_at, copies, versions
FROM reading JOIN counted USING (sensor_id, time)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, time
    ORDER BY stored_at, plan_id, {", ".join(f"{col} NULLS FIRST" for col in MEASURES)}) = 1"""
