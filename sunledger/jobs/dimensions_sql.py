"""Reference SQL for the jobs in `dimensions`."""

from sunledger.plans.shared_sql import EDITED_PLAN, IDENTITY_LIST, IDENTITY_REPORT
from sunledger.schemas import IDENTITY_COLUMNS

LOAD_SENSOR_REGISTRY = f"""
SELECT *, NULL::BIGINT AS submission_id FROM sensors
UNION ALL
SELECT sensor_id, {IDENTITY_LIST}, submission_id FROM sensor_submissions
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT id FROM sensors)
  AND {" AND ".join(f"coalesce(length({col}), 0) <= 50" for col in IDENTITY_COLUMNS)}
QUALIFY submission_id = min(submission_id) OVER (PARTITION BY sensor_id)"""

SYNC_SENSOR_IDENTITY = f"""
WITH {IDENTITY_REPORT},
latest AS (
    FROM report
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY time DESC, message_id DESC) = 1)
SELECT coalesce(s.id, sensor_id) AS id,
       {", ".join(f"coalesce(r.{col}, s.{col}) AS {col}" for col in IDENTITY_COLUMNS)},
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN sensor_id IS NULL OR {" AND ".join(f"r.{col} = s.{col}" for col in IDENTITY_COLUMNS)}
            THEN 'unchanged' ELSE 'updated' END AS action,
       time AS reported_at
FROM sensors AS s FULL JOIN latest AS r ON s.id = sensor_id"""

MERGE_TARIFF_EDITS = f"""
WITH {EDITED_PLAN}
SELECT id, payment, old_payment,
       CASE WHEN is_new THEN 'inserted' WHEN payment IS DISTINCT FROM old_payment THEN 'updated'
            ELSE 'unchanged' END AS action,
       count(payment) OVER (PARTITION BY payment) > 1 AS ambiguous
FROM edited_plan"""
