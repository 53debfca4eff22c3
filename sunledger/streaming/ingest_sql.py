"""SQL equivalents of the final output of the streaming jobs in `ingest`."""

from sunledger.jobs.telemetry_sql import CLASSIFIED_MESSAGE
from sunledger.plans.shared_sql import (
    MEASURE_LIST,
    NOW,
    STATE_MESSAGE,
    build_power_rollup_sql,
)

INGEST_LIVE_STREAM = f"""
WITH {CLASSIFIED_MESSAGE}
SELECT message_id, time, sensor_id, plan_id, {MEASURE_LIST}
FROM classified WHERE outcome = 'accepted'"""

MESSAGES_TO_POWER_STREAM = f"""
WITH {CLASSIFIED_MESSAGE},
counted AS (
    FROM classified
    WHERE outcome = 'accepted' AND time >= '2023-01-17' AND message_id IN (
        SELECT message_id FROM message
        WHERE received_at <= least({NOW}, classified.time + INTERVAL 3 HOUR)))
{build_power_rollup_sql("counted")}"""

INGEST_STATE_STREAM = f"WITH {STATE_MESSAGE} FROM state"
