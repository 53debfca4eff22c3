"""SQL equivalents of the final output of the streaming jobs in `readings`."""

from sunledger.plans.dashboard_sql import ENERGY_TODAY
from sunledger.plans.shared_sql import (
    BAND,
    MEASURE_LIST,
    NEWEST_FIRST,
    NOW,
    READING,
    build_daily_rollup_sql,
    build_power_rollup_sql,
)

DAILY_ROLLUP_STREAM = f"""
WITH {READING} {build_daily_rollup_sql("reading WHERE stored_at <= time + INTERVAL 3 DAY")}"""

POWER_ROLLUP_STREAM = f"""
WITH {READING} {build_power_rollup_sql("reading WHERE stored_at <= time + INTERVAL 3 HOUR")}"""

DEDUPE_READINGS_STREAM = f"""
WITH {READING}
SELECT sensor_id, time, plan_id, {MEASURE_LIST}, min(stored_at) AS stored_at
FROM reading WHERE stored_at <= time + INTERVAL 3 DAY GROUP BY ALL"""

LIVE_PANELS_STREAM = f"""
WITH {READING},
newest AS (
    SELECT sensor_id, time, total_energy, grid_power, {BAND} AS band
    FROM reading WHERE time <= {NOW}
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT newest.*, energy_today FROM newest LEFT JOIN ({ENERGY_TODAY}) USING (sensor_id)"""
