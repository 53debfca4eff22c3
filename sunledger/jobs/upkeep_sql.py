"""SQL equivalents of the jobs in `upkeep`."""

from sunledger.plans.shared_sql import (
    NOW,
    READING,
    build_daily_rollup_sql,
    build_power_rollup_sql,
)


def _visible_readings_sql(width: str, start_offset: str, end_offset: str) -> str:
    """Build CTEs for the readings visible at each bucket's latest refresh across four runs."""
    return f"""{READING},
    run AS (SELECT back, {NOW} - back * INTERVAL {width} AS run_time FROM range(4) AS t(back)),
    bucketed AS (SELECT *, time_bucket(INTERVAL {width}, time) AS bucket FROM reading),
    last_run AS (
        SELECT bucket, max(run_time) AS run_time
        FROM (SELECT DISTINCT bucket FROM bucketed)
        JOIN run ON bucket + INTERVAL {width} <= run_time - INTERVAL {end_offset}
                AND (back = 3 OR bucket >= run_time - INTERVAL {start_offset})
        GROUP BY 1),
    seen AS (FROM bucketed JOIN last_run USING (bucket) WHERE stored_at <= run_time)"""


REFRESH_DAILY_ROLLUP = f"WITH {_visible_readings_sql('1 DAY', '3 DAY', '1 HOUR')} {build_daily_rollup_sql('seen')}"

REFRESH_POWER_ROLLUP = f"""
WITH {_visible_readings_sql("5 MINUTE", "3 HOUR", "1 MINUTE")}
{build_power_rollup_sql("seen WHERE time >= TIMESTAMP '2023-01-17'")}"""

APPLY_RETENTION = f"""
WITH {READING},
stored AS (
    SELECT 'readings' AS table_name, time, DATE '2023-01-10' AS first_kept FROM reading
    UNION ALL SELECT 'power', bucket_5m, DATE '2023-01-17' FROM ({build_power_rollup_sql("reading")})
    UNION ALL SELECT 'daily', bucket_1d, NULL FROM ({build_daily_rollup_sql("reading")}))
SELECT table_name, time::DATE AS utc_date, count(*) AS rows_before,
       count(*) FILTER (first_kept IS NULL OR time >= first_kept) AS rows_after
FROM stored GROUP BY 1, 2"""
