"""SQL equivalents of the queries in `ratings`."""

from sunledger.plans.shared_sql import ARCHIVED, build_utc_cte

POWER_CLIPPING = f"""
WITH {build_utc_cte("logged", "plant_samples", "time")},
kept AS (
    SELECT *, grid_power / ac_rated AS load,
           5 / count(*) OVER (PARTITION BY sensor_id, time_bucket(INTERVAL 5 MINUTE, time)) AS span
    FROM (SELECT DISTINCT sensor_id, time, grid_power, irradiance FROM logged)
    JOIN sensor_ratings USING (sensor_id) WHERE ac_rated > 0 AND grid_power / ac_rated <= 1.1),
plant AS (
    SELECT sensor_id, median(grid_power / irradiance) AS gain
    FROM kept WHERE irradiance > 0 AND load BETWEEN 0.5 AND 0.9 GROUP BY 1)
SELECT sensor_id, date_trunc('hour', time) AS hour_start, sum(span) AS clipped_minutes,
       sum(span * greatest(0, gain * irradiance - grid_power))
           FILTER (gain * irradiance IS NOT NULL) / 60000 AS energy_lost
FROM kept LEFT JOIN plant USING (sensor_id) WHERE load >= 0.99 GROUP BY 1, 2"""

SPECIFIC_YIELD = f"""
WITH {ARCHIVED},
rated AS (
    SELECT *, energy_1d / (dc_rated / 1000) AS per_kw,
           CASE WHEN grid_standard IS NOT NULL
                THEN median(per_kw) OVER (PARTITION BY grid_standard, bucket_1d) END AS benchmark
    FROM archived JOIN sensor_ratings USING (sensor_id) LEFT JOIN sensors ON sensor_id = id
    WHERE energy_1d >= 0 AND dc_rated > 0)
SELECT sensor_id, date_trunc('month', bucket_1d)::TIMESTAMP AS time, count(*) AS n_days,
       sum(per_kw) AS specific_yield,
       sum(energy_1d) / sum(24 * ac_rated / 1000) FILTER (ac_rated > 0) AS capacity_factor,
       sum(per_kw) / nullif(sum(benchmark), 0) AS peer_ratio
FROM rated GROUP BY 1, 2"""
