"""SQL equivalent of the job in `settlement`."""

METER_INTERVAL_ENERGY = """
WITH counter AS (
    SELECT sensor_id, epoch_ms(time) AS ms, min(total_energy) AS kwh
    FROM readings WHERE total_energy > 0 GROUP BY 1, 2),
sound AS (
    FROM counter WINDOW onward AS (PARTITION BY sensor_id ORDER BY ms)
    QUALIFY (kwh < lag(kwh) OVER onward
             AND lead(kwh) OVER onward >= lag(kwh) OVER onward) IS NOT TRUE),
segment AS (
    SELECT sensor_id, ms, lead(ms) OVER onward - ms AS length, lead(kwh) OVER onward - kwh AS growth
    FROM sound WINDOW onward AS (PARTITION BY sensor_id ORDER BY ms)
    QUALIFY growth >= 0 AND length <= 3 * 86400000),
piece AS (
    SELECT *, least(ms + length, start + 900000) - greatest(ms, start) AS overlap
    FROM (SELECT *, unnest(range(floor(ms / 900000)::BIGINT * 900000, ms + length, 900000)) AS start
          FROM segment))
SELECT sensor_id, make_timestamp(start * 1000) AS interval_start,
       sum(growth * overlap / length) AS energy, sum(overlap)::BIGINT AS covered_ms,
       CASE WHEN covered_ms < 900000 THEN 'partial' WHEN max(length) > 3600000 THEN 'estimated'
            ELSE 'measured' END AS quality
FROM piece GROUP BY 1, 2"""
