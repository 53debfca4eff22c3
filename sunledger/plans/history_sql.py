"""SQL equivalents of the queries in `history`."""

from sunledger.plans.shared_sql import ARCHIVED

TOP_PRODUCERS = f"""
WITH {ARCHIVED},
produced AS (
    SELECT inverter_type, date_trunc('month', bucket_1d)::TIMESTAMP AS time, sensor_id,
           sum(round(energy_1d * 1000)::BIGINT)::BIGINT AS energy_wh, count(*) AS n_days
    FROM archived JOIN sensors ON sensor_id = id
    WHERE energy_1d IS NOT NULL AND inverter_type IS NOT NULL GROUP BY 1, 2, 3)
SELECT inverter_type, time,
       row_number() OVER (PARTITION BY inverter_type, time
                          ORDER BY energy_wh DESC, sensor_id)::INT AS place,
       sensor_id, energy_wh, n_days
FROM produced QUALIFY place <= 10"""

YEAR_OVER_YEAR = f"""
WITH {ARCHIVED},
produced AS (
    SELECT sensor_id, date_trunc('month', bucket_1d)::TIMESTAMP AS time, sum(energy_1d) AS energy,
           count(*) AS n_days
    FROM archived WHERE energy_1d >= 0 GROUP BY 1, 2)
SELECT m.*,
       sum(m.energy) OVER (PARTITION BY m.sensor_id, year(m.time) ORDER BY m.time) AS energy_ytd,
       p.energy AS prior_energy, p.n_days AS prior_days,
       (m.energy / m.n_days) / (nullif(p.energy, 0) / p.n_days) AS daily_ratio
FROM produced AS m
LEFT JOIN produced AS p ON m.sensor_id = p.sensor_id AND p.time = m.time - INTERVAL 1 YEAR"""

ARCHIVE_CONTINUITY = f"""
WITH {ARCHIVED}
SELECT sensor_id, bucket_1d, lag(bucket_1d) OVER onward AS previous_day,
       (date_diff('day', previous_day, bucket_1d) - 1)::INT AS missing_days,
       (round(total * 1000) - lag(round(total * 1000) + round(energy_1d * 1000)) OVER onward
       )::BIGINT AS mismatch_wh
FROM archived WINDOW onward AS (PARTITION BY sensor_id ORDER BY bucket_1d)
QUALIFY missing_days > 0 OR abs(mismatch_wh) > 100"""

PEER_UNDERPERFORMANCE = f"""
WITH {ARCHIVED},
relative AS (
    SELECT sensor_id, bucket_1d, grid_standard,
           energy_1d / nullif(max(energy_1d) OVER (PARTITION BY sensor_id), 0) AS relative_yield
    FROM archived JOIN sensors ON sensor_id = id
    WHERE energy_1d >= 0 AND grid_standard IS NOT NULL)
SELECT *, median(relative_yield) OVER peers AS peer_median, count(*) OVER peers AS n_peers
FROM relative WHERE relative_yield IS NOT NULL
WINDOW peers AS (PARTITION BY bucket_1d, grid_standard)
QUALIFY n_peers >= 3 AND relative_yield < peer_median / 2"""
