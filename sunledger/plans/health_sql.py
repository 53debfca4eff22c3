"""SQL equivalents of the queries in `health`, excluding the approximate ones."""

from sunledger.plans.shared_sql import (
    FIRST_COUNTER,
    LAST_COUNTER,
    NOW,
    READING,
    build_daily_rollup_sql,
)

UNCREDITED_ENERGY = f"""
WITH {READING},
counted AS (
    SELECT sensor_id, time::DATE AS utc_date, {FIRST_COUNTER} AS opening, {LAST_COUNTER} AS closing,
           first(plan_id ORDER BY time, total_energy, plan_id) AS plan_id
    FROM reading WHERE total_energy IS NOT NULL GROUP BY 1, 2)
SELECT sensor_id, utc_date, lag(utc_date) OVER onward AS previous_date,
       closing - opening AS energy_within, opening - lag(closing) OVER onward AS energy_between,
       energy_between * payment AS credit_missed
FROM counted LEFT JOIN tariff_plans ON plan_id = id
WINDOW onward AS (PARTITION BY sensor_id ORDER BY utc_date)"""

LATE_DATA_LOSSES = f"""
WITH {READING},
seen AS (FROM reading WHERE stored_at <= time::DATE + INTERVAL 60 HOUR),
missed AS (
    SELECT time::DATE::TIMESTAMP AS bucket_1d, sensor_id, plan_id, count(*) AS n_missed
    FROM (FROM reading EXCEPT ALL FROM seen) GROUP BY 1, 2, 3)
SELECT bucket_1d, sensor_id, plan_id, n_missed,
       credited.energy_1d AS energy_credited, complete.energy_1d AS energy_complete,
       (energy_complete - coalesce(energy_credited, 0)) * payment AS credit_missed
FROM missed
JOIN ({build_daily_rollup_sql("reading")}) AS complete USING (bucket_1d, sensor_id, plan_id)
LEFT JOIN ({build_daily_rollup_sql("seen")}) AS credited USING (bucket_1d, sensor_id, plan_id)
LEFT JOIN tariff_plans ON plan_id = id"""

COUNTER_DROPS = f"""
WITH {READING},
counter AS (
    SELECT sensor_id, time, max(total_energy) AS counter_at
    FROM reading WHERE total_energy IS NOT NULL GROUP BY 1, 2)
SELECT sensor_id, time, lag(time) OVER onward AS previous_time,
       lag(counter_at) OVER onward AS counter_before, counter_at,
       lead(counter_at) OVER onward AS counter_next,
       CASE WHEN counter_next >= counter_before THEN 'glitch'
            WHEN counter_next IS NOT NULL THEN 'reset' ELSE 'unconfirmed' END AS kind
FROM counter WINDOW onward AS (PARTITION BY sensor_id ORDER BY time)
QUALIFY counter_before - counter_at > 1"""

ENERGY_FROM_POWER = f"""
WITH {READING},
point AS (
    SELECT sensor_id, time::DATE AS utc_date, time, avg(grid_power) AS power
    FROM reading WHERE grid_power IS NOT NULL GROUP BY 1, 2, 3),
segment AS (
    SELECT sensor_id, utc_date, epoch_ms(time) - epoch_ms(lag(time) OVER onward) AS ms,
           (power + lag(power) OVER onward) / 2 AS mean_power
    FROM point WINDOW onward AS (PARTITION BY sensor_id, utc_date ORDER BY time)
    QUALIFY ms <= 3600000),
integral AS (
    SELECT sensor_id, utc_date, sum(ms)::BIGINT AS ms, sum(ms * mean_power) AS area
    FROM segment GROUP BY 1, 2),
counted AS (
    SELECT sensor_id, time::DATE AS utc_date,
           {LAST_COUNTER} FILTER (total_energy IS NOT NULL)
           - {FIRST_COUNTER} FILTER (total_energy IS NOT NULL) AS energy_counter
    FROM reading GROUP BY 1, 2)
SELECT sensor_id, utc_date, coalesce(ms, 0) AS covered_ms,
       coalesce(area, 0) / 3.6e9 AS energy_power,
       area / ms AS power_weighted, energy_counter
FROM counted LEFT JOIN integral USING (sensor_id, utc_date)"""

DUPLICATE_KEYS = f"""
WITH {READING}
SELECT sensor_id, time, count(*) AS n_rows FROM reading GROUP BY 1, 2 HAVING n_rows > 1"""

ARRIVAL_DELAYS = f"""
WITH {READING},
delayed AS (SELECT *, epoch_ms(stored_at) - epoch_ms(time) AS delay FROM reading)
SELECT stored_at::DATE AS stored_date,
       CASE WHEN delay < 0 THEN 'clock_ahead' WHEN delay <= 60000 THEN 'prompt'
            WHEN delay <= 3 * 3600000 THEN 'within_3_hours'
            WHEN delay <= 3 * 86400000 THEN 'within_3_days' ELSE 'too_late' END AS delay_class,
       count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_ms, max(delay) AS max_ms
FROM delayed GROUP BY 1, 2"""

CLOCK_OFFSETS = """
WITH arrival AS (
    SELECT sensor_id, make_timestamp(epoch_us(min(stored_at))) AS arrived,
           epoch_ms(time) - epoch_ms(arrived) AS ahead, date_trunc('minute', arrived) AS slot
    FROM (SELECT sensor_id, time, stored_at FROM readings
          UNION ALL SELECT sensor_id, time, stored_at FROM plant_samples)
    GROUP BY sensor_id, time),
by_minute AS (
    SELECT sensor_id, slot::DATE AS stored_date, max(ahead) AS best, list(ahead) AS leads
    FROM arrival GROUP BY sensor_id, slot),
by_day AS (
    SELECT sensor_id, stored_date,
           CASE WHEN len([x FOR x IN bests IF abs(x - middle) <= 1000]) >= 3 THEN middle
                END AS offset_ms
    FROM (SELECT sensor_id, stored_date, list(best ORDER BY best) AS bests,
                 bests[count(*) // 2 + 1] AS middle
          FROM by_minute GROUP BY 1, 2)),
held AS (
    SELECT *, len([x FOR x IN leads
                   IF best - x > 60000 AND (offset_ms - x > 60000) IS NOT FALSE]) AS n_held
    FROM by_minute JOIN by_day USING (sensor_id, stored_date))
SELECT sensor_id, stored_date, sum(len(leads))::BIGINT AS n_arrivals, offset_ms,
       CASE WHEN offset_ms IS NULL THEN 'unknown' WHEN offset_ms > 5000 THEN 'ahead'
            WHEN offset_ms < -5000 THEN 'behind' ELSE 'ok' END AS clock,
       sum(if(n_held >= 5, n_held, 0))::BIGINT AS n_backlog
FROM held GROUP BY 1, 2, 4"""

EFFICIENCY_CURVE = """
SELECT inverter_type, floor((power_p1 + power_p2) / 250)::BIGINT * 250 AS dc_from,
       count(*) AS n_readings,
       100 * sum(grid_power) / sum(power_p1 + power_p2) AS efficiency_weighted,
       median(efficiency) AS efficiency_median
FROM readings JOIN sensors ON sensor_id = id
WHERE power_p1 + power_p2 > 0 AND grid_power IS NOT NULL GROUP BY 1, 2"""

STRING_IMBALANCE = f"""
WITH {READING},
shares AS (
    SELECT sensor_id, time::DATE AS utc_date, sum(power_p1) / sum(power_p1 + power_p2) AS share_p1
    FROM reading WHERE power_p1 >= 0 AND power_p2 >= 0 AND power_p1 + power_p2 > 0 GROUP BY 1, 2)
SELECT *, median(share_p1) OVER (PARTITION BY sensor_id) AS usual_share,
       CASE WHEN share_p1 - usual_share > 0.1 THEN 'p2'
            WHEN usual_share - share_p1 > 0.1 THEN 'p1' END AS weak_string
FROM shares"""

GRID_EXCURSIONS = f"""
WITH {READING},
point AS (
    SELECT *, CASE WHEN value < low THEN 'low' WHEN value > high THEN 'high' END AS side
    FROM (SELECT sensor_id, 'grid_voltage' AS measure, time, grid_voltage AS value,
                 207.0 AS low, 253.0 AS high FROM reading
          UNION SELECT sensor_id, 'frequency', time, frequency, 49.5, 50.5 FROM reading)
    WHERE value IS NOT NULL),
marked AS (
    SELECT *, (side = lag(side) OVER onward
               AND time - lag(time) OVER onward <= INTERVAL 1 HOUR) IS NOT TRUE AS opens
    FROM point WINDOW onward AS (PARTITION BY sensor_id, measure ORDER BY time, value)),
numbered AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY sensor_id, measure ORDER BY time, value) AS episode_no
    FROM marked WHERE side IS NOT NULL)
SELECT sensor_id, measure, episode_no, side, min(time) AS started_at, max(time) AS ended_at,
       count(*) AS n_points, CASE side WHEN 'low' THEN min(value) ELSE max(value) END AS extreme
FROM numbered GROUP BY 1, 2, 3, 4"""

INSULATION_TREND = f"""
WITH {READING},
daily AS (
    SELECT sensor_id, time::DATE AS day, median(r_iso) AS level, min(r_iso) AS lowest
    FROM reading WHERE r_iso IS NOT NULL AND time BETWEEN {NOW} - INTERVAL 10 DAY AND {NOW}
    GROUP BY 1, 2),
sloped AS (
    SELECT sensor_id, median((b.level - a.level) / (b.day - a.day)) AS slope
    FROM daily AS a JOIN daily AS b USING (sensor_id) WHERE a.day < b.day GROUP BY 1)
SELECT sensor_id, count(*) AS n_days, arg_max(level, day) AS level_last, min(lowest) AS r_iso_min,
       max(slope) AS slope
FROM daily LEFT JOIN sloped USING (sensor_id) GROUP BY 1"""

STUCK_READINGS = f"""
WITH {READING},
point AS (
    SELECT DISTINCT sensor_id, time, total_energy, grid_power, grid_voltage FROM reading
    WHERE total_energy + grid_power + grid_voltage IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id
                                 ORDER BY time, total_energy, grid_power, grid_voltage)
              - row_number() OVER (PARTITION BY sensor_id, total_energy, grid_power, grid_voltage
                                   ORDER BY time) AS run
    FROM point)
SELECT sensor_id, min(time) AS started_at, max(time) AS ended_at, count(*) AS n_points,
       total_energy, grid_power, grid_voltage
FROM numbered GROUP BY sensor_id, run, total_energy, grid_power, grid_voltage
HAVING n_points >= 5"""
