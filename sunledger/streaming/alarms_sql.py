"""Reference SQL for the final table of the `alarms` stream."""

from sunledger.plans.shared_sql import READING, STATE_MESSAGE

ALARM_CONTEXT_STREAM = f"""
WITH {STATE_MESSAGE}, {READING}
SELECT message_id, s.sensor_id, s.time, alarm_state, count(r.time) AS n_readings,
       max(inverter_temp) AS temp_max, max(grid_voltage) AS voltage_max, min(r_iso) AS r_iso_min
FROM state AS s
LEFT JOIN reading AS r
       ON s.sensor_id = r.sensor_id AND r.time BETWEEN s.time - INTERVAL 30 MINUTE AND s.time
      AND r.stored_at <= s.time + INTERVAL 10 MINUTE
WHERE alarm_state <> 'none' GROUP BY 1, 2, 3, 4"""
