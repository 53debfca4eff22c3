"""SQL equivalents of the queries in `devices`."""

from string import ascii_lowercase, ascii_uppercase

from sunledger.plans.shared_sql import (
    ALERT,
    IDENTITY_LIST,
    IDENTITY_REPORT,
    MESSAGE,
    NOW,
    PING,
    POLL,
    READING,
    STATE_LIST,
    STATE_MESSAGE,
)

GATE_POLLS = f"""
WITH {POLL}
SELECT poll_id, sensor_id, time, outcome, failed_column, efficiency, mfg_date FROM poll"""

STATE_CHANGES = f"""
WITH {POLL}
SELECT poll_id, sensor_id, time, {STATE_LIST},
       CASE WHEN connection_no IS DISTINCT FROM lag(connection_no) OVER onward THEN 'connect'
            WHEN [{STATE_LIST}] <> lag([{STATE_LIST}]) OVER onward THEN 'change' END AS cause
FROM poll WHERE outcome = 'good' AND connection_no IS NOT NULL
WINDOW onward AS (PARTITION BY sensor_id ORDER BY time, poll_id)
QUALIFY cause IS NOT NULL"""

FIRST_FAILURES = f"""
WITH {POLL},
counted AS (
    SELECT *, count(*) FILTER (outcome = 'good')
              OVER (PARTITION BY sensor_id ORDER BY time, poll_id) AS run
    FROM poll)
SELECT poll_id, sensor_id, time,
       row_number() OVER (PARTITION BY sensor_id, run ORDER BY time, poll_id)::INT AS failure_no,
       outcome AS reason, error_text
FROM counted WHERE outcome <> 'good' QUALIFY failure_no <= 5"""

POLL_ERROR_SUMMARY = f"""
WITH classed AS (
    SELECT sensor_id, s.inverter_type, s.firmware,
           translate(trim(string_split(error_text, ':')[1], ' '),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS error_class,
           count(*) OVER (PARTITION BY s.inverter_type, s.firmware) AS n_polls
    FROM polls JOIN sensors AS s ON sensor_id = id)
SELECT inverter_type, firmware, error_class, count(*) AS n_errors,
       count(DISTINCT sensor_id) AS n_sensors, count(*) / max(n_polls) AS error_rate
FROM classed WHERE error_class IS NOT NULL GROUP BY 1, 2, 3"""

MESSAGE_TRAFFIC = f"""
WITH {MESSAGE}
SELECT sensor_id, received_at::DATE AS utc_date,
       coalesce(nullif(regexp_extract(topic, '/(live|state|status)$', 1), ''), 'other') AS kind,
       count(*) AS n_messages, count(DISTINCT payload) AS n_payloads,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes, max(received_at) AS last_received
FROM message GROUP BY 1, 2, 3"""


def build_sessions_sql(pings: str) -> str:
    return f"""
    SELECT sensor_id, time, 'online' AS status FROM (SELECT DISTINCT * FROM {pings})
    QUALIFY (time - lag(time) OVER (PARTITION BY sensor_id ORDER BY time)
             <= INTERVAL 60 SECOND) IS NOT TRUE
    UNION ALL
    SELECT sensor_id, p.time + INTERVAL 60 SECOND, 'offline' FROM (SELECT DISTINCT * FROM {pings}) p
    QUALIFY (lead(p.time) OVER (PARTITION BY sensor_id ORDER BY p.time) - p.time
             <= INTERVAL 60 SECOND) IS NOT TRUE"""


PRESENCE_EVENTS = f"""
WITH {PING} FROM ({build_sessions_sql(f"ping WHERE time <= {NOW}")}) WHERE time <= {NOW}"""

AVAILABILITY_ALERTS = f"""
WITH {ALERT}
SELECT *, (status = 'offline')::INT AS alarm,
       'Inverter ' || sensor_id || ' is ' || status AS subject,
       'O' || status[2:] || ' event at ' || strftime(time, '%Y-%m-%dT%H:%M:%SZ') AS body,
       'high' AS priority
FROM alert"""

_OUTAGE = f"""{ALERT},
outage AS (
    SELECT message_id, sensor_id, time AS started_at,
           lead(time) OVER (PARTITION BY sensor_id ORDER BY time, message_id) AS ended_at
    FROM alert QUALIFY status = 'offline')"""

OUTAGE_INTERVALS = f"""
WITH {_OUTAGE}, {READING},
counter AS (
    SELECT sensor_id, time, min(total_energy) AS low, max(total_energy) AS high
    FROM reading WHERE total_energy IS NOT NULL GROUP BY 1, 2)
SELECT o.*, epoch_ms(ended_at) - epoch_ms(started_at) AS duration_ms,
       b.high AS counter_before, a.low AS counter_after, a.low - b.high AS energy
FROM outage AS o
ASOF LEFT JOIN counter AS b ON o.sensor_id = b.sensor_id AND o.started_at >= b.time
ASOF LEFT JOIN counter AS a ON o.sensor_id = a.sensor_id AND o.ended_at <= a.time"""

DAILY_AVAILABILITY = f"""
WITH {_OUTAGE},
calendar AS (
    SELECT sensor_id,
           unnest(range(TIMESTAMP '2023-01-08', TIMESTAMP '2023-01-20', INTERVAL 1 DAY)) AS day
    FROM (SELECT DISTINCT sensor_id FROM status))
SELECT sensor_id, day::DATE AS utc_date,
       coalesce(sum(greatest(0, epoch_ms(least(ended_at, day + INTERVAL 1 DAY))
                                - epoch_ms(greatest(started_at, day))))
                FILTER (started_at IS NOT NULL), 0)::BIGINT AS offline_ms,
       count(*) FILTER (started_at::DATE = day) AS n_outages,
       1 - offline_ms / 86400000 AS availability
FROM calendar LEFT JOIN outage USING (sensor_id) GROUP BY 1, 2"""

CONCURRENT_OUTAGES = f"""
WITH {ALERT},
placed AS (
    SELECT grid_standard, time_bucket(INTERVAL 5 MINUTE, time) AS bucket_5m, status
    FROM alert JOIN sensors ON sensor_id = id WHERE grid_standard IS NOT NULL)
SELECT DISTINCT grid_standard, bucket_5m,
       count(*) FILTER (status = 'offline') OVER inside AS n_lost,
       count(*) FILTER (status = 'online') OVER inside AS n_back,
       (sum(if(status = 'offline', 1, -1)) OVER so_far)::BIGINT AS n_offline,
       n_sensors, n_offline / n_sensors AS offline_share
FROM placed
JOIN (SELECT grid_standard, count(*) AS n_sensors FROM sensors GROUP BY 1) USING (grid_standard)
WINDOW inside AS (PARTITION BY grid_standard, bucket_5m),
       so_far AS (PARTITION BY grid_standard ORDER BY bucket_5m)"""

STATE_DURATIONS = f"""
WITH {STATE_MESSAGE},
held AS (
    SELECT *, epoch_ms(lead(time, 1, {NOW}) OVER onward) - epoch_ms(time) AS ms,
           row_number() OVER onward - row_number() OVER (
               PARTITION BY sensor_id, global_state, alarm_state ORDER BY time, message_id) AS run
    FROM state WHERE time <= {NOW}
    WINDOW onward AS (PARTITION BY sensor_id ORDER BY time, message_id)),
episode AS (SELECT sensor_id, global_state, alarm_state, run, sum(ms) AS ms FROM held GROUP BY ALL)
SELECT sensor_id, global_state, alarm_state, count(*) AS n_episodes, sum(ms)::BIGINT AS total_ms,
       max(ms)::BIGINT AS longest_ms
FROM episode GROUP BY 1, 2, 3"""

STATE_TRANSITIONS = f"""
WITH {STATE_MESSAGE},
step AS (
    SELECT sensor_id, lag(global_state) OVER onward AS from_state,
           lag(alarm_state) OVER onward AS from_alarm,
           global_state AS to_state, alarm_state AS to_alarm
    FROM state WINDOW onward AS (PARTITION BY sensor_id ORDER BY time, message_id))
SELECT inverter_type, from_state, from_alarm, to_state, to_alarm,
       count(*) AS n_transitions, count(DISTINCT sensor_id) AS n_sensors
FROM step JOIN sensors ON sensor_id = id
WHERE from_state <> to_state OR from_alarm <> to_alarm GROUP BY 1, 2, 3, 4, 5"""

POWER_BY_STATE = f"""
WITH {STATE_MESSAGE}, {READING},
in_force AS (
    FROM state QUALIFY message_id = max(message_id) OVER (PARTITION BY sensor_id, time))
SELECT r.sensor_id, global_state, alarm_state, count(*) AS n_readings,
       avg(grid_power) AS power_avg, max(inverter_temp) AS temp_max
FROM reading AS r ASOF LEFT JOIN in_force AS s ON r.sensor_id = s.sensor_id AND r.time >= s.time
GROUP BY 1, 2, 3"""

IDENTITY_HISTORY = f"""
WITH {IDENTITY_REPORT},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY time, message_id) AS report_no,
           row_number() OVER (PARTITION BY sensor_id, {IDENTITY_LIST}
                              ORDER BY time, message_id) AS same_no
    FROM report),
version AS (
    SELECT sensor_id, {IDENTITY_LIST}, report_no - same_no AS run, min(report_no) AS first_no,
           min(time) AS valid_from, count(*) AS n_reports
    FROM numbered GROUP BY ALL)
SELECT sensor_id, row_number() OVER onward AS version_no, {IDENTITY_LIST}, valid_from,
       lead(valid_from) OVER onward AS valid_to, n_reports
FROM version WINDOW onward AS (PARTITION BY sensor_id ORDER BY first_no)"""

HARDWARE_SWAP_GROUPS = """
WITH RECURSIVE sighting AS (
    FROM (SELECT id AS sensor_id, serial_num FROM sensors
          UNION SELECT sensor_id, serial_num FROM sensor_submissions
          UNION SELECT sensor_id, serial_num FROM polls)
    WHERE sensor_id IS NOT NULL),
link AS (
    SELECT DISTINCT a.sensor_id AS near, b.sensor_id AS far
    FROM sighting AS a JOIN sighting AS b USING (serial_num) WHERE serial_num <> ''),
reach(sensor_id, reached) AS (
    SELECT sensor_id, sensor_id FROM sighting
    UNION
    SELECT sensor_id, far FROM reach JOIN link ON reached = near)
SELECT sensor_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""
