"""SQL equivalents of the final output of the streaming jobs in `events`."""

from sunledger.plans import devices_sql
from sunledger.plans.shared_sql import PING

AVAILABILITY_ALERTS_STREAM = devices_sql.AVAILABILITY_ALERTS

STATE_CHANGES_STREAM = devices_sql.STATE_CHANGES

FIRST_FAILURES_STREAM = devices_sql.FIRST_FAILURES

PRESENCE_EVENTS_STREAM = f"""
WITH {PING}
FROM ({devices_sql.build_sessions_sql("ping")})
WHERE status = 'online' OR time < (SELECT max(time) FROM ping)"""
