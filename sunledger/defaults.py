"""Default timestamps and policies, which entry points accept as arguments.

No job reads the system clock, so every run is reproducible.
"""

from datetime import UTC, datetime, timedelta

# As-of time for reports, and the last day covered by the archive.
NOW = datetime(2023, 1, 20, 12, tzinfo=UTC)
CUTOVER = datetime(2023, 1, 10, tzinfo=UTC)

# A rollup's horizon is its lookback window for late readings; its lag is how far it trails
# the current time.
DAILY_HORIZON = timedelta(days=3)
DAILY_LAG = timedelta(hours=1)
POWER_HORIZON = timedelta(hours=3)
POWER_LAG = timedelta(minutes=1)

# Retention periods. Daily aggregates never expire.
READINGS_RETENTION = timedelta(days=10)
POWER_RETENTION = timedelta(days=3)

# Lookback window for each dashboard panel.
LATEST_RANGE = timedelta(seconds=5)
MOVING_POWER_RANGE = timedelta(minutes=15)
POWER_CHART_RANGE = timedelta(hours=12)
DAILY_CHART_RANGE = timedelta(days=12)
MONTHLY_CHART_RANGE = timedelta(days=366)

# Time zone that defines "today" and "this month" on the served dashboard.
VIEWER_ZONE = "Europe/Berlin"

# A logger that sends nothing for longer than this is considered disconnected.
KEEPALIVE = timedelta(seconds=60)

# Maximum number of consecutive failures to report.
REPORTED_FAILURES = 5

TOPIC_PREFIX = "pv"
