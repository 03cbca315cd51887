"""Report defaults used when a job is run without parameters."""

from datetime import datetime, timezone

# The invoice period reports default to, [start, end) in UTC.
DEFAULT_WINDOW = (
    datetime(2026, 7, 1, tzinfo=timezone.utc),
    datetime(2026, 8, 1, tzinfo=timezone.utc),
)
# The tenant the single-tenant reports default to.
DEFAULT_TENANT = "cust_0000042"
# How many days after a month closes usage may still arrive without restating it.
DEFAULT_LATE_GRACE_DAYS = 3
