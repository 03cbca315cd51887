"""Closed vocabularies shared by the loaders, the checks and the queries."""

# Rejection reasons in the order the normalization rules test them; the first
# failing rule names the reason.
REJECTION_REASONS = (
    "invalid_record",
    "missing_customer_id",
    "invalid_customer_id",
    "missing_event_type",
    "invalid_event_type",
    "missing_occurred_at",
    "ambiguous_occurred_at",
    "invalid_occurred_at",
    "invalid_endpoint",
    "invalid_user_email",
    "invalid_plan",
    "invalid_metadata",
    "invalid_duration_ms",
    "invalid_status",
)

# Dimensions a tenant's totals can be broken down by, in their canonical order.
# user_email is deliberately not one of them: showback per user is its own query.
SUMMARY_DIMENSIONS = ("event_type", "status", "plan", "endpoint")

# Source-level failures, in the order they are checked.
SOURCE_FAILURES = ("invalid_utf8", "invalid_json", "root_not_array")

# The nine normalized fields of a fact, alphabetical: the order they take in the
# canonical JSON that the ingest hash is computed from.
FACT_FIELDS = (
    "customer_id",
    "duration_ms",
    "endpoint",
    "event_type",
    "metadata",
    "occurred_at",
    "plan",
    "status",
    "user_email",
)

MAX_DURATION_MS = 2147483647
# Largest integer a JSON consumer can hold exactly (2^53 - 1).
MAX_SAFE_INTEGER = 9007199254740991
DEFAULT_WINDOW_DAYS = 30
MAX_WINDOW_DAYS = 366
DEFAULT_TOP_LIMIT = 10
MAX_TOP_LIMIT = 100
MAX_CUSTOMER_ID_LENGTH = 64
