"""Log record schema, time format, allowed values and fill defaults.

Everything the rules and jobs need to agree on lives here, so a deployment
can see at a glance what "valid" means for a log record.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# The eight fields of a log record, in their canonical order. All arrive as
# nullable strings.
LOG_COLUMNS = (
    "log_id",
    "timestamp",
    "user_id",
    "action",
    "status",
    "ip_address",
    "region",
    "version",
)

LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOG_COLUMNS])

# Clean rows carry the parsed event time instead of its text.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampType() if c == "timestamp" else T.StringType(), True)
        for c in LOG_COLUMNS
    ]
)

# Event time text: a literal T between date and time and a literal Z at the end.
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Outcome values a clean record may carry (compared exactly).
ALLOWED_STATUS = ("success", "failed")

# Region codes a clean record may carry (compared exactly); NULL is also clean.
ALLOWED_REGIONS = ("IN", "US", "EU", "AU")

# App version: lower-case v, digits, a dot, digits, optionally one trailing
# line feed. Java regex; [0-9] keeps the digits ASCII.
VERSION_REGEX = r"^v[0-9]+\.[0-9]+\n?\z"

# Fill values for NULL fields of rejected records. log_id and timestamp have
# no default and stay NULL.
FILL_DEFAULTS = {
    "user_id": "UNKNOWN_USER",
    "status": "unknown",
    "action": "unknown",
    "ip_address": "0.0.0.0",
    "region": "UNKNOWN",
    "version": "v0.0",
}

# Names of the ten quality rules, in the order their failures are listed.
RULE_NAMES = (
    "null_user_id",
    "null_status",
    "invalid_status",
    "invalid_timestamp",
    "missing_ip",
    "invalid_region",
    "duplicate_log_id",
    "empty_action",
    "invalid_version",
    "future_timestamp",
)

# Merge bookkeeping columns and the flags the change-data step writes.
EVENT_TIME = "event_time"
CDC_FLAG = "cdc_flag"
FLAG_TARGET = "inserted"
FLAG_SOURCE = "updated"

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def as_of_instant(as_of: datetime | str | None = None) -> datetime:
    """Normalise a reference instant to an aware UTC datetime.

    Accepts an aware or naive (taken as UTC) datetime, or ISO text such as
    ``2025-01-01T00:00:00Z``. ``None`` gives the default instant.
    """
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)
