"""Column expressions shared by the rules, reports and readers."""

from logsieve.functions.columns import (
    event_time,
    is_blank,
    null_safe_differs,
    time_text,
    utc_date,
)

__all__ = [
    "event_time",
    "is_blank",
    "null_safe_differs",
    "time_text",
    "utc_date",
]
