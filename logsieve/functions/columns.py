"""Column-level building blocks. All are built-in Spark expressions, so they
stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.schema import TIME_PATTERN


def event_time(c: Column, dtype: T.DataType = T.StringType()) -> Column:
    """The UTC instant of an event-time column, NULL when it is not valid.

    Text must be exactly ``yyyy-MM-ddTHH:mm:ssZ`` (T and Z in either case)
    naming a real date and time; anything else, including a leading space, a
    fraction or an offset, gives NULL rather than an error. A column that is
    already a timestamp passes through, so parsing twice changes nothing.
    Requires a UTC session zone (see ``logsieve.session.use_utc``).
    """
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return c.cast(T.TimestampType())
    # The pattern alone would also take a signed year of any length.
    return F.when(c.rlike(r"\A[0-9]{4}-") & (F.length(c) == 20), F.try_to_timestamp(c, F.lit(TIME_PATTERN)))


def is_blank(c: Column) -> Column:
    """NULL, empty, or made only of space characters (U+0020).

    Spark's ``trim`` strips only U+0020, so a tab or a zero-width space keeps
    the value non-blank. Never NULL itself.
    """
    return F.coalesce(F.trim(c) == F.lit(""), F.lit(True))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the values differ, a NULL on one side only counting as a difference."""
    return ~a.eqNullSafe(b)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in the (UTC) session zone."""
    return F.to_date(ts)


def time_text(ts: Column) -> Column:
    """An instant written back in the event-time text format (UTC)."""
    return F.date_format(ts, TIME_PATTERN)
