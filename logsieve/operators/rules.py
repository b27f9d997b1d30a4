"""Quality rules.

A rule is a name plus a way to tell which rows fail it. Nine of the ten
rules look at one row at a time and are plain boolean column expressions.
The tenth, a unique key, needs to know how often each key occurs; that is
computed once as a grouped count and joined back (see
``logsieve.operators.quality.annotate``).

Every row-level predicate is NULL-safe: it yields TRUE or FALSE, never NULL,
so combining or negating predicates can never make a row vanish from both
the clean and the rejected output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve import schema
from logsieve.functions.columns import event_time, is_blank

# How a rule kind turns (column, column type, rule, as_of) into "row fails".
_Kind = Callable[[Column, object, "Rule", datetime], Column]


def _not_null(c, dtype, rule, as_of):
    return c.isNull()


def _allowed_values(c, dtype, rule, as_of):
    # A NULL value is not judged here; a separate not-null rule covers it.
    return F.coalesce(c.isNotNull() & ~c.isin(*rule.values), F.lit(False))


def _valid_time(c, dtype, rule, as_of):
    return event_time(c, dtype).isNull()


def _not_blank(c, dtype, rule, as_of):
    return is_blank(c)


def _pattern(c, dtype, rule, as_of):
    return F.coalesce(c.isNotNull() & ~c.rlike(rule.values[0]), F.lit(False))


def _not_future(c, dtype, rule, as_of):
    # An invalid or NULL time is left to the time-format rule.
    return F.coalesce(event_time(c, dtype) > F.lit(as_of), F.lit(False))


_KINDS: dict[str, _Kind] = {
    "not_null": _not_null,
    "allowed_values": _allowed_values,
    "valid_time": _valid_time,
    "not_blank": _not_blank,
    "pattern": _pattern,
    "not_future": _not_future,
}

UNIQUE_KEY = "unique_key"


@dataclass(frozen=True)
class Rule:
    """One data-quality rule over one column.

    kind is one of not_null, allowed_values, valid_time, not_blank, pattern,
    not_future or unique_key. values holds the allowed values of an
    allowed_values rule, or the regex of a pattern rule.
    """

    name: str
    column: str
    kind: str
    values: tuple[str, ...] = ()

    @property
    def needs_key_counts(self) -> bool:
        return self.kind == UNIQUE_KEY

    def fails(self, df: DataFrame, as_of: datetime) -> Column:
        """Row-level predicate: TRUE where a row of df fails this rule."""
        if self.needs_key_counts:
            raise ValueError(f"rule {self.name} needs key counts; use annotate()")
        dtype = df.schema[self.column].dataType
        return _KINDS[self.kind](F.col(self.column), dtype, self, as_of)


# The ten rules applied to application logs, in reporting order.
NULL_USER_ID = Rule("null_user_id", "user_id", "not_null")
NULL_STATUS = Rule("null_status", "status", "not_null")
INVALID_STATUS = Rule("invalid_status", "status", "allowed_values", schema.ALLOWED_STATUS)
INVALID_TIMESTAMP = Rule("invalid_timestamp", "timestamp", "valid_time")
MISSING_IP = Rule("missing_ip", "ip_address", "not_blank")
INVALID_REGION = Rule("invalid_region", "region", "allowed_values", schema.ALLOWED_REGIONS)
DUPLICATE_LOG_ID = Rule("duplicate_log_id", "log_id", UNIQUE_KEY)
EMPTY_ACTION = Rule("empty_action", "action", "not_blank")
INVALID_VERSION = Rule("invalid_version", "version", "pattern", (schema.VERSION_REGEX,))
FUTURE_TIMESTAMP = Rule("future_timestamp", "timestamp", "not_future")

LOG_RULES: tuple[Rule, ...] = (
    NULL_USER_ID,
    NULL_STATUS,
    INVALID_STATUS,
    INVALID_TIMESTAMP,
    MISSING_IP,
    INVALID_REGION,
    DUPLICATE_LOG_ID,
    EMPTY_ACTION,
    INVALID_VERSION,
    FUTURE_TIMESTAMP,
)

RULES_BY_NAME = {r.name: r for r in LOG_RULES}
assert tuple(RULES_BY_NAME) == schema.RULE_NAMES
