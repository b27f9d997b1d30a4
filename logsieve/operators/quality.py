"""Evaluate the quality rules and split a log table into clean and rejected rows.

The heart is :func:`annotate`: one projection that tags every row with the
names of the rules it fails. Clean rows, rejected rows and run totals all
derive from that single tagged frame, so the input is scanned once for all
ten rules instead of once per rule. Identical rows always get identical tags,
so "tagged with nothing, made distinct" equals the set difference of the
input and the union of the per-rule failures.

Uniqueness of a key is the only rule that needs more than the row itself.
Its key counts come from a grouped count, which combines map-side before the
shuffle, so a key held by a third of all rows costs one counter per task
rather than one task holding all those rows. The counts are joined back on
the key; rows with a NULL key (never a duplicate) are spread over many
shuffle partitions, and adaptive execution splits a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve import schema
from logsieve.functions.columns import event_time, utc_date
from logsieve.operators.rules import LOG_RULES, RULES_BY_NAME, Rule

VIOLATIONS = "violations"
RULE = "rule"

# NULL keys are spread over this many join partitions.
_NULL_KEY_SPREAD = 64

# Words of 64 bits in the map of repeated keys.
_MARK_WORDS = 1 << 20


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` that occur on more than one row."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(key)
    )


def _spread(key: str, columns: list[str]) -> Column:
    """Join-only partner of the key: a row hash when the key is NULL, else 0.

    NULL keys never match, so giving them many values only spreads them over
    shuffle partitions. Both join sides use this same expression, which keeps
    it a real join key instead of a constant the optimizer folds away.
    """
    row_hash = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(_NULL_KEY_SPREAD))
    return F.when(F.col(key).isNull(), row_hash).otherwise(F.lit(0).cast("long"))


def _flag_repeated(df: DataFrame, key: str, flag: str, within: DataFrame | None = None) -> DataFrame:
    """Add a boolean ``flag``: TRUE where the row's key occurs more than once.

    Occurrences are counted in ``within``, by default in ``df`` itself.
    """
    spread = "__spread"
    left = df.withColumn(spread, _spread(key, df.columns))
    right = repeated_keys(df if within is None else within, key)
    right = right.withColumn(spread, _spread(key, [key])).withColumn(flag, F.lit(True))
    joined = left.join(right, on=[key, spread], how="left")
    return joined.select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )


def _marks(key: str) -> tuple[Column, Column]:
    """The word that a key's hash falls into, and its bit there."""
    row_hash = F.xxhash64(key)
    return F.pmod(F.shiftright(row_hash, 6), F.lit(_MARK_WORDS)), row_hash.bitwiseAND(F.lit(63)).cast("int")


def _flag_known(df: DataFrame, key: str, flag: str, repeated: DataFrame) -> DataFrame:
    """As :func:`_flag_repeated`, with the repeated keys given; shuffles few rows.

    Every task gets a bit map of the repeated keys' hashes, whose size has a
    fixed limit. A key whose bit is not set occurs once; only the other rows
    are joined with the repeated keys themselves.
    """
    word, bit = _marks(key)
    marks = repeated.groupBy(word.alias("__word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__bits")
    )
    marked = df.withColumn("__word", word).join(F.broadcast(marks), on="__word", how="left")
    maybe = F.col(key).isNotNull() & F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False))
    once = marked.where(~maybe).select(*df.columns, F.lit(False).alias(flag))
    checked = marked.where(maybe).select(*df.columns).join(repeated.withColumn(flag, F.lit(True)), on=key, how="left")
    return once.unionByName(checked.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag)))


def annotate(
    df: DataFrame,
    as_of: datetime | str | None = None,
    rules: Sequence[Rule] = LOG_RULES,
    violations: str = VIOLATIONS,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Every input row, repeats kept, plus an array of the rules it fails.

    The array lists rule names in the order of ``rules`` and is empty, never
    NULL, for a clean row. Input columns keep their order and values; the
    timestamp column may be text or an already parsed timestamp.

    ``repeated`` may hold the :func:`repeated_keys` of ``df``, stored: then
    most rows are judged where they are, without a shuffle.
    """
    as_of = schema.as_of_instant(as_of)
    cols = df.columns
    tagged = df
    checks: list[tuple[str, Column]] = []
    for rule in rules:
        if rule.needs_key_counts:
            flag = f"__repeated_{rule.column}"
            if flag not in tagged.columns:
                if repeated is None:
                    tagged = _flag_repeated(tagged, rule.column, flag)
                else:
                    tagged = _flag_known(tagged, rule.column, flag, repeated)
            checks.append((rule.name, F.col(flag)))
        else:
            checks.append((rule.name, rule.fails(df, as_of)))
    tags = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return tagged.select(*[F.col(c) for c in cols], tags.alias(violations))


def annotate_within(df: DataFrame, group: str, as_of: datetime | str | None = None, key: str = "log_id") -> DataFrame:
    """As :func:`annotate`, with keys counted within each value of ``group`` only."""
    tagged = annotate(df, as_of, rules=[r for r in LOG_RULES if not r.needs_key_counts])
    scoped = tagged.withColumn("__scoped", F.when(F.col(key).isNotNull(), F.concat_ws(" ", group, key)))
    flagged = _flag_repeated(scoped, "__scoped", "__repeated").drop("__scoped")
    failed = F.when(F.col("__repeated"), F.array_append(VIOLATIONS, "duplicate_log_id")).otherwise(F.col(VIOLATIONS))
    in_order = F.array_intersect(F.array(*map(F.lit, schema.RULE_NAMES)), failed)
    return flagged.withColumn(VIOLATIONS, in_order).drop("__repeated")


def rule_failures(df: DataFrame, rule: Rule | str, as_of: datetime | str | None = None) -> DataFrame:
    """Rows of ``df`` failing one rule, each input row as often as it occurs."""
    if isinstance(rule, str):
        rule = RULES_BY_NAME[rule]
    as_of = schema.as_of_instant(as_of)
    if rule.needs_key_counts:
        return _flag_repeated(df, rule.column, "__repeated").where("__repeated").select(*df.columns)
    return df.where(rule.fails(df, as_of))


def bad_records(df: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """One row per (input row, failed rule), naming the rule in ``rule``."""
    return bad_from_annotated(annotate(df, as_of))


def bad_from_annotated(annotated: DataFrame) -> DataFrame:
    cols = [c for c in annotated.columns if c != VIOLATIONS]
    return annotated.select(*cols, F.explode(VIOLATIONS).alias(RULE))


def parse_time_column(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace the event-time text with its UTC instant (NULL when invalid)."""
    dtype = df.schema[column].dataType
    return df.select(
        *[
            event_time(F.col(c), dtype).alias(c) if c == column else F.col(c)
            for c in df.columns
        ]
    )


def clean_from_annotated(annotated: DataFrame) -> DataFrame:
    """Distinct rows that failed no rule, time parsed; NULLs compare equal.

    The uniqueness rule leaves one row per key, so only rows without a key
    are made distinct.
    """
    passed = parse_time_column(annotated.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS))
    keyed = F.col("log_id").isNotNull()
    return passed.where(keyed).unionByName(passed.where(~keyed).distinct())


def clean_records(df: DataFrame, as_of: datetime | str | None = None, keyed_only: bool = False) -> DataFrame:
    """Distinct rows failing none of the rules, with the event time parsed.

    Column order follows the input. Rows sharing a non-NULL key all fail the
    uniqueness rule, so none of them survives; identical clean rows with a
    NULL key collapse to one.

    The row rules filter first, so only rows that pass them are joined with
    the repeated keys, and only those without a key are made distinct. With
    ``keyed_only`` rows without a key are left out, which saves reading the
    input once more for them.
    """
    key = "log_id"
    passed = annotate(df, as_of, rules=[r for r in LOG_RULES if not r.needs_key_counts])
    passed = passed.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)
    keyed = _flag_repeated(passed.where(F.col(key).isNotNull()), key, "__repeated", within=df)
    keyed = parse_time_column(keyed.where(~F.col("__repeated")).drop("__repeated"))
    if keyed_only:
        return keyed
    return keyed.unionByName(parse_time_column(passed.where(F.col(key).isNull())).distinct())


def fill_defaults(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Replace NULLs, and only NULLs, with fixed per-column defaults."""
    defaults = dict(schema.FILL_DEFAULTS if defaults is None else defaults)
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.fillna(present)


def drop_null_user_id(df: DataFrame) -> DataFrame:
    """Rows that have a user_id (empty or blank ones too), time parsed."""
    return parse_time_column(df.where(F.col("user_id").isNotNull()))


def run_counts_from_annotated(annotated: DataFrame) -> DataFrame:
    """The five totals of a cleaning run as one row, in one aggregation.

    filled_bad_count counts the rejected rows after defaults are filled;
    filling never adds or removes rows, so it always equals bad_count.
    Clean rows with a key are distinct already, by the uniqueness rule.
    """
    ts_type = annotated.schema["timestamp"].dataType
    clean_row = F.struct(
        *[
            event_time(F.col(c), ts_type).alias(c) if c == "timestamp" else F.col(c)
            for c in annotated.columns
            if c != VIOLATIONS
        ]
    )
    failures = F.size(VIOLATIONS).cast("long")
    keyed = F.col("log_id").isNotNull()
    return annotated.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count("user_id").alias("with_user_count"),
        F.coalesce(F.sum(failures), F.lit(0).cast("long")).alias("bad_count"),
        F.coalesce(F.sum(failures), F.lit(0).cast("long")).alias("filled_bad_count"),
        (F.count_if((failures == 0) & keyed) + F.count_distinct(F.when((failures == 0) & ~keyed, clean_row))).alias("clean_count"),
    )


def run_counts(df: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    return run_counts_from_annotated(annotate(df, as_of))


def rule_counts(df: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Rows failing each rule: exactly one row per rule, zero included.

    One global aggregation with a conditional count per rule (combined
    map-side), then unpivoted to one row per rule.
    """
    annotated = annotate(df, as_of)
    counts = annotated.agg(
        *[
            F.count_if(F.array_contains(VIOLATIONS, name)).alias(name)
            for name in schema.RULE_NAMES
        ]
    )
    return counts.unpivot([], list(schema.RULE_NAMES), RULE, "failed_rows")


def daily_rule_counts(df: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Failures per (UTC event day, rule); the day is NULL for an invalid time."""
    annotated = annotate(df, as_of)
    ts_type = annotated.schema["timestamp"].dataType
    return (
        annotated.select(
            utc_date(event_time(F.col("timestamp"), ts_type)).alias("day"),
            F.explode(VIOLATIONS).alias(RULE),
        )
        .groupBy("day", RULE)
        .agg(F.count(F.lit(1)).alias("failed_rows"))
    )


def duplicate_groups(df: DataFrame, key: str = "log_id") -> DataFrame:
    """Per repeated non-NULL key: rows sharing it and distinct full rows among them.

    The distinct count is planned as two aggregation levels, first on
    (key, row), so a hot key's rows are combined across many tasks before
    they meet in one.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )
