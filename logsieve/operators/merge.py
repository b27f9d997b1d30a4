"""Keyed upsert and comparisons between two log snapshots.

All of these are one join on the key. Rows with a NULL key never match;
they are spread over many shuffle partitions instead of all hashing to one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve import schema
from logsieve.functions.columns import null_safe_differs, time_text
from logsieve.operators.quality import repeated_keys

_SPREAD = "__spread"
_NULL_KEY_SPREAD = 64


class MergeConflictError(ValueError):
    """Several source rows match one target row."""


def cdc_stamp(df: DataFrame, flag: str = schema.FLAG_SOURCE, as_of: datetime | str | None = None) -> DataFrame:
    """Add event_time (one instant for the whole run) and a constant cdc_flag."""
    instant = schema.as_of_instant(as_of)
    return df.withColumns({schema.EVENT_TIME: F.lit(instant), schema.CDC_FLAG: F.lit(flag)})


def _with_spread(df: DataFrame, key: str) -> DataFrame:
    """Add a join-only column: 0 for a real key, a row hash for a NULL key."""
    return df.withColumn(
        _SPREAD,
        F.when(
            F.col(key).isNull(),
            F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(_NULL_KEY_SPREAD)),
        ).otherwise(F.lit(0).cast("long")),
    )


def _keyed_join(left: DataFrame, right: DataFrame, key: str, how: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    lt = _with_spread(left, key).withColumn("__l", F.lit(True)).alias("l")
    rt = _with_spread(right, key).withColumn("__r", F.lit(True)).alias("r")
    cond = (F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col(f"l.{_SPREAD}") == F.col(f"r.{_SPREAD}"))
    return lt.join(rt, cond, how), lt, rt


def check_unique_matches(target: DataFrame, source: DataFrame, key: str = "log_id") -> None:
    """Raise MergeConflictError if several source rows share a key the target holds.

    Runs one small job: a grouped count of source keys (combined map-side).
    Only if some repeat are they semi-joined with the target's keys, stopping
    at the first offender.
    """
    if repeated_keys(source, key).isEmpty():
        return
    repeated = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
    )
    clash = repeated.join(target.select(key), on=key, how="left_semi")
    first = clash.limit(1).collect()
    if first:
        raise MergeConflictError(
            f"{first[0]['_rows']} source rows match the target row with {key}={first[0][key]!r}"
        )


def merge_upsert(target: DataFrame, source: DataFrame, key: str = "log_id", check: bool = True) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``; nothing is deleted.

    A key present in the source takes the source's whole row, its NULLs
    included, even when values are equal; a key only in the target keeps the
    target's row. Rows with a NULL key never match and all stay. Columns are
    the target's, followed by any the source adds. With ``check`` (default)
    the call first fails if several source rows match one target row.

    A small job first looks for keys that repeat in the target. Without any,
    the result is the source as it lies plus the target rows whose key the
    source lacks, so only the target's rows and the source's keys are
    shuffled.

    Otherwise each target row of a key takes the source's values: a left join
    of the target with the source plus the source rows whose key the target
    lacks (an anti join against the target's distinct keys), rather than one
    full outer join: adaptive execution can split a hot target key over many
    tasks in a left join, but not in a full outer one, and the distinct keys
    collapse a hot key before its shuffle.
    """
    if check:
        check_unique_matches(target, source, key)
    columns = list(target.columns) + [c for c in source.columns if c not in target.columns]

    def widened(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])

    if repeated_keys(target, key).isEmpty():
        given = source.where(F.col(key).isNotNull()).select(key).distinct()
        left = target.where(F.col(key).isNotNull()).join(given, on=key, how="left_anti")
        left = left.unionByName(target.where(F.col(key).isNull()))
        return widened(left).unionByName(widened(source))

    joined, _, _ = _keyed_join(target, source, key, "left")
    from_source = F.col("r.__r").isNotNull()

    def pick(c: str) -> Column:
        s = F.col(f"r.{c}") if c in source.columns else F.lit(None)
        t = F.col(f"l.{c}") if c in target.columns else F.lit(None)
        return F.when(from_source, s).otherwise(t).alias(c)

    kept = joined.select(*[pick(c) for c in columns])
    held = target.where(F.col(key).isNotNull()).select(key).distinct()
    # Rows without a key match nothing, so they skip the join instead of meeting in one task of it.
    added = source.where(F.col(key).isNotNull()).join(held, on=key, how="left_anti").select(*source.columns)
    added = added.unionByName(source.where(F.col(key).isNull()))
    return kept.unionByName(widened(added))


def _compared(df: DataFrame, key: str) -> list[str]:
    return [c for c in df.columns if c != key]


def merge_counts(raw: DataFrame, modified: DataFrame, key: str = "log_id") -> DataFrame:
    """What merging two snapshots does, in one join and one aggregation."""
    joined, _, _ = _keyed_join(raw, modified, key, "full_outer")
    l_here = F.col("l.__l").isNotNull()
    r_here = F.col("r.__r").isNotNull()
    both = l_here & r_here
    changed = F.lit(False)
    for c in _compared(raw, key):
        changed = changed | null_safe_differs(F.col(f"l.{c}"), F.col(f"r.{c}"))
    return joined.agg(
        F.count_if(both).alias("matched"),
        F.count_if(both & changed).alias("matched_changed"),
        F.count_if(both & null_safe_differs(F.col("l.version"), F.col("r.version"))).alias("version_changed"),
        F.count_if(l_here & ~r_here & F.col(f"l.{key}").isNotNull()).alias("raw_only"),
        F.count_if(r_here & ~l_here & F.col(f"r.{key}").isNotNull()).alias("modified_only"),
        F.count_if(l_here & F.col(f"l.{key}").isNull()).alias("null_key_raw"),
        F.count_if(r_here & F.col(f"r.{key}").isNull()).alias("null_key_modified"),
    )


def snapshot_diff(raw: DataFrame, modified: DataFrame, key: str = "log_id") -> DataFrame:
    """Each non-NULL key: added, removed, changed or unchanged between snapshots."""
    l = raw.where(F.col(key).isNotNull()).withColumn("__l", F.lit(True)).alias("l")
    r = modified.where(F.col(key).isNotNull()).withColumn("__r", F.lit(True)).alias("r")
    joined = l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "full_outer")
    changed = F.lit(False)
    for c in _compared(raw, key):
        changed = changed | null_safe_differs(F.col(f"l.{c}"), F.col(f"r.{c}"))
    change = (
        F.when(F.col("l.__l").isNull(), F.lit("added"))
        .when(F.col("r.__r").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key), change.alias("change"))


def _as_text(c: Column, dtype) -> Column:
    if dtype.typeName() in ("timestamp", "timestamp_ntz"):
        return time_text(c)
    return c.cast("string")


def changed_columns(raw: DataFrame, modified: DataFrame, key: str = "log_id") -> DataFrame:
    """One row per (key, column) whose value differs, with old and new value as text."""
    l = raw.where(F.col(key).isNotNull()).alias("l")
    r = modified.where(F.col(key).isNotNull()).alias("r")
    joined = l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "inner")
    cells = F.array(
        *[
            F.when(
                null_safe_differs(F.col(f"l.{c}"), F.col(f"r.{c}")),
                F.struct(
                    F.lit(c).alias("column"),
                    _as_text(F.col(f"l.{c}"), raw.schema[c].dataType).alias("old_value"),
                    _as_text(F.col(f"r.{c}"), modified.schema[c].dataType).alias("new_value"),
                ),
            )
            for c in _compared(raw, key)
        ]
    )
    return joined.select(F.col(f"l.{key}").alias(key), F.explode(F.array_compact(cells)).alias("cell")).select(
        key, "cell.column", "cell.old_value", "cell.new_value"
    )


def version_transitions(raw: DataFrame, modified: DataFrame, key: str = "log_id") -> DataFrame:
    """Keys per (old_version, new_version) over keys present in both snapshots."""
    l = raw.where(F.col(key).isNotNull()).select(key, F.col("version").alias("old_version"))
    r = modified.where(F.col(key).isNotNull()).select(key, F.col("version").alias("new_version"))
    return (
        l.join(r, on=key, how="inner")
        .groupBy("old_version", "new_version")
        .agg(F.count(F.lit(1)).alias("keys"))
    )


#: What a renamed record keeps.
EVENT = ("timestamp", "user_id", "action", "ip_address")


def merge_renamed(old: DataFrame, new: DataFrame, key: str = "log_id", event: tuple[str, ...] = EVENT) -> DataFrame:
    """``new`` merged into ``old``; records whose key was renamed are recognised by their event.

    Rows that share a key are one record. Of the rows whose key only one side
    has, an old and a new one are the same record if they agree in the columns
    ``event`` and no third row does. A record keeps its newer row, and
    ``old_<key>`` holds the key it had before. Rows without a key match
    nothing and all stay. Keys must be unique within each side.
    """
    had, has = (df.where(F.col(key).isNotNull()).select(key) for df in (old, new))
    gone, came = old.join(has, on=key, how="left_anti"), new.join(had, on=key, how="left_anti")
    before = f"old_{key}"
    alone = gone.where(F.col(key).isNotNull()).select(*event, F.col(key).alias(before), F.lit(None).cast("string").alias(key))
    alone = alone.unionByName(came.where(F.col(key).isNotNull()).select(*event, F.lit(None).cast("string").alias(before), key))
    renamed = (
        alone.groupBy(*event)
        .agg(F.count(before).alias("olds"), F.count(key).alias("news"), F.max(before).alias(before), F.max(key).alias(key))
        .where((F.col("olds") == 1) & (F.col("news") == 1))
        .select(before, key)
    )
    keyless = old.where(F.col(key).isNull()).unionByName(new.where(F.col(key).isNull()))
    kept = gone.where(F.col(key).isNotNull()).join(renamed.select(F.col(before).alias(key)), on=key, how="left_anti")
    newer = new.where(F.col(key).isNotNull()).join(renamed, on=key, how="left").select(*old.columns, before)
    return newer.unionByName(kept.unionByName(keyless).withColumn(before, F.lit(None).cast("string")))
