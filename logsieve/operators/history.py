"""Versions of log records across two snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_history(old: DataFrame, new: DataFrame, first_time: datetime, next_time: datetime, key: str = "log_id") -> DataFrame:
    """Every version of each record with the time range in which it held.

    Both snapshots hold each non-NULL key once. A record missing from the new
    snapshot stays current. Rows without a key never match and all stay.
    ``valid_to`` is NULL while a version is current.
    """
    columns = old.columns
    first, later = F.lit(first_time).cast("timestamp"), F.lit(next_time).cast("timestamp")
    current = F.lit(None).cast("timestamp")
    keyed = lambda df, name: df.where(F.col(key).isNotNull()).select(key, F.struct(*columns).alias(name))
    changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    version = lambda side, start, end: F.struct(
        *[F.col(f"{side}.{c}").alias(c) for c in columns], start.alias("valid_from"), end.alias("valid_to")
    )
    versions = F.array_compact(
        F.array(
            F.when(F.col("old").isNotNull(), version("old", first, F.when(changed, later))),
            F.when(changed, version("new", later, current)),
        )
    )
    matched = keyed(old, "old").join(keyed(new, "new"), on=key, how="full").select(F.inline(versions))
    for snapshot, start in ((old, first), (new, later)):
        keyless = snapshot.where(F.col(key).isNull()).select(*columns, start.alias("valid_from"), current.alias("valid_to"))
        matched = matched.unionByName(keyless)
    return matched
