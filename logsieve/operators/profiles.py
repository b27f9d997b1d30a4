"""Profiles of users, and of messy log values to decide how to treat them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.columns import utc_date
from logsieve.operators.quality import VIOLATIONS, annotate

# Characters removed before comparing actions: Unicode format characters such
# as the zero-width space. Runs of ASCII whitespace become one space.
_FORMAT_CHARS = r"\p{Cf}"
_WHITESPACE = "[\t\n\u000b\f\r ]+"


def normalized_action(c: Column) -> Column:
    """Action with format characters removed, whitespace runs collapsed, trimmed, lower case."""
    cleaned = F.regexp_replace(F.regexp_replace(c, _FORMAT_CHARS, ""), _WHITESPACE, " ")
    return F.lower(F.trim(cleaned))


def action_variants(raw: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Raw action spellings that become one value under normalisation.

    One row per (normalized_action, action) for normalised values written in
    more than one way: rows = raw rows with that spelling, clean_rows = those
    failing no quality rule. Counts are grouped first, so the per-value
    window only sees one row per spelling.
    """
    tagged = annotate(raw, as_of).where(F.col("action").isNotNull())
    grouped = tagged.groupBy(normalized_action(F.col("action")).alias("normalized_action"), "action").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.size(VIOLATIONS) == 0).alias("clean_rows")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_action"))
    return grouped.withColumn("_spellings", spellings).where(F.col("_spellings") > 1).drop("_spellings")


def region_hopping_users(clean: DataFrame) -> DataFrame:
    """Users whose clean rows carry more than one (non-NULL) region on one UTC day."""
    return (
        clean.groupBy("user_id", utc_date(F.col("timestamp")).alias("date"))
        .agg(F.count_distinct("region").alias("regions"), F.count(F.lit(1)).alias("events"))
        .where(F.col("regions") > 1)
    )


def user_profiles(clean: DataFrame) -> DataFrame:
    """One row per user: first and last activity, counts, and the most usual action, region and latest version.

    Of equally frequent values, and of versions seen at the same instant, the
    smallest counts. Each row adds to the counts of its action, its region and
    its date, which are combined before the shuffle; what meets in a user's
    group are these counts, not the user's rows.
    """
    at = F.col("timestamp")
    kinds = {"action": F.col("action"), "region": F.col("region"), "date": utc_date(at).cast("string")}
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in kinds.items()])
    version = F.when(F.col("version").isNotNull(), F.struct((-F.unix_micros(at)).alias("age"), "version"))
    counts = (
        clean.select("user_id", at.alias("at"), "status", version.alias("latest"), F.explode(values).alias("x"))
        .groupBy("user_id", "x.kind", "x.value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.min("latest").alias("latest"),
        )
    )

    def most(kind: str) -> Column:
        counted = (F.col("kind") == kind) & F.col("value").isNotNull()
        return F.min(F.when(counted, F.struct((-F.col("n")).alias("rank"), "value")))["value"]

    # Every row has one action, so the counts per action add up to all rows.
    total = lambda column: F.sum(F.when(F.col("kind") == "action", F.col(column)))
    return counts.groupBy("user_id").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count_if(F.col("kind") == "date").alias("active_days"),
        total("n").alias("events"),
        total("failed").alias("failed"),
        most("action").alias("top_action"),
        most("region").alias("main_region"),
        F.min("latest")["version"].alias("last_version"),
    )
