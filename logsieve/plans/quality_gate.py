"""Publish a new log snapshot only if its data quality has not dropped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve import schema
from logsieve.operators.quality import RULE, VIOLATIONS, annotate, clean_records
from logsieve.sources.snapshots import SnapshotTable


def rule_shares(df: DataFrame, name: str, as_of: datetime | str | None = None) -> DataFrame:
    """(rule, share of the rows that fail it), one row per rule; 0 for an empty table."""
    fails = lambda rule: F.avg(F.array_contains(VIOLATIONS, rule).cast("int"))
    shares = annotate(df, as_of).agg(*[F.coalesce(fails(r), F.lit(0.0)).alias(r) for r in schema.RULE_NAMES])
    return shares.unpivot([], list(schema.RULE_NAMES), RULE, name)


def publish_if_good(
    table: SnapshotTable,
    published: DataFrame,
    candidate: DataFrame,
    as_of: datetime | str | None = None,
    max_rise: float = 0.002,
) -> DataFrame:
    """Replace the table by the candidate's clean rows if no rule fails clearly more often.

    ``published`` holds the raw rows behind the table's present content. The
    table is replaced as a whole or left as it is. Returns the ten verdicts
    (rule, old_share, new_share, passed).
    """
    rise = F.col("new_share") - F.col("old_share")
    verdicts = (
        rule_shares(published, "old_share", as_of)
        .join(rule_shares(candidate, "new_share", as_of), on=RULE)
        .withColumn("passed", rise <= max_rise)
    )
    rows = verdicts.collect()
    if all(r["passed"] for r in rows):
        table.overwrite(clean_records(candidate, as_of))
    return candidate.sparkSession.createDataFrame(rows, verdicts.schema)
