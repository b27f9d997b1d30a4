"""Cleaning job for one log snapshot.

The input is tagged once with the rules it fails and stored in the shared
folder for the job's few actions; clean rows, run counts and the published copy
all come from that one tagged table, also after an executor is lost. The clean copy is written partitioned by region
and clustered by user, and later steps read that stored copy rather than
recomputing the rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logsieve.operators.layout import cluster_by_user
from logsieve.operators.quality import annotate, clean_from_annotated, repeated_keys, run_counts_from_annotated
from logsieve.session import stored, use_utc
from logsieve.sources.files import read_partitioned, write_partitioned


@dataclass
class CleanRun:
    clean: DataFrame
    counts: DataFrame
    clean_path: str
    counts_path: str
    annotated: DataFrame


def run_clean_job(
    spark: SparkSession,
    raw: DataFrame,
    output_path: str,
    as_of: datetime | str | None = None,
    counts_path: str | None = None,
    partitions: int | None = None,
) -> CleanRun:
    """Clean ``raw`` and publish it; returns the stored clean rows and run counts.

    ``output_path`` is replaced by the clean rows as Parquet, one folder per
    region (NULL included), each file sorted by user_id. The five run totals
    are written to ``counts_path`` (default: ``output_path`` + ``_counts``).
    The returned clean rows are read back from the written copy, in the
    input's column order. The result also holds the rows tagged with their
    failed rules, so later steps can use the rejected rows without evaluating
    the rules again.
    """
    use_utc(spark)
    counts_path = counts_path or f"{output_path.rstrip('/')}_counts"
    repeated = stored(repeated_keys(raw, "log_id"), "repeated_keys")
    annotated = stored(annotate(raw, as_of, repeated=repeated), "tagged")
    clean = clean_from_annotated(annotated)
    write_partitioned(cluster_by_user(clean, partitions), output_path)
    run_counts_from_annotated(annotated).write.mode("overwrite").parquet(counts_path)
    published = read_partitioned(spark, output_path, clean.schema).select(*clean.columns)
    counts = spark.read.parquet(counts_path)
    return CleanRun(published, counts, output_path, counts_path, annotated)
