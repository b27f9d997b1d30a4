"""Structured Streaming jobs over landed JSON log lines.

Landed lines (file_name, line_no, received_at, body) arrive as Parquet files
in a landing folder. Every job below reads them with the same front end:

* a line delivered twice (same file and line) is kept once, however late it
  or its copy arrives, so there is no watermark and no line is lost;
* bodies are parsed into records with Spark's JSON functions.

Clean records need one piece of unbounded state: whether a log_id has been
seen more than once in the whole stream. A record judged clean when it
arrives becomes bad once its log_id arrives again, so the clean output is a
*signed changelog*: ``sign = +1`` adds a clean record, ``sign = -1`` retracts
one. Summing signs per record gives the current clean set, and running counts
(per day and action, or totals) are sums of signs, so they are exact at any
point without rewriting earlier output. The state is a streaming aggregation of
four values and the first record per key; rows of one key are only counted,
never collected, so a hot key costs one line of state.

All sinks are Spark's file sink or idempotent per-batch writes, and every
query keeps its progress in a checkpoint folder: a stopped query restarts
after its last committed batch, with each line in the sink exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve import schema
from logsieve.functions.columns import event_time, utc_date
from logsieve.operators.quality import VIOLATIONS, annotate
from logsieve.operators.rules import LOG_RULES
from logsieve.sources.landed import parse_landed_lines, quarantine_lines
from logsieve.sources.snapshots import SnapshotTable, _fs, path_exists

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SIGN = "sign"
GROUP_KEY = "record_key"
CHANGELOG_SCHEMA = T.StructType(
    [T.StructField(SIGN, T.IntegerType())] + [T.StructField(c, T.StringType()) for c in schema.LOG_COLUMNS]
)


def read_landing(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed lines from Parquet files appearing in ``landing_dir``."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once, however late a line or its copy arrives.

    The state keeps every line's name, as that of the records keeps every
    log_id; use the RocksDB state store for long streams.
    """
    return lines.withColumn("received_at", F.col("received_at").cast(T.TimestampType())).dropDuplicates(
        ["file_name", "line_no"]
    )


def _record_key() -> F.Column:
    """One state key per non-NULL log_id; a NULL-key record is keyed by its whole content, time parsed."""
    row = F.to_json(
        F.struct(*[event_time(F.col(c)).alias(c) if c == "timestamp" else F.col(c) for c in schema.LOG_COLUMNS])
    )
    return F.when(F.col("log_id").isNotNull(), F.concat(F.lit("k:"), F.col("log_id"))).otherwise(
        F.concat(F.lit("r:"), row)
    )


def clean_changelog(records: DataFrame, as_of=None) -> DataFrame:
    """Signed changelog of clean records from a stream of parsed records, for output mode ``update``.

    A record with a log_id is added when it comes alone and taken back in the
    batch that brings the second one. That this is the second, and not a later
    one, shows in the sum of arrival times: with one earlier row at ``first``
    and all others at ``now`` it is ``first + (rows - 1) * now``, and less in
    every other case. Arrival is the time of the micro-batch, which Spark keeps
    with the batch, so a repeated batch gives the same changes. The clock must
    not run backwards between batches.
    """
    row_rules = [r for r in LOG_RULES if not r.needs_key_counts]
    judged = annotate(records.select(*schema.LOG_COLUMNS), as_of, rules=row_rules)
    arrival = F.unix_millis(F.current_timestamp())
    keyed = judged.select(
        _record_key().alias(GROUP_KEY),
        F.struct(*schema.LOG_COLUMNS, (F.size(VIOLATIONS) == 0).alias("passes")).alias("record"),
        arrival.alias("arrival"),
    )
    state = keyed.groupBy(GROUP_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("arrival").alias("first"),
        F.max("arrival").alias("now"),
        F.sum(F.col("arrival").cast("decimal(38,0)")).alias("sum"),
        F.min_by("record", "arrival").alias("record"),
    )
    new = F.col("first") == F.col("now")
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    second = ~new & (F.col("sum") == whole("first") + (whole("rows") - 1) * whole("now"))
    by_content = F.col("record.log_id").isNull()
    sign = F.when(new & (by_content | (F.col("rows") == 1)), 1).when(second & ~by_content, -1)
    changes = state.where(F.col("record.passes") & sign.isNotNull())
    return changes.select(sign.cast("int").alias(SIGN), *[F.col(f"record.{c}").alias(c) for c in schema.LOG_COLUMNS])


def _batch_folders(path: str) -> Callable[[DataFrame, int], None]:
    """Writes each batch to a folder of its own, which appears when it is complete."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{path}/batch={batch_id}"
        if path_exists(spark, target):
            return
        aside = f"{path}_unfinished/{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(aside)
        fs, folder = _fs(spark, aside)
        fs.mkdirs(_fs(spark, path)[1])
        if not fs.rename(folder, _fs(spark, target)[1]):
            raise OSError(f"can't move {aside} to {target}")

    return write


def read_changelog(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All changes so far; none before the first batch."""
    if not path_exists(spark, paths.changelog):
        return spark.createDataFrame([], CHANGELOG_SCHEMA)
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{paths.changelog}/*")


@dataclass
class StreamPaths:
    """Folders of the streaming clean-log job, all below one base folder."""

    base: str

    def __post_init__(self):
        self.base = self.base.rstrip("/")

    @property
    def changelog(self) -> str:
        return f"{self.base}/clean_changelog"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def late_rows(self) -> str:
        return f"{self.base}/late_rows"

    @property
    def action_counts(self) -> str:
        return f"{self.base}/action_counts"

    @property
    def summary(self) -> str:
        return f"{self.base}/summary"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, fmt: str = "parquet"):
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_clean_stream(
    lines: DataFrame, paths: StreamPaths, as_of=None, available_now: bool = True
):
    """Start the clean-record changelog query; returns the StreamingQuery."""
    records = parse_landed_lines(unique_lines(lines))
    writer = (
        clean_changelog(records, as_of)
        .writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint("clean"))
        .foreachBatch(_batch_folders(paths.changelog))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_quarantine_stream(lines: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Start the query setting aside malformed lines, each (file, line) once."""
    bad = quarantine_lines(unique_lines(lines))
    return _start(bad, paths.quarantine, paths.checkpoint("quarantine"), available_now)


def late_records(records: DataFrame, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Records whose valid event time lies more than ``lateness_seconds`` before arrival.

    lateness_seconds in the output is the whole number of seconds from event
    time to arrival, rounded down.
    """
    ts = event_time(F.col("timestamp"))
    lag_us = F.unix_micros(F.col("received_at")) - F.unix_micros(ts)
    return records.where(ts.isNotNull() & (lag_us > F.lit(lateness_seconds * 1_000_000))).select(
        "file_name",
        "line_no",
        "received_at",
        "log_id",
        "timestamp",
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
    )


def start_late_rows_stream(
    lines: DataFrame, paths: StreamPaths, lateness_seconds: int = 24 * 3600, available_now: bool = True
):
    late = late_records(parse_landed_lines(unique_lines(lines)), lateness_seconds)
    return _start(late, paths.late_rows, paths.checkpoint("late_rows"), available_now)


def _running_snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        SnapshotTable(batch.sparkSession, path).overwrite(batch)

    return write


def start_running_counts(
    spark: SparkSession, paths: StreamPaths, available_now: bool = True
) -> list:
    """Start queries keeping running counts over the clean changelog.

    Counts per (event day, action) and the (total, failed) totals are sums of
    signs, maintained by streaming aggregations; after each batch the full
    current result is written as a new snapshot of a small table.
    """
    changes = spark.readStream.schema(CHANGELOG_SCHEMA).parquet(f"{paths.changelog}/*")
    daily = changes.groupBy(utc_date(event_time(F.col("timestamp"))).alias("date"), "action").agg(
        F.sum(SIGN).cast("long").alias("action_count")
    )
    totals = changes.agg(
        F.coalesce(F.sum(SIGN), F.lit(0)).cast("long").alias("total_logs"),
        F.coalesce(F.sum(F.when(F.col("status") == "failed", F.col(SIGN)).otherwise(0)), F.lit(0))
        .cast("long")
        .alias("failed_logs"),
    )
    queries = []
    for df, path, name in ((daily, paths.action_counts, "action_counts"), (totals, paths.summary, "summary")):
        writer = (
            df.writeStream.outputMode("complete")
            .option("checkpointLocation", paths.checkpoint(name))
            .foreachBatch(_running_snapshot(path))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries


def current_clean(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The clean records now: changelog signs summed per record, time parsed."""
    live = read_changelog(spark, paths).groupBy(*schema.LOG_COLUMNS).agg(F.sum(SIGN).alias("_n")).where(F.col("_n") > 0)
    return live.select(
        *[event_time(F.col(c)).alias(c) if c == "timestamp" else F.col(c) for c in schema.LOG_COLUMNS]
    ).distinct()


def current_action_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Latest running counts per (day, action); from the changelog if none were kept yet."""
    table = SnapshotTable(spark, paths.action_counts)
    if table.exists():
        return table.read().where(F.col("action_count") > 0)
    clean = current_clean(spark, paths)
    return clean.groupBy(utc_date(F.col("timestamp")).alias("date"), "action").agg(
        F.count(F.lit(1)).alias("action_count")
    )


def current_summary(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Latest running (total, failed) row; from the changelog if none was kept yet."""
    table = SnapshotTable(spark, paths.summary)
    if table.exists():
        return table.read()
    clean = current_clean(spark, paths)
    return clean.agg(
        F.count(F.lit(1)).alias("total_logs"), F.count_if(F.col("status") == "failed").alias("failed_logs")
    )
