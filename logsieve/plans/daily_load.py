"""Load landed JSON logs into a lasting table, one arrival day after the other.

A load takes the days that arrived since the last one: usually one, or a whole
backlog at once, with the same result as day by day. Unreadable lines go to a
quarantine table and records that fail rules to a table of their own. Clean
rows are merged into the log table on ``log_id``, and the summary table gets one
row for each day.

The log table is divided into buckets by a hash of ``log_id``. A load writes a
new copy of each bucket it changes and leaves the others alone; rows without a
``log_id`` never match and are only added. Nothing is ever changed in place:
each load has a folder of its own, and its summary, written last, makes it
valid. So a load that stops part way leaves the table as it was, and readers
always see whole loads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators.quality import VIOLATIONS, annotate_within, parse_time_column
from logsieve.schema import CLEAN_SCHEMA, LOG_COLUMNS
from logsieve.session import use_utc
from logsieve.sources.landed import first_delivery, records_of, unreadable_of, with_record_texts
from logsieve.sources.snapshots import SUCCESS, _fs, path_exists

LOAD_DATE = "load_date"
BUCKET = "bucket"

#: Bucket of the rows that have no log_id.
KEYLESS = -1

ROWS = T.StructType([*CLEAN_SCHEMA.fields, T.StructField(LOAD_DATE, T.DateType())])
SUMMARY = T.StructType(
    [T.StructField(LOAD_DATE, T.DateType()), T.StructField("total_logs", T.LongType()), T.StructField("failed_logs", T.LongType())]
)


@dataclass(frozen=True)
class Load:
    """One complete load: its folder and the arrival days it covers."""

    path: str
    number: int
    first: date
    last: date


class DailyLogTable:
    """The log table with its quarantine, rejected records and daily summary, in one folder.

    One writer at a time. ``buckets`` should make a bucket some hundred
    megabytes large; it must stay the same for the life of the table.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        use_utc(spark)
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    # -- what is there ------------------------------------------------------------
    def _folders(self, path: str) -> list[str]:
        fs, jpath = _fs(self.spark, path)
        return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()) if fs.exists(jpath) else []

    def loads(self) -> list[Load]:
        """The valid loads in order of their days; a repeated load replaces the earlier one."""
        valid: list[Load] = []
        for name in self._folders(self.path):
            number, first, last = name.split("_")
            load = Load(f"{self.path}/{name}", int(number), date.fromisoformat(first), date.fromisoformat(last))
            if path_exists(self.spark, f"{load.path}/summary/{SUCCESS}"):
                valid = [known for known in valid if known.first < load.first] + [load]
        return valid

    def _rows(self, loads: list[Load], buckets: set[int] | None = None) -> DataFrame:
        """Rows of the newest copy of each bucket, and of all those without a key."""
        newest: dict[int, str] = {}
        keyless = []
        for load in loads:
            for name in self._folders(f"{load.path}/rows"):
                bucket = int(name.removeprefix(f"{BUCKET}="))
                if bucket == KEYLESS:
                    keyless.append(f"{load.path}/rows/{name}")
                else:
                    newest[bucket] = f"{load.path}/rows/{name}"
        paths = [*newest.values(), *keyless] if buckets is None else [p for b, p in newest.items() if b in buckets]
        return self.spark.read.schema(ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], ROWS)

    def _every(self, part: str, schema: T.StructType | str) -> DataFrame:
        paths = [path for load in self.loads() if path_exists(self.spark, path := f"{load.path}/{part}")]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The log table: each log_id once, with the day of the load that last wrote it."""
        return self._rows(self.loads())

    def summary(self) -> DataFrame:
        """One row per day: how many rows the table had after it, and how many of them failed."""
        return self._every("summary", SUMMARY)

    def quarantine(self) -> DataFrame:
        return self._every("quarantine", "file_name string, line_no long, received_at timestamp, body string")

    def rejected(self) -> DataFrame:
        """Records that fail rules, with the names of the rules."""
        fields = ", ".join(f"{c} string" for c in LOG_COLUMNS)
        kept = f"file_name string, line_no long, received_at timestamp, {fields}, {LOAD_DATE} date, {VIOLATIONS} array<string>"
        return self._every("records/clean=false", kept)

    # -- loading ------------------------------------------------------------------
    def load(
        self,
        lines: DataFrame,
        as_of: datetime | str | None = None,
        repeat: bool = False,
        on_step: Callable[[str], None] | None = None,
    ) -> list[date]:
        """Load all complete days of ``lines`` that came after the last load; returns them.

        With ``repeat`` the days of the last load are loaded once more, from
        the table as it was before. ``on_step`` is told each output that is
        complete.
        """
        done = on_step or (lambda _step: None)
        before = self.loads()
        arrived = F.to_date(F.col("received_at").cast("timestamp"))
        if repeat and before:
            again = before.pop()
            lines = lines.where(arrived.between(F.lit(again.first), F.lit(again.last)))
        elif before:
            lines = lines.where(arrived > F.lit(before[-1].last))
        days = sorted(r[0] for r in lines.select(arrived).distinct().collect())
        if not days:
            return []
        number = max((int(name.split("_")[0]) for name in self._folders(self.path)), default=0) + 1
        path = f"{self.path}/{number:08d}_{days[0]}_{days[-1]}"

        def kept(df: DataFrame, part: str, *by: str) -> DataFrame:
            df.write.partitionBy(*by).parquet(f"{path}/{part}")
            done(part)
            return self.spark.read.schema(df.schema).parquet(f"{path}/{part}")

        texts = kept(with_record_texts(first_delivery(lines)), "lines")
        kept(unreadable_of(texts), "quarantine")
        records = records_of(texts).withColumn(LOAD_DATE, F.to_date("received_at"))
        judged = annotate_within(records, LOAD_DATE, as_of)
        judged = kept(judged.withColumn("clean", F.size(VIOLATIONS) == 0), "records", "clean")
        clean = parse_time_column(judged.where("clean").select(*LOG_COLUMNS, LOAD_DATE))

        keyed, keyless = clean.where("log_id IS NOT NULL"), clean.where("log_id IS NULL").distinct()
        newest = keyed
        if len(days) > 1:
            row = F.struct(*ROWS.fieldNames())
            newest = keyed.groupBy("log_id").agg(F.max_by(row, LOAD_DATE).alias("row")).select("row.*")
        newest = newest.withColumn(BUCKET, self._bucket())
        touched = {r[0] for r in newest.select(BUCKET).distinct().collect()}
        old = self._rows(before, touched)
        new = newest.unionByName(keyless.withColumn(BUCKET, F.lit(KEYLESS))).hint("rebalance", BUCKET)
        # Rows that stay lie in files of their bucket already, so only the new ones are shuffled.
        stay = old.join(newest.select("log_id"), on="log_id", how="left_anti").withColumn(BUCKET, self._bucket())
        kept(stay.select(*new.columns).unionByName(new), "rows", BUCKET)

        totals = self._totals(before, days, old, keyed, keyless)
        self.spark.createDataFrame(totals, SUMMARY).coalesce(1).write.parquet(f"{path}/summary")
        done("summary")
        return days

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("log_id"), F.lit(self.buckets)).cast("int")

    def _totals(self, before: list[Load], days: list[date], old: DataFrame, keyed: DataFrame, keyless: DataFrame) -> list[tuple]:
        """The running totals after each day: what each version of a row adds to the one before."""
        failed = (F.col("status") == "failed").cast("int").alias("failed")
        versions = keyed.select("log_id", LOAD_DATE, failed).unionByName(
            old.join(keyed.select("log_id"), on="log_id", how="left_semi").select("log_id", F.lit(None).cast("date").alias(LOAD_DATE), failed)
        )
        earlier = F.lag("failed").over(Window.partitionBy("log_id").orderBy(F.asc_nulls_first(LOAD_DATE)))
        steps = versions.select(
            LOAD_DATE, earlier.isNull().cast("int").alias("total"), (F.col("failed") - F.coalesce(earlier, F.lit(0))).alias("failed")
        ).where(F.col(LOAD_DATE).isNotNull())
        steps = steps.unionByName(keyless.select(LOAD_DATE, F.lit(1).alias("total"), failed))
        added = {r[0]: (r[1], r[2]) for r in steps.groupBy(LOAD_DATE).agg(F.sum("total"), F.sum("failed")).collect()}
        total = failures = 0
        if before:
            last = self.spark.read.schema(SUMMARY).parquet(f"{before[-1].path}/summary").orderBy(F.desc(LOAD_DATE)).first()
            total, failures = last["total_logs"], last["failed_logs"]
        rows = []
        for day in days:
            more, failed_more = added.get(day, (0, 0))
            total, failures = total + more, failures + failed_more
            rows.append((day, total, failures))
        return rows
