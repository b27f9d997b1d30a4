"""Keep a log table up to date from the stream of landed files.

The table holds the newest version of each record, whatever order the files
arrive in: the later arrival wins, then the greater file name, line and place
in the line. Every micro-batch writes new copies of the buckets it changes to a
folder of its own, from the table as the batches before it left it. A batch
that is repeated after a stop finds the same table and lines and writes the same
rows again, so it changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators.quality import VIOLATIONS, annotate, parse_time_column
from logsieve.operators.rules import LOG_RULES
from logsieve.schema import CLEAN_SCHEMA, LOG_COLUMNS, LOG_SCHEMA
from logsieve.session import use_utc
from logsieve.sources.landed import unreadable_of, with_record_texts
from logsieve.sources.snapshots import SUCCESS, _fs, path_exists
from logsieve.streaming.clean_stream import LANDED_SCHEMA, unique_lines

#: What makes one version of a record newer than another, most important first.
ORDER = T.StructType([*LANDED_SCHEMA.fields[2:3], *LANDED_SCHEMA.fields[:2], T.StructField("place", T.IntegerType())])
ROWS = T.StructType([*CLEAN_SCHEMA.fields, *ORDER.fields])


class StreamedLogTable:
    """The table with its quarantine and rejected records, in one folder; one stream writes to it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16, as_of: datetime | str | None = None):
        use_utc(spark)
        self.spark, self.path, self.buckets, self.as_of = spark, path.rstrip("/"), buckets, as_of

    def _numbers(self, path: str, prefix: str) -> list[int]:
        fs, jpath = _fs(self.spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
        return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix))

    def batches(self) -> list[int]:
        """Numbers of the batches that are complete; the rows are written last."""
        return [n for n in self._numbers(self.path, "batch=") if path_exists(self.spark, f"{self.path}/batch={n}/rows/{SUCCESS}")]

    def _rows(self, batches: list[int], buckets: set[int] | None = None) -> DataFrame:
        newest = {b: n for n in batches for b in self._numbers(f"{self.path}/batch={n}/rows", "bucket=")}
        paths = [f"{self.path}/batch={n}/rows/bucket={b}" for b, n in newest.items() if buckets is None or b in buckets]
        return self.spark.read.schema(ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], ROWS)

    def _every(self, part: str, schema: T.StructType) -> DataFrame:
        paths = [f"{self.path}/batch={n}/{part}" for n in self.batches()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The newest version of each record, with the arrival time of its line."""
        return self._rows(self.batches()).select(*LOG_COLUMNS, "received_at")

    def quarantine(self) -> DataFrame:
        """Unreadable lines, each once."""
        return self._every("quarantine", LANDED_SCHEMA)

    def rejected(self) -> DataFrame:
        """Records that fail rules, each once, with the names of the rules."""
        return self._every("rejected", T.StructType([*ORDER.fields, *LOG_SCHEMA.fields, T.StructField(VIOLATIONS, T.ArrayType(T.StringType()))]))

    def merge(self, lines: DataFrame, batch: int) -> None:
        """Bring the table up to date with one batch of lines."""
        path = f"{self.path}/batch={batch}"

        def kept(df: DataFrame, part: str, *by: str) -> DataFrame:
            df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(f"{path}/{part}")
            return self.spark.read.schema(df.schema).parquet(f"{path}/{part}")

        texts = kept(with_record_texts(lines), "lines")
        kept(unreadable_of(texts), "quarantine")
        records = texts.where(F.col("__records").isNotNull()).select(*ORDER.fieldNames()[:3], F.posexplode("__records").alias("place", "text"))
        records = records.select(*ORDER.fieldNames(), F.from_json("text", LOG_SCHEMA).alias("r")).select(*ORDER.fieldNames(), "r.*")
        judged = annotate(records, self.as_of, rules=[r for r in LOG_RULES if not r.needs_key_counts])
        kept(judged.where(F.size(VIOLATIONS) > 0), "rejected")
        good = parse_time_column(judged.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)).select(*ROWS.fieldNames())
        # A record without a log_id is told from all others by where it was read.
        identity = F.coalesce("log_id", F.concat_ws("\n", "file_name", "line_no", "place"))
        keyed = lambda df: df.withColumns({"_keyless": F.col("log_id").isNull(), "_identity": identity})
        bucket = F.pmod(F.xxhash64("_identity"), F.lit(self.buckets)).cast("int")
        good = keyed(good)
        touched = {r[0] for r in good.select(bucket).distinct().collect()}
        old = keyed(self._rows([n for n in self.batches() if n < batch], touched))
        newest = (
            old.unionByName(good)
            .groupBy("_keyless", "_identity")
            .agg(F.max_by(F.struct(*ROWS.fieldNames()), F.struct(*ORDER.fieldNames())).alias("row"))
        )
        kept(newest.select("row.*", bucket.alias("bucket")), "rows", "bucket")


def start_merge_stream(lines: DataFrame, table: StreamedLogTable, available_now: bool = True):
    """Start merging landed lines into the table; a line delivered again is left out."""
    writer = unique_lines(lines).writeStream.foreachBatch(table.merge).option("checkpointLocation", f"{table.path}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
