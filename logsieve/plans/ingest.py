"""Load landed JSON log files into a log table, each line exactly once.

A run takes the landed lines it is given, drops lines already loaded by an
earlier committed run (a redelivered file adds nothing), parses the rest and
writes three things under the table folder, each in its own run subfolder:

* ``records/run=<id>``     parsed records with their file, line and arrival
* ``quarantine/run=<id>``  non-empty lines that are not JSON log records
* ``loaded/run=<id>``      the (file_name, line_no) pairs the run consumed,
                           partitioned by arrival date

The ``loaded`` entry is written last; its ``_SUCCESS`` marker is the run's
commit. Readers only look at records and quarantine rows of committed runs,
so a run that stopped part way leaves nothing visible, and its rerun simply
loads the same lines under a new id. Lines are tracked individually, so the
result is the same however the input was cut into runs, even through the
middle of a file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.session import use_utc
from logsieve.sources.landed import RECORD_COLUMNS, first_delivery, parse_landed_lines, quarantine_lines
from logsieve.sources.snapshots import SUCCESS, _fs

LINE_KEY = ["file_name", "line_no"]
RUN = "run"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RECORD_COLUMNS[3:]]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
ARRIVAL_DATE = "arrival_date"
LOADED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField(ARRIVAL_DATE, T.DateType()),
    ]
)


class LandedLogTable:
    """The table folder of once-per-line loaded JSON log records."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed_runs(self) -> list[str]:
        fs, jpath = _fs(self.spark, f"{self.path}/loaded")
        if not fs.exists(jpath):
            return []
        jvm = self.spark.sparkContext._jvm
        runs = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith(f"{RUN}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)):
                runs.append(name[len(RUN) + 1 :])
        return sorted(runs)

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        runs = self.committed_runs()
        if not runs:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/{part}/{RUN}={r}" for r in runs]
        return self.spark.read.schema(schema).parquet(*paths)

    def records(self) -> DataFrame:
        return self._read("records", RECORD_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def loaded(self, arrival_dates: list | None = None) -> DataFrame:
        """(file_name, line_no, arrival_date) of committed lines, optionally of some arrival dates only.

        The ledger is partitioned by arrival date, so restricting the dates
        reads only those folders instead of the whole history.
        """
        runs = self.committed_runs()
        if not runs:
            return self.spark.createDataFrame([], LOADED_SCHEMA)
        # Both run and arrival date are folder levels; filtering on them prunes
        # folders, and runs that never committed are left out.
        schema = T.StructType(LOADED_SCHEMA.fields + [T.StructField(RUN, T.StringType())])
        ledger = self.spark.read.schema(schema).parquet(f"{self.path}/loaded").where(F.col(RUN).isin(runs))
        if arrival_dates is not None:
            ledger = ledger.where(F.col(ARRIVAL_DATE).isin(arrival_dates))
        return ledger.select(*LOADED_SCHEMA.fieldNames())

    def load(self, lines: DataFrame, on_step: Callable[[str], None] | None = None) -> str:
        """Load the not-yet-loaded lines of ``lines`` as one run; returns its id."""
        use_utc(self.spark)
        done = on_step or (lambda _step: None)
        run_id = uuid.uuid4().hex
        # Copies of a line are identical, arrival time included, so only the
        # ledger folders of the arrival dates in this input can hold them.
        unique = first_delivery(lines).withColumn(ARRIVAL_DATE, F.to_date(F.col("received_at").cast(T.TimestampType())))
        dates = [r[0] for r in unique.select(ARRIVAL_DATE).distinct().collect()]
        fresh = unique.join(self.loaded(dates), on=[*LINE_KEY, ARRIVAL_DATE], how="left_anti")
        fresh = fresh.select("file_name", "line_no", "received_at", "body", ARRIVAL_DATE).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            parse_landed_lines(fresh).write.mode("overwrite").parquet(f"{self.path}/records/{RUN}={run_id}")
            done("records")
            quarantine_lines(fresh).write.mode("overwrite").parquet(f"{self.path}/quarantine/{RUN}={run_id}")
            done("quarantine")
            # Few ledger files per arrival date and run; the lines of a busy date are dealt to several tasks.
            (
                fresh.select(*LINE_KEY, ARRIVAL_DATE)
                .hint("rebalance", F.col(ARRIVAL_DATE))
                .write.mode("overwrite")
                .partitionBy(ARRIVAL_DATE)
                .parquet(f"{self.path}/loaded/{RUN}={run_id}")
            )
            done("loaded")
        finally:
            fresh.unpersist()
        return run_id


def ingest_landed_lines(
    spark: SparkSession, lines: DataFrame, table_path: str, on_step: Callable[[str], None] | None = None
) -> DataFrame:
    """Load ``lines`` into the table at ``table_path``; returns all loaded records."""
    table = LandedLogTable(spark, table_path)
    table.load(lines, on_step)
    return table.records()


def received_between(lines: DataFrame, start, end) -> DataFrame:
    """Lines that arrived in [start, end); either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("received_at") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("received_at") < F.lit(end))
    return lines.where(cond)
