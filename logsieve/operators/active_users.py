"""Distinct users of any range of dates, from one small stored summary per date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.columns import utc_date
from logsieve.sources.snapshots import path_exists

#: Size of a summary as a power of two; 14 gives a standard error of 0.8 percent.
PRECISION = 14

SUMMARY = "users binary, date date"


class DailyUsers:
    """Mergeable summaries of the users of each date, kept as Parquet in one folder per date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SUMMARY)
        return self.spark.read.schema(SUMMARY).parquet(self.path)

    def add(self, clean: DataFrame) -> None:
        """Summarise the dates of ``clean``; summaries of other dates stay as they are.

        ``clean`` holds all rows of its dates. A date that is there already
        gets a new summary.
        """
        daily = clean.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))
        # A summary is a few kilobytes, so a year's worth fits into one file writer.
        daily.select("users", "date").coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "date"
        ).parquet(self.path)

    def between(self, first: date, last: date) -> int:
        """About how many users were active from ``first`` to ``last``, both included."""
        days = self.read().where(F.col("date").between(F.lit(first), F.lit(last)))
        return days.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0

    def rolling(self, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Per date with rows, the users of the last 1, 7 and 28 calendar dates."""
        stored = self.read()
        reach = stored.select("users", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago"), "date")
        reach = reach.select("users", "ago", F.date_add("date", F.col("ago")).alias("date"))
        union = lambda span: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < span, F.col("users"))))
        return reach.join(stored.select("date"), on="date", how="left_semi").groupBy("date").agg(*[union(s).alias(f"users_{s}d") for s in spans])
