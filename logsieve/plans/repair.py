"""Rescue raw log rows that fail the rules only through spelling, time format or repetition."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.columns import event_time, time_text
from logsieve.operators.quality import VIOLATIONS, annotate, parse_time_column
from logsieve.session import stored, use_utc

_DATE, _CLOCK = r"([0-9]{4}-[0-9]{2}-[0-9]{2})", r"([0-9]{2}:[0-9]{2}:[0-9]{2})"
_OFFSET = r"(?:([+-])(0[0-9]|1[0-8]):([0-5][0-9]))"

#: Date, then T or one space, clock, optional fraction, then Z, an offset or nothing.
TIME_SHAPE = rf"\A{_DATE}[Tt ]{_CLOCK}(?:\.[0-9]+)?(?:[Zz]|{_OFFSET})?\z"

#: Times of this shape are in the standard format already.
STANDARD_TIME = rf"\A{_DATE}T{_CLOCK}Z\z"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _stripped(c: Column) -> Column:
    return F.trim(c, F.lit(" \t\r\n"))


def repaired_time(c: Column) -> Column:
    """A time in any of the accepted shapes as UTC text in the standard one; other text stays."""
    c = _stripped(c)
    part = lambda i: F.regexp_extract(c, TIME_SHAPE, i)
    local = event_time(F.concat(part(1), F.lit("T"), part(2), F.lit("Z")))
    seconds = F.coalesce(part(4).try_cast("int"), F.lit(0)) * 3600 + F.coalesce(part(5).try_cast("int"), F.lit(0)) * 60
    within = seconds <= 18 * 3600
    ahead = F.when(part(3) == "-", -seconds).otherwise(seconds)
    instant = F.when(c.rlike(TIME_SHAPE) & within, F.timestamp_seconds(F.unix_seconds(local) - ahead))
    return F.when(c.rlike(STANDARD_TIME), c).otherwise(F.coalesce(time_text(instant), c))


def repair(df: DataFrame) -> DataFrame:
    """The rows with blanks around time, status and region removed, their letters' case and the time format fixed."""
    return df.withColumns(
        {
            "timestamp": repaired_time(F.col("timestamp")),
            "status": F.translate(_stripped(F.col("status")), _UPPER, _LOWER),
            "region": F.translate(_stripped(F.col("region")), _LOWER, _UPPER),
        }
    )


def run_repair(spark: SparkSession, raw: DataFrame, output_path: str, as_of: datetime | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Repair ``raw`` and judge it again; returns the rescued rows and those still bad.

    Repaired rows that are equal count as one, so a record that was only
    delivered twice is rescued, while a log_id with different contents stays
    bad. Rows that were clean from the start are in neither result. Both are
    read back from ``output_path``, the bad ones with the rules they fail.
    """
    use_utc(spark)
    columns = raw.columns
    judged = annotate(raw, as_of).withColumn("_clean", F.size(VIOLATIONS) == 0).drop(VIOLATIONS)
    # Judging reads the rows twice, for the rules and for repeated keys, so they are repaired and stored first.
    once = stored(repair(judged).groupBy(*columns).agg(F.max("_clean").alias("_clean")), "repaired")
    again = annotate(once, as_of).where(~F.col("_clean")).drop("_clean")
    again = again.withColumn("still_bad", F.size(VIOLATIONS) > 0)
    again.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("still_bad").parquet(output_path)
    rows = spark.read.schema(again.schema).parquet(output_path)
    rescued = parse_time_column(rows.where(~F.col("still_bad")).select(*columns))
    return rescued, rows.where("still_bad").select(*columns, VIOLATIONS)
