"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.session import stored

#: Words are runs of anything but the six ASCII white-space characters.
BLANKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text, with NULL read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def spread_join(rows: DataFrame, groups: DataFrame, key: str, by: str, how: str = "left", ways: int = 16) -> DataFrame:
    """Join every row with the one line of its group, a large group in many tasks.

    ``groups`` has each ``key`` once. Its lines are repeated ``ways`` times
    and each row picks one repetition by a hash of ``by``, so the rows of one
    key are dealt to ``ways`` tasks.
    """
    part = "_part"
    left = rows.withColumn(part, F.pmod(F.xxhash64(by), F.lit(ways)).cast("int"))
    right = groups.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return left.join(right, on=[key, part], how=how).drop(part)
