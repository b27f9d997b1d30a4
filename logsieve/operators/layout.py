"""Physical layout of clean rows: salting hot users and clustering files by user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "salt"


def add_salt(df: DataFrame, buckets: int = 10) -> DataFrame:
    """Add ``salt`` in [0, buckets): a hash of the whole row.

    Unlike a random number it is the same on every rerun and task retry, so a
    lost executor recomputes exactly the same rows into the same partitions.
    """
    if buckets < 1:
        raise ValueError("buckets must be positive")
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.withColumn(SALT, F.pmod(row_hash, F.lit(buckets)).cast("int"))


def salted_repartition(df: DataFrame, buckets: int = 10, partitions: int | None = None) -> DataFrame:
    """Salt rows and hash-partition on (user_id, salt).

    A user holding a large share of the rows is spread over up to ``buckets``
    partitions instead of landing in one task.
    """
    salted = add_salt(df, buckets)
    if partitions is None:
        return salted.repartition("user_id", SALT)
    return salted.repartition(partitions, "user_id", SALT)


def cluster_by_user(df: DataFrame, partitions: int | None = None, partition_column: str = "region") -> DataFrame:
    """Range-partition on (region, user_id, log_id) and sort each task's rows.

    Range boundaries come from a sample, so every task gets a similar number
    of rows even when one user holds a third of them: that user's rows fill
    several consecutive ranges. Each task then writes, per region, one file
    sorted by user_id, and a user's rows lie in as few files as balanced
    tasks allow. Leading with the partition column keeps the sort valid
    within each region folder of a partitioned write.
    """
    keys = [partition_column, "user_id", "log_id"]
    if partitions is None:
        ranged = df.repartitionByRange(*keys)
    else:
        ranged = df.repartitionByRange(partitions, *keys)
    return ranged.sortWithinPartitions(*keys)
