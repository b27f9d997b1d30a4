"""Archive clean logs so that one user's rows and one hour's rows both lie in few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_archive(spark: SparkSession, clean: DataFrame, path: str, files: int = 16) -> DataFrame:
    """Replace the archive at ``path`` by ``clean`` in about ``files`` files; returns it read back.

    The time span is divided into about as many slots as there are ranges of
    users within a slot, all of similar size. Each file holds one range of
    users in one slot, sorted by user, and its statistics tell a reader whether
    to open it: a user lies in one or two files of each slot, an hour in the
    files of one slot. Rows of a very active user are divided further by time,
    so that no file grows because of them.
    """
    slots = max(1, round(math.sqrt(files)))
    hour = F.unix_seconds(F.date_trunc("hour", "timestamp"))
    cuts = clean.agg(F.percentile_approx(hour, [i / slots for i in range(1, slots)] or [0.5], 10_000)).first()[0] or []
    # An hour belongs to one slot as a whole.
    slot = sum((F.when(hour > cut, 1).otherwise(0) for cut in cuts[: slots - 1]), F.lit(0))
    laid_out = clean.withColumn("_slot", slot).repartitionByRange(files, "_slot", "user_id", "timestamp")
    laid_out = laid_out.sortWithinPartitions("_slot", "user_id", "timestamp").drop("_slot")
    laid_out.write.mode("overwrite").parquet(path)
    return spark.read.schema(clean.schema).parquet(path)
