"""Erase what was logged about users who deleted their account, in every published table."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve import schema
from logsieve.functions.columns import event_time
from logsieve.session import run_dir
from logsieve.sources.snapshots import _fs
from logsieve.sources.tables import TableStore

DELETED = "delete_account"


def erasure_limits(clean: DataFrame) -> DataFrame:
    """Users who deleted their account, with the last time they did."""
    asked = clean.where((F.col("action") == DELETED) & (F.col("status") == "success"))
    return asked.groupBy("user_id").agg(F.max("timestamp").alias("limit"))


def without_erased(rows: DataFrame, limits: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """``rows`` less those of users in ``limits``, except what returning users did after their limit.

    Rows whose time is missing, invalid or after ``as_of`` can't be told to be
    later, so they go too. Rows without a user stay.
    """
    at = event_time(F.col("timestamp"), rows.schema["timestamp"].dataType)
    later = F.coalesce((at > F.col("limit")) & (at <= F.lit(schema.as_of_instant(as_of))), F.lit(False))
    return rows.join(limits, on="user_id", how="left").where(F.col("limit").isNull() | later).select(*rows.columns)


def erase_users(store: TableStore, tables: list[str], limits: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Remove the users' rows from ``tables``; returns how many each lost, as also stored in ``erasures``.

    Each table is replaced in place, so that no earlier state keeps the rows.
    What stays is written aside first, since a table can't be read while it is
    replaced, and that copy is removed again at the end.
    """
    spark = limits.sparkSession
    aside = run_dir(spark, "erasure")
    limits.write.parquet(f"{aside}/limits")
    limits = spark.read.schema(limits.schema).parquet(f"{aside}/limits")
    erased = []
    for name in tables:
        rows = store.read(name)
        before = rows.count()
        without_erased(rows, limits, as_of).write.parquet(f"{aside}/{name}")
        kept = spark.read.schema(rows.schema).parquet(f"{aside}/{name}")
        erased.append((name, before - kept.count()))
        store.replace(name, kept)
    counts = spark.createDataFrame(erased, "table_name string, erased_rows long")
    counts = store.append_for_run("erasures", counts, uuid.uuid4().hex)
    fs, folder = _fs(spark, aside)
    fs.delete(folder, True)
    return counts
