"""Change-data step: stamp two clean snapshots and merge one into the other."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logsieve import schema
from logsieve.operators.merge import cdc_stamp, check_unique_matches, merge_upsert
from logsieve.sources.snapshots import SnapshotTable


def apply_cdc(
    spark: SparkSession,
    source: DataFrame,
    target: DataFrame,
    table_path: str,
    as_of: datetime | str | None = None,
    key: str = "log_id",
) -> DataFrame:
    """Write ``target`` as the table, then merge ``source`` into it on ``key``.

    Both inputs get event_time = as_of; target rows are flagged 'inserted',
    source rows 'updated'. The first write widens the table's schema by the
    two new columns. If several source rows match one target row the call
    fails before writing anything, leaving the table as it was.
    Each call starts from the target alone; returns the table read back.
    """
    table = SnapshotTable(spark, table_path)
    stamped_target = cdc_stamp(target, schema.FLAG_TARGET, as_of)
    stamped_source = cdc_stamp(source, schema.FLAG_SOURCE, as_of)
    # Refuse conflicting input before anything is written.
    check_unique_matches(stamped_target, stamped_source, key)
    table.overwrite(stamped_target, evolve=True)
    current = table.read()
    table.overwrite(merge_upsert(current, stamped_source, key, check=False))
    return table.read()
