"""Session helpers: UTC time handling and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make time expressions built from now on read and print instants in UTC.

    Event times are UTC text; dates and hours are UTC calendar values. Spark
    binds the session zone to an expression when its DataFrame is analysed,
    so call this before building a query.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, as the cluster names it.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or one set
    with ``setCheckpointDir``). Only when neither is set, as in a local test
    session, a fresh local folder is made and registered as checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application subfolder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="logsieve-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage: later steps reread the files, also after executors
    are lost, instead of computing the rows again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
