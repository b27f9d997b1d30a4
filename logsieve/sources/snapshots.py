"""A log table kept as successive complete snapshots in one folder.

Without a transactional table format, an overwrite cannot replace files in
place while readers (or the writer itself) may still read them. Each write
therefore goes to a new numbered subfolder, ``v=<n>``; Spark's committer
writes ``_SUCCESS`` there only after every task's output is committed. The
current table is the highest-numbered subfolder holding that marker, so a
reader sees either the whole old snapshot or the whole new one, and a write
that stopped part way is simply ignored. This assumes a single writer per
table. Folder listing goes through Hadoop's FileSystem API, so the same code
works on local disk, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


class SnapshotError(RuntimeError):
    pass


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


class SnapshotTable:
    """A table whose every overwrite is a new complete snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[tuple[int, bool]]:
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                try:
                    n = int(name[2:])
                except ValueError:
                    continue
                done = bool(fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)))
                found.append((n, done))
        return sorted(found)

    def versions(self) -> list[int]:
        """Numbers of the complete snapshots, oldest first."""
        return [n for n, done in self._versions() if done]

    def latest_path(self) -> str | None:
        complete = self.versions()
        return f"{self.path}/v={complete[-1]}" if complete else None

    def exists(self) -> bool:
        return self.latest_path() is not None

    def schema(self) -> T.StructType | None:
        latest = self.latest_path()
        return self.spark.read.parquet(latest).schema if latest else None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The latest complete snapshot (with ``schema`` if given)."""
        latest = self.latest_path()
        if latest is None:
            raise SnapshotError(f"no complete snapshot under {self.path}")
        reader = self.spark.read
        if schema is None:
            schema = self.schema()
        return reader.schema(schema).parquet(latest)

    def overwrite(self, df: DataFrame, evolve: bool = False) -> int:
        """Write ``df`` as the new current snapshot; returns its number.

        The table's columns must stay the same unless ``evolve`` is set, in
        which case columns new to the table are added after the existing ones
        (existing columns missing from ``df`` are kept, as NULL).
        """
        current = self.schema()
        if current is not None:
            added = [c for c in df.columns if c not in current.fieldNames()]
            if added and not evolve:
                raise SnapshotError(f"columns {added} are not in the table; pass evolve=True to add them")
            if evolve:
                empty = self.spark.createDataFrame([], current)
                df = empty.unionByName(df, allowMissingColumns=True)
            else:
                df = df.select(*current.fieldNames())
        versions = self._versions()
        nxt = (versions[-1][0] + 1) if versions else 0
        df.write.mode("errorifexists").parquet(f"{self.path}/v={nxt}")
        return nxt
