"""Published tables: clean_logs, dirty_logs, log_summary_table and views on them.

Two back ends share one interface. With a JDBC URL the tables live in an
external database and Spark's JDBC writer loads them in parallel, one
connection per task; ``truncate`` empties a table without dropping it, so
views defined in the database survive a reload, and a missing table is
created from the DataFrame's schema. Without one, they are external Parquet
tables of Spark's catalog under a shared folder, queried by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.sources.snapshots import path_exists

RUN_ID = "run_id"

# Named views over clean_logs: name -> condition, as SQL.
CLEAN_LOG_VIEWS = {
    "login_view": "action = 'login'",
    "region_in_view": "region = 'IN'",
    "failed_status_view": "status = 'failed'",
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class TableStore:
    """Where the job publishes its tables.

    ``database`` and ``location`` place catalog tables (Parquet files under
    ``location``). ``jdbc_url`` with ``jdbc_properties`` (user, password,
    driver, ...) sends them to a database instead; connection settings
    always come from the caller.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str | None = None,
        location: str | None = None,
        jdbc_url: str | None = None,
        jdbc_properties: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/") if location else None
        self.jdbc_url = jdbc_url
        self.jdbc_properties = dict(jdbc_properties or {})
        if self.jdbc_url is None and self.database:
            loc = f" LOCATION '{self.location}'" if self.location else ""
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}{loc}")

    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}" if self.database else _quote(name)

    # -- catalog back end -------------------------------------------------
    def _ensure_table(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        if self.spark.catalog.tableExists(self.qualified(name).replace("`", "")):
            return
        path = f"{self.location}/{name}" if self.location else None
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
        loc = f" LOCATION '{path}'" if path else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) USING parquet{parts}{loc}")
        if partition_by and path and path_exists(self.spark, path):
            # A new catalog may meet a folder that earlier runs have filled.
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create ``name`` if missing, empty it, load ``df``; return it read back."""
        if self.jdbc_url:
            (
                df.write.mode("overwrite")
                .option("truncate", "true")
                .jdbc(self.jdbc_url, name, properties=self.jdbc_properties)
            )
            return self.read(name)
        self._ensure_table(name, df)
        table = self.qualified(name)
        cols = self.spark.table(table).columns
        df.select(*cols).write.insertInto(table, overwrite=True)
        return self.read(name)

    def append_for_run(self, name: str, df: DataFrame, run_id: str) -> DataFrame:
        """Append ``df`` as the rows of one run; a rerun of that run replaces them.

        Catalog tables keep each run in its own partition, and the partition
        is overwritten as a whole, so rows of a stopped attempt never add up.
        The JDBC back end appends, tagging rows with the run id.
        """
        tagged = df.withColumn(RUN_ID, F.lit(run_id))
        if self.jdbc_url:
            tagged.write.mode("append").jdbc(self.jdbc_url, name, properties=self.jdbc_properties)
            return self.read(name).where(F.col(RUN_ID) == run_id).drop(RUN_ID)
        self._ensure_table(name, tagged, partition_by=[RUN_ID])
        table = self.qualified(name)
        cols = [c for c in self.spark.table(table).columns if c != RUN_ID]
        view = f"__rows_{uuid.uuid4().hex}"
        df.select(*cols).createOrReplaceTempView(view)
        try:
            run = run_id.replace("'", "''")
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION ({RUN_ID} = '{run}') "
                f"SELECT {', '.join(_quote(c) for c in cols)} FROM {_quote(view)}"
            )
        finally:
            self.spark.catalog.dropTempView(view)
        return self.read(name).where(F.col(RUN_ID) == run_id).drop(RUN_ID)

    def read(self, name: str) -> DataFrame:
        if self.jdbc_url:
            return (
                self.spark.read.option("pushDownPredicate", "false")
                .jdbc(self.jdbc_url, name, properties=self.jdbc_properties)
            )
        return self.spark.table(self.qualified(name))

    def create_views(self, table: str = "clean_logs", views: dict[str, str] | None = None) -> dict[str, DataFrame]:
        """Register named views over ``table`` in the Spark session.

        The views keep their SQL text and are resolved on every read, so
        they always show the table's current content.
        """
        views = CLEAN_LOG_VIEWS if views is None else views
        if self.jdbc_url:
            source = f"{table}__source"
            self.read(table).createOrReplaceTempView(source)
            from_clause = _quote(source)
        else:
            from_clause = self.qualified(table)
        out = {}
        for view, cond in views.items():
            self.spark.sql(f"CREATE OR REPLACE TEMP VIEW {_quote(view)} AS SELECT * FROM {from_clause} WHERE {cond}")
            out[view] = self.spark.table(view)
        return out
