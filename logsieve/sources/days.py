"""A table kept by day, of which a range of days can be replaced as a whole.

Each replacement writes a folder of its own, named after its number and its
days, with one subfolder per day. Spark's commit marker makes it valid. A day is
read from the newest valid folder whose range covers it, so files of other days
are never touched, a day can become empty, and a replacement that stopped part
way changes nothing. One writer at a time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from logsieve.sources.snapshots import SUCCESS, _fs, path_exists

_DAY = "stored_day"


class DayTable:
    """Rows of one schema, stored by the day that ``replace`` is told for each."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _folders(self, path: str) -> list[str]:
        fs, jpath = _fs(self.spark, path)
        return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()) if fs.exists(jpath) else []

    def exists(self) -> bool:
        return any(path_exists(self.spark, f"{self.path}/{name}/{SUCCESS}") for name in self._folders(self.path))

    def day_folders(self) -> dict[date, str]:
        """The folder that holds each day's rows; days without rows have none."""
        current: dict[date, str] = {}
        for name in self._folders(self.path):
            folder = f"{self.path}/{name}"
            if not path_exists(self.spark, f"{folder}/{SUCCESS}"):
                continue
            first, last = map(date.fromisoformat, name.split("_")[1:])
            current = {day: path for day, path in current.items() if not first <= day <= last}
            current |= {date.fromisoformat(day.removeprefix(f"{_DAY}=")): f"{folder}/{day}" for day in self._folders(folder)}
        return current

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """The rows of the days from ``first`` to ``last``."""
        paths = [path for day, path in sorted(self.day_folders().items()) if first <= day <= last]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, day: Column, first: date = date.min, last: date = date.max) -> None:
        """Put ``rows`` in place of all rows of the days from ``first`` to ``last``.

        ``day`` gives each row's day; rows of other days are left out.
        """
        number = max((int(name.split("_")[0]) for name in self._folders(self.path)), default=0) + 1
        dated = rows.select(*self.schema.fieldNames(), day.alias(_DAY)).where(f"{_DAY} BETWEEN DATE'{first}' AND DATE'{last}'")
        dated.hint("rebalance", _DAY).write.partitionBy(_DAY).parquet(f"{self.path}/{number:08d}_{first}_{last}")
