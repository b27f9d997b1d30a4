"""Rebuild a range of days of the published logs and of their daily report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.columns import utc_date
from logsieve.operators.reports import daily_action_summary
from logsieve.schema import CLEAN_SCHEMA
from logsieve.sources.days import DayTable


class PublishedLogs:
    """Clean logs by day and the number of their rows per day and action, in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.logs = DayTable(spark, f"{path}/logs", CLEAN_SCHEMA)
        counts = daily_action_summary(spark.createDataFrame([], CLEAN_SCHEMA))
        self.report = DayTable(spark, f"{path}/report", counts.schema)

    def publish(self, clean: DataFrame, first: date = date.min, last: date = date.max) -> None:
        """Put ``clean`` in place of the days from ``first`` to ``last``, and renew their report.

        The report is made from the stored rows. A call that stopped part way
        can simply be repeated.
        """
        self.logs.replace(clean, utc_date(F.col("timestamp")), first, last)
        self.report.replace(daily_action_summary(self.logs.read(first, last)), F.col("date"), first, last)
