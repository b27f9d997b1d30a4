"""Lasting changes: divide a history of daily failures into periods of steady rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import utc_date


def split_periods(events: np.ndarray, failed: np.ndarray, limit: float) -> list[tuple[int, int]]:
    """First and last day of each period of steady failure rate.

    A period is split where the failures counted so far depart most from the
    period's mean rate, if they depart further than chance allows: ``limit``
    standard deviations of the cumulative sum (1.36 leaves one steady period
    in twenty split).
    """
    n, f = np.concatenate([[0], np.cumsum(events)]), np.concatenate([[0], np.cumsum(failed)])
    todo, done = [(0, len(events) - 1)], []
    while todo:
        first, last = todo.pop()
        total, failures = int(n[last + 1] - n[first]), int(f[last + 1] - f[first])
        if first < last:
            gaps = np.abs((f[first + 1 : last + 1] - f[first]) * total - (n[first + 1 : last + 1] - n[first]) * failures)
            at = int(gaps.argmax())
            if gaps[at] > limit * np.sqrt(float(total) * failures * (total - failures)):
                todo += [(first, first + at), (first + at + 1, last)]
                continue
        done.append((first, last))
    return sorted(done)


def failure_rate_periods(clean: DataFrame, limit: float = 1.36) -> DataFrame:
    """Periods of steady failure rate per region and action.

    Rows are counted per day first, so a group holds one row for each day
    however many events it has.
    """
    daily = clean.groupBy("region", "action", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "failed").alias("failed")
    )

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day", ignore_index=True)
        rows = []
        for first, last in split_periods(group["events"].to_numpy(), group["failed"].to_numpy(), limit):
            part = group.iloc[first : last + 1]
            events, failed = int(part["events"].sum()), int(part["failed"].sum())
            rows.append((group["region"][0], group["action"][0], group["day"][first], group["day"][last], events, failed, failed / events))
        return pd.DataFrame(rows, columns=["region", "action", "first_date", "last_date", "events", "failed", "failure_rate"])

    return daily.groupBy("region", "action").applyInPandas(
        divide, "region string, action string, first_date date, last_date date, events long, failed long, failure_rate double"
    )
