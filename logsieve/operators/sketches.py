"""Approximate activity statistics with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import utc_date


def approx_distinct_users_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact row count and a HyperLogLog++ estimate of distinct users.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    estimates well inside 5 percent while each day's sketch stays a few KB.
    """
    return clean.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("distinct_users"),
    )


def heavy_users(clean: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Users holding at least ``share`` of all rows, with their row counts.

    Counts come from one grouped count that combines map-side, so no task
    holds more than one counter per user it sees, and the threshold is a
    scalar subquery over the total. The counts are exact, which meets any
    allowed ``error`` (the slack below ``share`` a user may be reported at).
    """
    if not 0 <= error <= share:
        raise ValueError("error must lie between 0 and share")
    per_user = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = clean.agg(F.count(F.lit(1))).scalar()
    # The product can round up past a user's exact share.
    return per_user.where(F.col("est_count") >= total * F.lit(share) * (1 - 1e-12))


def user_activity_quantiles(
    clean: DataFrame,
    percentiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Per region: number of users and approximate percentiles of rows per user.

    Per-(region, user) counts are grouped first; the percentiles then use
    Spark's mergeable quantile summaries (rank error at most users/accuracy),
    and every returned value is an actual per-user count.
    """
    per_user = clean.groupBy("region", "user_id").agg(F.count(F.lit(1)).alias("n"))
    q = per_user.groupBy("region").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("n", list(percentiles), accuracy).alias("q"),
    )
    names = [f"p{round(p * 100)}" for p in percentiles]
    return q.select(
        "region", "users", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )
