"""Activity reports over a clean log table.

Each report is one grouped aggregation, combined map-side before its shuffle.
Group values compare exactly (case, spaces and Unicode count). Ordered
reports break ties on the group key, so their order is fully determined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.columns import utc_date


def _failed() -> F.Column:
    return F.col("status") == F.lit("failed")


def _n() -> F.Column:
    return F.count(F.lit(1))


def filter_region_status(clean: DataFrame, region: str = "IN", status: str = "success") -> DataFrame:
    """Clean rows whose region and status equal the arguments exactly."""
    return clean.where((F.col("region") == F.lit(region)) & (F.col("status") == F.lit(status)))


def count_by_action(clean: DataFrame) -> DataFrame:
    """(action, count), largest first, ties by action."""
    return (
        clean.groupBy("action")
        .agg(_n().alias("count"))
        .orderBy(F.col("count").desc(), F.col("action").asc())
    )


def daily_action_summary(clean: DataFrame) -> DataFrame:
    """(date, action, action_count) per UTC calendar day, ordered by date then action."""
    return (
        clean.groupBy(utc_date(F.col("timestamp")).alias("date"), "action")
        .agg(_n().alias("action_count"))
        .orderBy("date", "action")
    )


def top_active_users(clean: DataFrame) -> DataFrame:
    """Activity count of every user, most active first, ties by user_id; no limit."""
    return (
        clean.groupBy("user_id")
        .agg(_n().alias("activity_count"))
        .orderBy(F.col("activity_count").desc(), F.col("user_id").asc())
    )


def top_k_users(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k most active users with their gap-free rank.

    The sort-and-limit plans as a per-task top-k followed by one merge of at
    most k rows per task, so no task ever holds all users; the rank is then
    numbered over those k rows.
    """
    order = [F.col("activity_count").desc(), F.col("user_id").asc()]
    top = clean.groupBy("user_id").agg(_n().alias("activity_count")).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "user_id", "activity_count"
    )


def version_usage_stats(clean: DataFrame) -> DataFrame:
    """(version, count), largest first, ties by version with NULL last."""
    return (
        clean.groupBy("version")
        .agg(_n().alias("count"))
        .orderBy(F.col("count").desc(), F.col("version").asc_nulls_last())
    )


def region_status_pivot(clean: DataFrame, statuses: tuple[str, ...] = ("failed", "success")) -> DataFrame:
    """One row per region, one count column per status value, gaps as 0.

    The status values are given, not discovered, so the schema is stable and
    no extra job scans for them.
    """
    return clean.groupBy("region").agg(
        *[F.count_if(F.col("status") == F.lit(s)).alias(s) for s in statuses]
    )


def region_failure_rate(clean: DataFrame) -> DataFrame:
    """Per region: total rows, failed rows and their ratio."""
    return (
        clean.groupBy("region")
        .agg(_n().alias("total"), F.count_if(_failed()).alias("failed"))
        .withColumn("failure_rate", F.col("failed").cast("double") / F.col("total").cast("double"))
    )


def hourly_activity(clean: DataFrame) -> DataFrame:
    """Rows per (UTC hour, region)."""
    return clean.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour"), "region").agg(
        _n().alias("events")
    )


def user_daily_activity(clean: DataFrame) -> DataFrame:
    """Rows and failed rows per (user, UTC day)."""
    return clean.groupBy("user_id", utc_date(F.col("timestamp")).alias("date")).agg(
        _n().alias("events"), F.count_if(_failed()).alias("failed")
    )


def log_summary(clean: DataFrame) -> DataFrame:
    """One row: total clean rows and those whose status is exactly 'failed'."""
    return clean.agg(_n().alias("total_logs"), F.count_if(_failed()).alias("failed_logs"))


# Report names of the stacked suite, keyed by the grouping they use.
SUITE_REPORTS = (
    ("filter_in_success", ()),
    ("count_by_action", ("action",)),
    ("daily_action_summary", ("date", "action")),
    ("top_active_users", ("user_id",)),
    ("version_usage", ("version",)),
    ("region_status", ("region", "status")),
)


def report_suite(clean: DataFrame, region: str = "IN", status: str = "success") -> DataFrame:
    """The six activity reports stacked as (report, group1, group2, count).

    All six are computed by one grouping-sets aggregation: a single scan of
    the clean table and a single shuffle, instead of one job per report.
    """
    keyed = clean.select(
        F.date_format(utc_date(F.col("timestamp")), "yyyy-MM-dd").alias("date"),
        "action",
        "user_id",
        "version",
        "region",
        "status",
    )
    dims = ["action", "date", "user_id", "version", "region", "status"]
    sets = [[F.col(c) for c in cols] for _, cols in SUITE_REPORTS]
    grouped = keyed.groupingSets(sets, *dims).agg(
        _n().alias("rows"),
        F.count_if((F.col("region") == F.lit(region)) & (F.col("status") == F.lit(status))).alias(
            "matching"
        ),
        F.grouping_id(*dims).alias("gid"),
    )

    def gid_of(cols: tuple[str, ...]) -> int:
        # grouping_id sets bit (n-1-i) when dims[i] is NOT part of the set.
        return sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in cols)

    report = F.lit(None).cast("string")
    group1 = F.lit(None).cast("string")
    group2 = F.lit(None).cast("string")
    count = F.col("rows")
    for name, cols in reversed(SUITE_REPORTS):
        hit = F.col("gid") == F.lit(gid_of(cols))
        report = F.when(hit, F.lit(name)).otherwise(report)
        g1 = F.col(cols[0]) if len(cols) > 0 else F.lit(None).cast("string")
        g2 = F.col(cols[1]) if len(cols) > 1 else F.lit(None).cast("string")
        group1 = F.when(hit, g1).otherwise(group1)
        group2 = F.when(hit, g2).otherwise(group2)
        if name == "filter_in_success":
            count = F.when(hit, F.col("matching")).otherwise(count)
    stacked = grouped.select(
        report.alias("report"), group1.alias("group1"), group2.alias("group2"), count.alias("count")
    )
    # Grouping sets give no total for an empty table; the filtered count is then a row with 0.
    total = clean.limit(1).agg(_n().alias("count")).where("count = 0").select(
        F.lit("filter_in_success").alias("report"), F.lit(None).cast("string").alias("group1"),
        F.lit(None).cast("string").alias("group2"), "count",
    )
    return stacked.unionByName(total)


def version_share_daily(clean: DataFrame) -> DataFrame:
    """(date, version, events, share): each app version's share of the day's rows."""
    counts = clean.groupBy(utc_date(F.col("timestamp")).alias("date"), "version").agg(_n().alias("events"))
    return counts.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("date")))


def weekly_user_return(clean: DataFrame) -> DataFrame:
    """(cohort_week, weeks_later, users, share): who comes back after the first week.

    Weeks start on Monday. Rows are first reduced to one per user and week.
    """
    weeks = clean.select("user_id", F.to_date(F.date_trunc("week", "timestamp")).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    # Everyone is seen in the first week, so its count is the cohort's size.
    size = F.max("users").over(Window.partitionBy("cohort_week"))
    return cohorts.groupBy("cohort_week", later).agg(_n().alias("users")).withColumn("share", F.col("users") / size)


def region_failure_alerts(clean: DataFrame, days: int = 7, factor: float = 1.5) -> DataFrame:
    """Failure rate per region and day against that of the ``days`` days before.

    ``alert`` is true when the day's rate exceeds ``factor`` times the usual
    one; a region's first day has no usual rate and no alert.
    """
    daily = clean.groupBy("region", utc_date(F.col("timestamp")).alias("date")).agg(
        F.count_if(_failed()).alias("failed"), _n().alias("events")
    )
    before = Window.partitionBy("region").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    usual = F.sum("failed").over(before) / F.sum("events").over(before)
    return daily.select(
        "region", "date", (F.col("failed") / F.col("events")).alias("failure_rate"), usual.alias("usual_rate")
    ).withColumn("alert", F.coalesce(F.col("failure_rate") > factor * F.col("usual_rate"), F.lit(False)))
