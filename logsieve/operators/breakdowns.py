"""Where activity and failures come from: by combination of columns, by network, by arrival delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.columns import event_time, utc_date

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
_GROUPS = "([0-9a-f]{1,4}(:[0-9a-f]{1,4})*)"


def failure_breakdown(clean: DataFrame, by: tuple[str, ...] = ("region", "version", "action")) -> DataFrame:
    """Events and failures for every combination of the columns ``by``, with all subtotals.

    ``level`` names the columns a row is broken down by; the others are NULL
    in it. Rows are counted per full combination first, so only these counts
    are repeated for the subtotals.
    """
    failed = F.count_if(F.col("status") == "failed")
    counts = clean.groupBy(*by).agg(F.count(F.lit(1)).alias("events"), failed.alias("failed"))
    total = clean.agg(failed).scalar()
    chosen = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]))
    cube = counts.cube(*by).agg(
        F.array_join(chosen, ",").alias("level"), F.sum("events").alias("events"), F.sum("failed").alias("failed")
    )
    # The grand total of no rows is a row of its own.
    return cube.where(F.col("events") > 0).select(
        F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"),
        *by,
        "events",
        "failed",
        (F.col("failed") / F.col("events")).alias("failure_rate"),
        F.when(total > 0, F.col("failed") / total).otherwise(0.0).alias("failure_share"),
    )


def ipv6_groups(address: Column) -> Column:
    """The eight groups of an IPv6 address in lower-case hex without leading zeros; NULL for other texts."""
    text = F.lower(address)
    # A dotted end stands for the last two groups.
    end = F.split(F.regexp_extract(text, rf":({_IPV4})\z", 1), r"\.")
    pair = lambda i: F.lower(F.hex(F.try_element_at(end, F.lit(i)).cast("int") * 256 + F.try_element_at(end, F.lit(i + 1)).cast("int")))
    plain = F.when(
        text.rlike(rf":{_IPV4}\z"), F.concat(F.regexp_replace(text, r"[0-9.]+\z", ""), pair(1), F.lit(":"), pair(3))
    ).otherwise(text)
    parts = F.split(plain, "::")
    groups = lambda part: F.filter(F.split(part, ":"), lambda g: g != "")
    left, right = groups(F.get(parts, F.lit(0))), groups(F.get(parts, F.lit(1)))
    missing = 8 - F.size(left) - F.size(right)
    filled = F.concat(left, F.array_repeat(F.lit("0"), missing), right)
    whole = F.when(plain.rlike(rf"\A{_GROUPS}?::{_GROUPS}?\z") & (missing > 0), filled).when(
        plain.rlike(rf"\A{_GROUPS}\z") & (F.size(left) == 8), left
    )
    return F.transform(whole, lambda g: F.regexp_replace(g, r"\A0+(?=.)", ""))


def network_failures(clean: DataFrame) -> DataFrame:
    """Per network: distinct addresses and users, events and failures.

    A network is the first three numbers of an IPv4 address or the first four
    groups of an IPv6 address; texts that are neither share the network NULL.
    Spellings of one IPv6 address count as one address. Each address is read
    once per user, since rows are counted per address and user first.
    """
    counts = clean.groupBy("ip_address", "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "failed").alias("failed")
    )
    address = F.col("ip_address")
    groups = ipv6_groups(address)
    network = F.when(
        address.rlike(rf"\A{_IPV4}\z"), F.concat(F.substring_index(address, ".", 3), F.lit(".0/24"))
    ).when(groups.isNotNull(), F.concat(F.array_join(F.slice(groups, 1, 4), ":"), F.lit("/64")))
    placed = counts.select(
        network.alias("network"), F.coalesce(F.array_join(groups, ":"), address).alias("address"), "user_id", "events", "failed"
    )
    return (
        placed.groupBy("network")
        .agg(
            F.count_distinct("address").alias("addresses"),
            F.count_distinct("user_id").alias("users"),
            F.sum("events").alias("events"),
            F.sum("failed").alias("failed"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("events"))
    )


def arrival_completeness(records: DataFrame) -> DataFrame:
    """Per day and number of days later: records that arrived then, and the share that had arrived by then.

    ``records`` has each landed record once, with its time text and
    ``received_at``. Records without a valid time, or dated after their own
    arrival, don't count.
    """
    timed = records.select("received_at", event_time(F.col("timestamp")).alias("at")).where(F.col("at") <= F.col("received_at"))
    date = utc_date(F.col("at"))
    arrived = timed.groupBy(
        date.alias("date"), F.datediff(utc_date(F.col("received_at")), date).alias("days_later")
    ).agg(F.count(F.lit(1)).alias("arrived"))
    day = Window.partitionBy("date")
    so_far = F.sum("arrived").over(day.orderBy("days_later").rowsBetween(Window.unboundedPreceding, 0))
    return arrived.withColumn("arrived_so_far", so_far).withColumn("share", F.col("arrived_so_far") / F.sum("arrived").over(day))
