"""Reports on runs of events: user and client sessions, login attempts, new devices.

Events carry whole seconds. Counting them per key and second before they are
put in order leaves a hot key with at most one row per second of the time
span, however many events it has, so it can be ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_runs(points: DataFrame, key: str, pause_seconds: int) -> DataFrame:
    """Add ``run_start``: the time at which the row's run of events begins.

    ``points`` has one row per ``key`` and ``timestamp``. A run ends when the
    next event of the key comes more than ``pause_seconds`` later.
    """
    in_order = Window.partitionBy(key).orderBy("timestamp")
    pause = F.unix_seconds("timestamp") - F.unix_seconds(F.lag("timestamp").over(in_order))
    starts = F.when(F.coalesce(pause > pause_seconds, F.lit(True)), F.col("timestamp"))
    return points.withColumn("_starts", starts).withColumn("run_start", F.max("_starts").over(in_order)).drop("_starts")


def user_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap_minutes`` of silence.

    Returns (user_id, session_start, session_end, events).
    """
    points = clean.groupBy("user_id", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    return (
        mark_runs(points, "user_id", gap_minutes * 60)
        .groupBy("user_id", F.col("run_start").alias("session_start"))
        .agg(F.max("timestamp").alias("session_end"), F.sum("n").alias("events"))
    )


def failed_login_bursts(clean: DataFrame, max_pause_seconds: int = 120, min_attempts: int = 5) -> DataFrame:
    """Runs of at least ``min_attempts`` failed logins from one address.

    Each attempt follows the one before within ``max_pause_seconds``; whatever
    else the address does in between does not matter. ``users`` counts the
    distinct user ids tried.
    """
    attempts = (
        clean.where((F.col("action") == "login") & (F.col("status") == "failed"))
        .groupBy("ip_address", "timestamp", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    runs = mark_runs(attempts.select("ip_address", "timestamp").distinct(), "ip_address", max_pause_seconds)
    return (
        attempts.join(runs, on=["ip_address", "timestamp"])
        .groupBy("ip_address", F.col("run_start").alias("burst_start"))
        .agg(
            F.max("timestamp").alias("burst_end"),
            F.sum("n").alias("attempts"),
            F.count_distinct("user_id").alias("users"),
        )
        .where(F.col("attempts") >= min_attempts)
    )


def session_report(clean: DataFrame) -> DataFrame:
    """One row per client session: its time range, events, failures, users and devices."""
    return (
        clean.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            (F.unix_seconds(F.max("timestamp")) - F.unix_seconds(F.min("timestamp"))).alias("duration_seconds"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("device_id").alias("devices"),
        )
    )


def new_device_alerts(clean: DataFrame) -> DataFrame:
    """First use of a device by a user who is known from other devices.

    ``known_devices`` counts the user's devices seen in an earlier second, so
    a user's first devices give no row.
    """
    pairs = (
        clean.where(F.col("device_id").isNotNull())
        .groupBy("user_id", "device_id")
        .agg(F.min("timestamp").alias("first_seen"))
    )
    before = Window.partitionBy("user_id").orderBy("first_seen").rowsBetween(Window.unboundedPreceding, -1)
    known = (
        pairs.groupBy("user_id", "first_seen")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("user_id", "first_seen", F.sum("n").over(before).alias("known_devices"))
        .where(F.col("known_devices") > 0)
    )
    return pairs.join(known, on=["user_id", "first_seen"]).select("user_id", "device_id", "first_seen", "known_devices")


def session_funnel(clean: DataFrame, steps: Sequence[str] = ("view", "add_to_cart", "purchase")) -> DataFrame:
    """How many client sessions take the steps in order, one row per step.

    A step counts from the earliest time at which the steps before it are
    done. ``share`` relates to the sessions that reach the first step.
    """
    events = (
        clean.where(F.col("session_id").isNotNull() & F.col("action").isin(*steps))
        .select("session_id", "action", "timestamp")
        .distinct()
    )
    session = Window.partitionBy("session_id")
    reached = [f"_reached_{i}" for i in range(len(steps))]
    for i, action in enumerate(steps):
        taken = F.col("action") == action
        if i:
            taken = taken & (F.col("timestamp") >= F.col(reached[i - 1]))
        events = events.withColumn(reached[i], F.min(F.when(taken, F.col("timestamp"))).over(session))
    totals = (
        events.groupBy("session_id")
        .agg(*[F.max(c).alias(c) for c in reached])
        .agg(*[F.count(c).alias(c) for c in reached])
    )
    share = lambda c: F.coalesce(F.try_divide(F.col(c), F.col(reached[0])), F.lit(0.0))
    rows = [
        F.struct(
            F.lit(i + 1).alias("step"), F.lit(action).alias("action"), F.col(c).alias("sessions"), share(c).alias("share")
        )
        for i, (action, c) in enumerate(zip(steps, reached))
    ]
    return totals.select(F.inline(F.array(*rows)))


def overlapping_stays(clean: DataFrame) -> DataFrame:
    """Stays of a user that overlap stays of the same user on another device, with their number.

    A stay is what one user does in one session on one device, from the first
    event to the last. Overlaps are counted, not listed: of the stays on other
    devices, those that began by the end of this one, less those that ended
    before its start. The running counts hold one row per second at most.
    """
    stay = ["user_id", "session_id", "device_id"]
    stays = (
        clean.where(F.col("session_id").isNotNull() & F.col("device_id").isNotNull())
        .groupBy(*stay)
        .agg(F.min("timestamp").alias("stay_start"), F.max("timestamp").alias("stay_end"))
    )
    start = F.struct(F.col("stay_start").alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("over"))
    end = F.struct(F.col("stay_end").alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("over"))
    sums = [F.sum(c).alias(c) for c in ("begun", "over")]
    points = stays.select("user_id", "device_id", F.inline(F.array(start, end))).groupBy("user_id", "device_id", "at").agg(*sums)

    def running(counts: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        so_far = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        return counts.select(
            *keys, "at", F.sum("begun").over(so_far).alias(f"{prefix}_begun"), (F.sum("over").over(so_far) - F.col("over")).alias(f"{prefix}_over")
        )

    everywhere = running(points.groupBy("user_id", "at").agg(*sums), ["user_id"], "all")
    here = running(points, ["user_id", "device_id"], "own")
    elsewhere = here.join(everywhere, on=["user_id", "at"]).select(
        "user_id",
        "device_id",
        "at",
        (F.col("all_begun") - F.col("own_begun")).alias("begun"),
        (F.col("all_over") - F.col("own_over")).alias("over"),
    )
    begun = elsewhere.select("user_id", "device_id", F.col("at").alias("stay_end"), "begun")
    over = elsewhere.select("user_id", "device_id", F.col("at").alias("stay_start"), "over")
    return (
        stays.join(begun, on=["user_id", "device_id", "stay_end"])
        .join(over, on=["user_id", "device_id", "stay_start"])
        .select(*stay, "stay_start", "stay_end", (F.col("begun") - F.col("over")).alias("overlaps"))
        .where(F.col("overlaps") > 0)
    )


def last_success_before_failure(clean: DataFrame) -> DataFrame:
    """Each failed row with the user's last earlier success at the same action.

    Successes are looked up within the day, and the last one of earlier days is
    carried over, so a very active user is divided over many tasks. Of several
    successes in one second the smallest version counts.
    """
    who = ["user_id", "action"]
    succeeded = F.col("status") == "success"
    moments = clean.groupBy(*who, F.to_date("timestamp").alias("day"), "timestamp").agg(
        F.max(succeeded).alias("succeeded"), F.min(F.when(succeeded, F.col("version"))).alias("version")
    )
    moments = moments.withColumn("success", F.when(F.col("succeeded"), F.struct("timestamp", "version")))
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*who, "day").agg(F.max("success").alias("success"))
    carried = days.select(*who, "day", F.max("success").over(before(who, "day")).alias("carried"))
    last = (
        moments.withColumn("same_day", F.max("success").over(before([*who, "day"], "timestamp")))
        .join(carried, on=[*who, "day"])
        .select(*who, "timestamp", F.coalesce("same_day", "carried").alias("last"))
    )
    return (
        clean.where(F.col("status") == "failed")
        .join(last, on=[*who, "timestamp"])
        .select(
            "log_id",
            *who,
            "version",
            F.col("timestamp").alias("failed_at"),
            F.col("last.timestamp").alias("last_success_at"),
            F.col("last.version").alias("last_success_version"),
            (F.unix_seconds("timestamp") - F.unix_seconds("last.timestamp")).alias("seconds_since"),
        )
    )


def frequent_action_paths(clean: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Series of two or three actions that at least ``min_share`` of all client sessions go through.

    A session follows a path if it has a row of its own for each action, none
    earlier than the one before; other rows may lie between. Only actions that
    are frequent themselves can be part of one, which leaves few to combine.
    Each session is summed up by when each action first and last occurs; for
    paths of three, every moment of a middle action is set against that.
    """
    rows = clean.where(F.col("session_id").isNotNull()).select("session_id", "action", "timestamp")
    spans = rows.groupBy("session_id", "action").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n")
    )
    total = spans.agg(F.count_distinct("session_id")).scalar()
    often = spans.groupBy("action").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= min_share * total)
    spans = spans.join(often.select("action"), on="action", how="left_semi")
    sessions = spans.groupBy("session_id").agg(F.collect_list(F.struct("action", "first", "last", "n")).alias("seen"))

    def path(a: Column, b: Column, c: Column) -> Column:
        return F.struct(a.alias("action_1"), b.alias("action_2"), c.cast("string").alias("action_3"))

    follows = lambda a, b: F.when(a["action"] == b["action"], a["n"] >= 2).otherwise(a["first"] <= b["last"])
    pairs = F.flatten(
        F.transform("seen", lambda a: F.transform(F.filter("seen", lambda b: follows(a, b)), lambda b: path(a["action"], b["action"], F.lit(None))))
    )
    # Moments of the middle action, with the number of its rows up to then and from then on.
    moments = rows.groupBy("session_id", "action", "timestamp").agg(F.count(F.lit(1)).alias("here"))
    until = Window.partitionBy("session_id", "action").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    moments = moments.withColumn("until", F.sum("here").over(until)).join(sessions, on="session_id")
    # Rows of one second may stand in any order, so each side may count those of the middle row's second.
    before = lambda a: F.when(a["action"] == F.col("action"), F.col("until") >= 2).otherwise(a["first"] <= F.col("timestamp"))
    after = lambda c: F.when(c["action"] == F.col("action"), c["n"] - F.col("until") + F.col("here") >= 2).otherwise(c["last"] >= F.col("timestamp"))
    both = lambda a, c: F.when(a["action"] != c["action"], True).when(a["action"] == F.col("action"), a["n"] >= 3).otherwise(a["n"] >= 2)
    threes = F.flatten(
        F.transform(
            F.filter("seen", before),
            lambda a: F.transform(F.filter(F.filter("seen", after), lambda c: both(a, c)), lambda c: path(a["action"], F.col("action"), c["action"])),
        )
    )
    moments = moments.join(often.select("action"), on="action", how="left_semi")
    followed = sessions.select("session_id", F.inline(pairs)).unionByName(moments.select("session_id", F.inline(threes))).distinct()
    return (
        followed.groupBy("action_1", "action_2", "action_3")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .select("action_1", "action_2", "action_3", "sessions", (F.col("sessions") / total).alias("share"))
        .where(F.col("share") >= min_share)
    )
