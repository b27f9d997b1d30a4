"""Reports, approximate statistics, the address graph and the risk model."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from logsieve.operators import graph, layout, reports, sketches
from logsieve.operators.quality import parse_time_column
from rows import frame, record

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _clean(spark, rows):
    return parse_time_column(frame(spark, rows))


def test_pivot_has_both_columns_even_without_failures(spark):
    df = _clean(spark, [record(log_id="a"), record(log_id="b", region=None)])
    got = {r.region: (r.failed, r.success) for r in reports.region_status_pivot(df).collect()}
    assert got == {"IN": (0, 1), None: (0, 1)}


def test_top_k_breaks_ties_by_user(spark):
    rows = [record(log_id=f"x{i}", user_id=u) for i, u in enumerate(["b", "a", "c", "c", "", "a"])]
    got = [tuple(r) for r in reports.top_k_users(_clean(spark, rows), 3).collect()]
    assert got == [(1, "a", 2), (2, "c", 2), (3, "", 1)]


def test_report_suite_matches_single_reports(spark):
    rows = [record(log_id=f"r{i}", user_id=f"u{i % 3}", action=["view", "login"][i % 2], region=[None, "IN"][i % 2],
                   status=["success", "failed"][i % 3 == 0]) for i in range(20)]
    df = _clean(spark, rows)
    suite = reports.report_suite(df)

    def by(name):
        return {(r.group1, r.group2): r["count"] for r in suite.where(F.col("report") == name).collect()}

    assert by("count_by_action") == {(r.action, None): r["count"] for r in reports.count_by_action(df).collect()}
    assert by("filter_in_success") == {(None, None): reports.filter_region_status(df).count()}
    assert by("version_usage") == {("v1.0", None): 20}
    assert sum(by("region_status").values()) == 20


def test_distinct_users_estimate_within_five_percent(spark):
    rows = [record(log_id=f"d{i}", user_id=f"user_{i % 4000}", timestamp="2024-03-02T00:00:00Z") for i in range(12000)]
    got = sketches.approx_distinct_users_daily(_clean(spark, rows)).first()
    assert got.events == 12000 and abs(got.distinct_users - 4000) <= 200


def test_heavy_users_threshold(spark):
    rows = [record(log_id=f"h{i}", user_id="hot" if i < 300 else f"u{i}") for i in range(1000)]
    got = {r.user_id: r.est_count for r in sketches.heavy_users(_clean(spark, rows), 0.01).collect()}
    assert got == {"hot": 300}


def test_quantiles_are_actual_counts_near_exact_rank(spark):
    rng = random.Random(7)
    counts = {f"u{i}": rng.randint(1, 40) for i in range(300)}
    rows = [record(log_id=f"{u}-{j}", user_id=u) for u, n in counts.items() for j in range(n)]
    got = sketches.user_activity_quantiles(_clean(spark, rows)).first()
    values = sorted(counts.values())
    assert got.users == 300
    for p, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert v in values
        exact_rank = -(-int(p * 300 * 1000) // 1000)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(r - exact_rank) for r in ranks) <= 3


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = {}
    for u, ip in pairs:
        find(u)
        by_ip.setdefault(ip, []).append(u)
    for us in by_ip.values():
        for u in us[1:]:
            a, b = find(us[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_address_groups_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(f"user_{rng.randint(0, 80)}", f"10.0.0.{rng.randint(0, 60)}") for _ in range(150)]
    pairs += [(f"chain_{i}", f"c{i}") for i in range(12)] + [(f"chain_{i + 1}", f"c{i}") for i in range(11)]
    rows = [record(log_id=f"g{i}", user_id=u, ip_address=ip) for i, (u, ip) in enumerate(pairs)]
    got = {r.user_id: (r.group_id, r.group_size) for r in graph.shared_address_groups(_clean(spark, rows)).collect()}
    assert got == _union_find(pairs)


def test_salt_is_stable_and_spreads_a_hot_user(spark):
    rows = [record(log_id=f"s{i}", user_id="hot" if i % 2 else f"u{i}") for i in range(4000)]
    df = _clean(spark, rows)
    a = layout.salted_repartition(df, 10)
    b = layout.salted_repartition(df.repartition(3), 10)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    spread = {r.salt: r["count"] for r in a.where(F.col("user_id") == "hot").groupBy("salt").count().collect()}
    assert set(spread) == set(range(10))
    assert all(100 <= n <= 400 for n in spread.values())


def test_risk_model_learns_a_planted_signal(spark):
    from logsieve.operators.risk import failure_risk

    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = []
    rng = random.Random(11)
    for i in range(3000):
        action = ["upload", "view", "login"][i % 3]
        failed = rng.random() < (0.6 if action == "upload" else 0.05)
        ts = (start + timedelta(minutes=i)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append(record(log_id=f"m{i}", action=action, timestamp=ts, status="failed" if failed else "success"))
    scored = failure_risk(_clean(spark, rows), start + timedelta(minutes=2400))
    by_action = {r.action: r.risk for r in scored.groupBy("action").agg(F.avg("failure_risk").alias("risk")).collect()}
    assert by_action["upload"] > 0.45 and by_action["view"] < 0.15
    assert scored.count() == 600


def test_action_variants_group_spellings(spark):
    from logsieve.operators.profiles import action_variants

    # Made-up spellings, including a zero-width space and a tab.
    rows = [record(log_id=f"v{i}", action=a) for i, a in enumerate(["login", "Login", " LOGIN", "log\tin", "view",
                                                                    "view\u200b", "click", None])]
    got = sorted((r.normalized_action, r.action, r.rows, r.clean_rows) for r in action_variants(frame(spark, rows), AS_OF).collect())
    # "log\tin" becomes "log in", written only one way, so it is not listed.
    assert got == [("login", " LOGIN", 1, 1), ("login", "Login", 1, 1),
                   ("login", "login", 1, 1), ("view", "view", 1, 1), ("view", "view\u200b", 1, 1)]


def test_region_hopping_users(spark):
    from logsieve.operators.profiles import region_hopping_users

    rows = [record(log_id="h1", user_id="a", region="IN"), record(log_id="h2", user_id="a", region="US"),
            record(log_id="h3", user_id="a", region=None), record(log_id="h4", user_id="b", region="IN"),
            record(log_id="h5", user_id="b", region=None),
            record(log_id="h6", user_id="c", region="EU", timestamp="2024-03-02T10:00:00Z"),
            record(log_id="h7", user_id="c", region="AU")]
    got = [tuple(r) for r in region_hopping_users(_clean(spark, rows)).collect()]
    assert [(u, str(d), n, e) for u, d, n, e in got] == [("a", "2024-03-01", 2, 3)]


def test_user_sessions_cross_hours_and_respect_the_gap(spark):
    from logsieve.operators.sessions import user_sessions

    start = datetime(2024, 3, 1, 9, 50, 0, tzinfo=timezone.utc)
    times = {
        # every 20 minutes for three hours: one session across four hour buckets
        "steady": [start + timedelta(minutes=20 * i) for i in range(10)],
        # a gap of exactly 30 minutes continues, 30 minutes and one second splits
        "edge": [start, start + timedelta(minutes=30), start + timedelta(minutes=60, seconds=1)],
        # two hours of silence between hour buckets
        "gap": [start, start + timedelta(hours=2, minutes=5), start + timedelta(hours=2, minutes=6)],
    }
    rows = [record(log_id=f"{u}{i}", user_id=u, timestamp=t.strftime("%Y-%m-%dT%H:%M:%SZ"))
            for u, ts in times.items() for i, t in enumerate(ts)]
    got = sorted((r.user_id, r.session_start.strftime("%H:%M:%S"), r.session_end.strftime("%H:%M:%S"), r.events)
                 for r in user_sessions(_clean(spark, rows)).collect())
    assert got == [
        ("edge", "09:50:00", "10:20:00", 2), ("edge", "10:50:01", "10:50:01", 1),
        ("gap", "09:50:00", "09:50:00", 1), ("gap", "11:55:00", "11:56:00", 2),
        ("steady", "09:50:00", "12:50:00", 10),
    ]
