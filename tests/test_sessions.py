"""Session, trend and publishing reports on small rows made up for the tests."""

import hashlib
import hmac
from datetime import datetime

from logsieve.operators import reports, sessions, sharing
from logsieve.plans.quality_gate import publish_if_good
from logsieve.sources.snapshots import SnapshotTable
from rows import frame, record

COLUMNS = "session_id long, device_id long, user_id string, action string, status string, ip_address string, timestamp timestamp"


def _events(spark, rows):
    """Rows of (session, device, user, action, status, address, second of the day)."""
    at = lambda s: datetime(2024, 3, 1, s // 3600, s // 60 % 60, s % 60)
    return spark.createDataFrame([(*r[:-1], at(r[-1])) for r in rows], COLUMNS)


def _seconds(ts):
    return ts.hour * 3600 + ts.minute * 60 + ts.second


def test_funnel_needs_the_steps_in_order(spark):
    view, cart, buy = "view", "add_to_cart", "purchase"
    taken = [(1, view, 5), (1, cart, 5), (1, buy, 9), (2, cart, 1), (2, view, 2), (2, buy, 3), (3, view, 1), (3, buy, 2),
             (3, cart, 3), (None, view, 1)]
    df = _events(spark, [(s, None, "u", a, "failed", "ip", t) for s, a, t in taken])
    assert [tuple(r) for r in sessions.session_funnel(df).collect()] == [
        (1, view, 3, 1.0), (2, cart, 2, 2 / 3), (3, buy, 1, 1 / 3)
    ]
    assert [r.sessions for r in sessions.session_funnel(df.limit(0)).collect()] == [0, 0, 0]


def test_bursts_count_repeated_seconds_and_end_after_a_long_pause(spark):
    tries = [("a", u, t) for u, t in [("x", 0), ("x", 0), ("y", 120), ("x", 240), ("x", 360), ("x", 481)]]
    df = _events(spark, [(None, None, u, "login", "failed", ip, t) for ip, u, t in tries]
                 + [(None, None, "x", "login", "success", "a", 400)])
    found = sessions.failed_login_bursts(df).collect()
    assert [(r.ip_address, _seconds(r.burst_start), _seconds(r.burst_end), r.attempts, r.users) for r in found] == [
        ("a", 0, 360, 5, 2)
    ]


def test_devices_first_used_in_one_second_do_not_know_each_other(spark):
    df = _events(spark, [(None, d, u, "view", "success", "ip", t) for u, d, t in
                         [("u", 1, 5), ("u", 2, 5), ("u", 3, 6), ("u", 1, 9), ("v", 3, 1), ("u", None, 1)]])
    assert [tuple(r)[:2] + (r.known_devices,) for r in sessions.new_device_alerts(df).collect()] == [("u", 3, 2)]


def test_returning_users_are_counted_from_their_first_week(spark):
    days = [("u", 1), ("u", 4), ("u", 18), ("v", 3), ("w", 5)]  # 2024-03-04 is a Monday
    df = spark.createDataFrame([(u, datetime(2024, 3, d, 12)) for u, d in days], "user_id string, timestamp timestamp")
    got = {(r.cohort_week.isoformat(), r.weeks_later): (r.users, r.share) for r in reports.weekly_user_return(df).collect()}
    assert got == {("2024-02-26", 0): (2, 1.0), ("2024-02-26", 1): (1, 0.5), ("2024-02-26", 3): (1, 0.5),
                   ("2024-03-04", 0): (1, 1.0)}


def test_tokens_are_keyed_digests(spark):
    df = frame(spark, [record(user_id=""), record(user_id="ü1", region=None)])
    for secret in ("made up for the test", "long " * 30):
        digest = lambda v: hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest()
        got = sharing.share_logs(df, secret)
        assert [(r.user_token, r.ip_token) for r in got.collect()] == [(digest(u), digest("10.0.0.1")) for u in ("", "ü1")]
        assert "user_id" not in got.columns and "ip_address" not in got.columns


def test_gate_keeps_the_table_when_a_rule_fails_more_often(spark, tmp_dir):
    table = SnapshotTable(spark, f"{tmp_dir}/logs")
    good = frame(spark, [record(log_id="a"), record(log_id="b")])
    bad = frame(spark, [record(log_id="c"), record(log_id="d", status=None)])
    assert all(r.passed for r in publish_if_good(table, good, good).collect())
    verdicts = {r.rule: r.passed for r in publish_if_good(table, good, bad).collect()}
    assert [rule for rule, passed in verdicts.items() if not passed] == ["null_status"]
    assert {r.log_id for r in table.read().collect()} == {"a", "b"}
    assert all(r.passed for r in publish_if_good(table, bad, good.limit(1)).collect())
    assert table.read().count() == 1
