"""Repaired rows, the archive's layout, stored user summaries and periods of steady failure rate.

All rows are made up for the tests.
"""

import glob
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from logsieve.operators.active_users import DailyUsers
from logsieve.operators.periods import failure_rate_periods, split_periods
from logsieve.plans.archive import write_archive
from logsieve.plans.repair import run_repair
from logsieve.schema import CLEAN_SCHEMA
from rows import frame, record

TIMES = {
    "2024-03-01 10:00:00": 10,
    "2024-03-01t10:00:00.123z\n": 10,
    "\t2024-03-01T10:00:00+05:00": 5,
    "2024-03-01T10:00:00-02:00": 12,
    "2024-03-01T10:00:00+18:01": None,
    "2024-02-30T10:00:00": None,
    "2024-03-01  10:00:00": None,
    "1709287200": None,
}


def test_rows_are_rescued_by_time_format_spelling_and_repetition(spark, tmp_dir):
    rows = [record(log_id=f"t{i}", timestamp=text) for i, text in enumerate(TIMES)]
    rows += [record(log_id="spelled", status=" Success\n", region="eu\t"), record(log_id="clean")]
    rows += [record(log_id="twice"), record(log_id="twice"), record(log_id="same", region="in"), record(log_id="same")]
    rows += [record(log_id="differs"), record(log_id="differs", action="view"), record(log_id="missing", user_id=None)]
    rows += [record(log_id=None), record(log_id=None, status="SUCCESS"), record(log_id=None, action="view", region="us")]
    rescued, bad = run_repair(spark, frame(spark, rows), f"{tmp_dir}/repaired")
    got = {r["log_id"]: r for r in rescued.collect()}
    good = {f"t{i}": hour for i, hour in enumerate(TIMES.values()) if hour is not None}
    assert set(got) == {*good, "spelled", "twice", "same", None}
    assert {k: got[k]["timestamp"].hour for k in good} == good
    assert (got["spelled"]["status"], got["spelled"]["region"]) == ("success", "EU")
    assert got[None]["action"] == "view" and rescued.count() == len(got)
    still = sorted((r["log_id"], tuple(r["violations"])) for r in bad.collect())
    assert still == sorted(
        [(f"t{i}", ("invalid_timestamp",)) for i, hour in enumerate(TIMES.values()) if hour is None]
        + [("differs", ("duplicate_log_id",))] * 2
        + [("missing", ("null_user_id",))]
    )


def test_archive_searches_open_at_most_half_of_the_files(spark, tmp_dir):
    """A third of the rows belong to one user."""
    start = datetime(2024, 3, 1)
    rows = []
    for i in range(24_000):
        user = "u0" if i % 3 == 0 else f"u{i * 7919 % 500 + 1}"
        rows.append((f"l{i}", start + timedelta(minutes=i * 5), user, "view", "success", "ip", None, ""))
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA).repartition(4)
    path = f"{tmp_dir}/archive"
    assert sorted(r[0] for r in write_archive(spark, clean, path).select("log_id").collect()) == sorted(r[0] for r in rows)
    ranges, sizes = [], []
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        sizes.append(meta.num_rows)
        columns = {meta.schema.column(c).name: c for c in range(meta.num_columns)}
        ranges.append({c: (s.min, s.max) for c in ("user_id",) for s in [meta.row_group(0).column(columns[c]).statistics]})
        times = pq.read_table(name, columns=["timestamp"])["timestamp"].to_numpy()
        ranges[-1]["timestamp"] = (times.min(), times.max())
    assert len(sizes) == 16 and max(sizes) < 2 * min(sizes)
    opened = lambda column, low, high: sum(r[column][0] <= high and low <= r[column][1] for r in ranges)
    assert max(opened("user_id", f"u{i}", f"u{i}") for i in range(1, 501)) <= 8
    hours = [np.datetime64(start + timedelta(hours=h)) for h in range(0, 2000, 13)]
    assert max(opened("timestamp", h, h + np.timedelta64(3599, "s")) for h in hours) <= 8


def test_empty_archive_can_be_read(spark, tmp_dir):
    back = write_archive(spark, spark.createDataFrame([], CLEAN_SCHEMA), f"{tmp_dir}/archive")
    assert back.count() == 0 and back.columns == CLEAN_SCHEMA.fieldNames()


def test_user_summaries_unite_for_any_range(spark, tmp_dir):
    """Day d has users 0 to 300 * d, so the last day of a range has them all."""
    day = lambda d: date(2024, 3, d)
    rows = lambda days: spark.createDataFrame(
        [(f"u{i}", datetime(2024, 3, d, i % 24)) for d in days for i in range(300 * d)], "user_id string, timestamp timestamp"
    )
    users = DailyUsers(spark, f"{tmp_dir}/users")
    assert users.between(day(1), day(9)) == 0
    users.add(rows([1, 5]))
    before = {r["date"]: bytes(r["users"]) for r in users.read().collect()}
    users.add(rows([12]))
    after = {r["date"]: bytes(r["users"]) for r in users.read().collect()}
    assert set(after) == {day(1), day(5), day(12)} and all(after[d] == s for d, s in before.items())
    assert users.between(day(1), day(11)) == pytest.approx(1500, rel=0.05)
    got = {r["date"].day: tuple(r)[1:] for r in users.rolling().collect()}
    want = {1: (300, 300, 300), 5: (1500, 1500, 1500), 12: (3600, 3600, 3600)}
    assert all(got[d] == pytest.approx(want[d], rel=0.05) for d in want) and set(got) == set(want)


def plain_periods(days, limit):
    """The same division, worked out day by day from (events, failed)."""
    total, failures = sum(n for n, _ in days), sum(f for _, f in days)
    best = (0, None)
    for at in range(len(days) - 1):
        n, f = sum(n for n, _ in days[: at + 1]), sum(f for _, f in days[: at + 1])
        best = max(best, (abs(f * total - n * failures), -at), key=lambda b: (b[0], b[1] if b[1] is not None else -(10**9)))
    if best[1] is None or best[0] <= limit * (total * failures * (total - failures)) ** 0.5:
        return [len(days)]
    cut = 1 - best[1]
    return plain_periods(days[:cut], limit) + plain_periods(days[cut:], limit)


def test_periods_equal_a_day_by_day_division():
    rng = np.random.default_rng(3)
    for _ in range(300):
        events = rng.integers(1, 30, rng.integers(1, 40))
        rate = np.where(np.arange(len(events)) < rng.integers(0, 40), 0.1, rng.choice([0.1, 0.6]))
        failed = rng.binomial(events, rate)
        got = [last - first + 1 for first, last in split_periods(events, failed, 1.36)]
        assert got == plain_periods(list(zip(events.tolist(), failed.tolist())), 1.36)


def test_a_lasting_change_is_dated(spark):
    """From the 11th on every second login fails; views never do."""
    rows = []
    for d in range(1, 21):
        for i in range(30):
            rows.append((None, "login", "failed" if i % (2 if d > 10 else 15) == 0 else "success", datetime(2024, 3, d)))
            rows.append(("EU", "view", "success", datetime(2024, 3, d)))
    found = failure_rate_periods(spark.createDataFrame(rows, "region string, action string, status string, timestamp timestamp"))
    got = sorted(((r["region"] or "", r["first_date"].day, r["last_date"].day, r["events"], r["failed"]) for r in found.collect()))
    assert got == [("", 1, 10, 300, 20), ("", 11, 20, 300, 150), ("EU", 1, 20, 600, 0)]
