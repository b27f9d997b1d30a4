"""Daily loads into a lasting table. All records and lines are made up for the tests."""

import json
from datetime import date, datetime

import pytest

from logsieve.plans.daily_load import DailyLogTable
from rows import VALID

BAD_LINE = "#not json"


def _lines(spark, days):
    """Landed lines from {day of March: records}, a record being a dict of changes or a raw text."""
    rows = []
    for day, records in days.items():
        for n, record in enumerate(records, 1):
            body = record if isinstance(record, str) else json.dumps(VALID | record)
            rows.append((f"in/{day}.jsonl", n, datetime(2024, 3, day, 12), body))
    return spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, body string")


DAYS = {
    1: [{"log_id": "a"}, {"log_id": "b", "status": "failed"}, {"log_id": None}, {"log_id": None}, {"log_id": "twice"}, {"log_id": "twice"}, BAD_LINE],
    2: [{"log_id": "b", "region": None}, {"log_id": "twice"}, {"log_id": None}, {"log_id": "c", "user_id": None}],
    3: [BAD_LINE, ""],
    5: [{"log_id": "a", "status": "failed"}, {"log_id": "d"}, {"log_id": "b"}],
}
SUMMARY = [(date(2024, 3, 1), 3, 1), (date(2024, 3, 2), 5, 0), (date(2024, 3, 3), 5, 0), (date(2024, 3, 5), 6, 1)]


def _state(table):
    rows = sorted(((r["log_id"], r["status"], r["region"], r["load_date"].day) for r in table.read().collect()), key=str)
    return rows, sorted(map(tuple, table.summary().collect())), table.quarantine().count(), table.rejected().count()


@pytest.fixture(scope="module")
def expected():
    rows = [("a", "failed", "IN", 5), ("b", "success", "IN", 5), ("d", "success", "IN", 5), ("twice", "success", "IN", 2),
            (None, "success", "IN", 1), (None, "success", "IN", 2)]
    return sorted(rows, key=str), SUMMARY, 2, 3


def test_day_by_day_equals_all_days_at_once(spark, tmp_dir, expected):
    lines = _lines(spark, DAYS)
    daily = DailyLogTable(spark, f"{tmp_dir}/daily", buckets=3)
    for day in DAYS:
        arrived = lines.where(f"received_at < '2024-03-{day + 1:02d}'")
        assert daily.load(arrived.unionByName(arrived)) == [date(2024, 3, day)]
    assert _state(daily) == expected
    backlog = DailyLogTable(spark, f"{tmp_dir}/backlog", buckets=3)
    assert len(backlog.load(lines)) == 4
    assert _state(backlog) == expected


def test_repeated_and_stopped_loads_change_nothing(spark, tmp_dir, expected):
    class Stopped(Exception):
        pass

    def stop_after(step):
        def on_step(done):
            if done == step:
                raise Stopped

        return on_step

    lines = _lines(spark, DAYS)
    table = DailyLogTable(spark, tmp_dir + "/t", buckets=3)
    table.load(lines.where("received_at < '2024-03-05'"))
    before = _state(table)
    for step in ("lines", "records", "rows"):
        with pytest.raises(Stopped):
            table.load(lines, on_step=stop_after(step))
        assert _state(table) == before
    assert table.load(lines) == [date(2024, 3, 5)]
    assert _state(table) == expected
    assert table.load(lines) == []
    with pytest.raises(Stopped):
        table.load(lines, repeat=True, on_step=stop_after("rows"))
    assert table.load(lines, repeat=True) == [date(2024, 3, 5)]
    assert _state(table) == expected


def test_a_load_writes_only_the_buckets_it_changes(spark, tmp_dir):
    table = DailyLogTable(spark, tmp_dir + "/t", buckets=50)
    table.load(_lines(spark, {1: [{"log_id": f"k{i}"} for i in range(200)]}))
    table.load(_lines(spark, {2: [{"log_id": "k7"}]}))
    first, second = (table._folders(f"{load.path}/rows") for load in table.loads())
    assert len(first) > 40 and len(second) == 1
    assert table.read().count() == 200
