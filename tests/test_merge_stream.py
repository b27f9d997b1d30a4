"""The merging stream: order of arrival, replays and restarts. All lines are made up for the tests."""

import json
from datetime import datetime, timedelta

from logsieve.streaming import clean_stream as cs
from logsieve.streaming.merge_stream import StreamedLogTable, start_merge_stream
from rows import VALID

T0 = datetime(2024, 3, 1, 12)


def _rec(log_id, **changes):
    return json.dumps(VALID | {"log_id": log_id} | changes)


# Each part lands after the one before; f3 arrived hours before f2 but lands after it.
FILES = {"f1": T0, "f2": T0 + timedelta(hours=9), "f3": T0 + timedelta(hours=1)}
PARTS = [
    [("f1", 1, _rec("a", action="old")), ("f1", 2, "#not json"), ("f1", 3, _rec(None)), ("f1", 4, _rec("x", user_id=None))],
    [("f2", 1, _rec("a", action="new", region=None)), ("f2", 2, f"[{_rec('b', action='first')},{_rec('b', action='last')}]")],
    [("f3", 1, _rec("a", action="late")), ("f3", 2, _rec("c")), ("f1", 3, _rec(None)), ("f1", 2, "#not json"), ("f3", 3, _rec(None))],
]
WANT = sorted([("a", "new", None), ("b", "last", "IN"), ("c", "login", "IN"), (None, "login", "IN"), (None, "login", "IN")], key=str)


def _part(spark, n):
    rows = [(f, line, FILES[f], body) for f, line, body in PARTS[n]]
    return spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, body string")


def _state(table):
    rows = sorted(((r["log_id"], r["action"], r["region"]) for r in table.read().collect()), key=str)
    return rows, table.quarantine().count(), table.rejected().count()


def test_restarted_stream_keeps_the_newest_version(spark, tmp_dir):
    """The stream ends and starts again with each part that lands."""
    table = StreamedLogTable(spark, f"{tmp_dir}/logs", buckets=3)
    for n in range(len(PARTS)):
        _part(spark, n).coalesce(1).write.parquet(f"{tmp_dir}/landing/part-{n}")
        start_merge_stream(cs.read_landing(spark, f"{tmp_dir}/landing/*"), table).awaitTermination()
    assert _state(table) == (WANT, 1, 1)
    # The last batch once more, as after a stop before its progress was noted.
    fresh = _part(spark, 2).where("file_name = 'f3'")
    table.merge(fresh, table.batches()[-1])
    assert _state(table) == (WANT, 1, 1)
