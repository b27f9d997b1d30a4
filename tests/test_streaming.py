"""Streaming clean-log changelog over small landed files. All lines are made
up for the tests, including the malformed one."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logsieve.operators.quality import clean_records
from logsieve.sources.landed import parse_landed_lines
from logsieve.streaming import clean_stream as cs

T0 = datetime(2024, 3, 1, 12, 0, 0)


def _rec(log_id, ts="2024-03-01T10:00:00Z", action="view", status="success", user="u1"):
    return json.dumps({"log_id": log_id, "timestamp": ts, "user_id": user, "action": action, "status": status,
                       "ip_address": "10.0.0.1", "region": "IN", "version": "v1.0"})


BATCHES = [
    [("f1", 1, _rec("a")), ("f1", 2, _rec("b", status="failed")), ("f1", 3, "#not json"), ("f1", 4, "")],
    # f1 delivered again (same lines, same arrival time) plus a new file
    [("f1", 1, _rec("a")), ("f1", 2, _rec("b", status="failed")), ("f2", 1, _rec(None, action="login")),
     ("f2", 2, "[" + _rec("c") + "," + _rec("d", ts="2024-02-20T10:00:00Z") + "]")],
    # key a arrives again in another file: it is no longer clean
    [("f3", 1, _rec("a", user="u2")), ("f3", 2, _rec("e", action="click"))],
]


def _land(spark, landing):
    for i, batch in enumerate(BATCHES):
        arrival = {"f1": T0, "f2": T0 + timedelta(minutes=5), "f3": T0 + timedelta(minutes=10)}
        rows = [(f, n, arrival[f], body) for f, n, body in batch]
        df = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, body string")
        df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/part-{i:04d}")


def _expected(spark, landing):
    lines = spark.read.parquet(f"{landing}/*").dropDuplicates(["file_name", "line_no"])
    records = parse_landed_lines(lines).select("log_id", "timestamp", "user_id", "action", "status", "ip_address", "region", "version")
    return clean_records(records)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stream_matches_batch_definition_and_running_counts(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    _land(spark, landing)
    paths = cs.StreamPaths(f"{tmp_dir}/out")
    lines = cs.read_landing(spark, f"{landing}/*", files_per_trigger=1)
    cs.start_clean_stream(lines, paths).awaitTermination()
    cs.start_quarantine_stream(lines, paths).awaitTermination()
    got = cs.current_clean(spark, paths)
    assert _rows(got) == _rows(_expected(spark, landing))
    assert sorted(r.log_id or "-" for r in got.collect()) == ["-", "b", "c", "d", "e"]
    # the changelog holds a +1 and a later -1 for key a
    signs = [r.sign for r in spark.read.parquet(paths.changelog).where(F.col("log_id") == "a").collect()]
    assert sorted(signs) == [-1, 1]
    quarantined = spark.read.parquet(paths.quarantine).collect()
    assert [(r.file_name, r.line_no) for r in quarantined] == [("f1", 3)]
    for q in cs.start_running_counts(spark, paths):
        q.awaitTermination()
    assert tuple(cs.current_summary(spark, paths).first()) == (5, 1)
    counts = {(str(r.date), r.action): r.action_count for r in cs.current_action_counts(spark, paths).collect()}
    assert counts == {("2024-03-01", "view"): 2, ("2024-03-01", "login"): 1, ("2024-02-20", "view"): 1,
                      ("2024-03-01", "click"): 1}


def test_restart_resumes_without_doubling(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    staged = f"{tmp_dir}/staged"
    _land(spark, staged)
    paths = cs.StreamPaths(f"{tmp_dir}/out")

    def arrive(i):
        spark.read.parquet(f"{staged}/part-{i:04d}").coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/part-{i:04d}"
        )

    arrive(0)
    cs.start_clean_stream(cs.read_landing(spark, f"{landing}/*"), paths).awaitTermination()
    assert sorted(r[0] for r in _rows(cs.current_clean(spark, paths))) == ["a", "b"]
    # More files land; the restarted job picks up after its last committed batch.
    arrive(1)
    arrive(2)
    cs.start_clean_stream(cs.read_landing(spark, f"{landing}/*"), paths).awaitTermination()
    assert _rows(cs.current_clean(spark, paths)) == _rows(_expected(spark, staged))
    # Running again with nothing new changes nothing.
    cs.start_clean_stream(cs.read_landing(spark, f"{landing}/*"), paths).awaitTermination()
    assert _rows(cs.current_clean(spark, paths)) == _rows(_expected(spark, staged))


def test_late_records(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    _land(spark, landing)
    paths = cs.StreamPaths(f"{tmp_dir}/out")
    cs.start_late_rows_stream(cs.read_landing(spark, f"{landing}/*"), paths).awaitTermination()
    late = spark.read.parquet(paths.late_rows).collect()
    assert [(r.log_id, r.lateness_seconds) for r in late] == [("d", 10 * 86400 + 2 * 3600 + 300)]


def test_late_files_and_repeated_keys_give_the_batch_result(spark, tmp_dir):
    """Files arrive out of order, one hours late; keys come back in later batches in every combination."""
    landing = f"{tmp_dir}/landing"
    batches = [
        ["once", "twice", "thrice", "pair", "pair", None, "bad"],
        ["twice", "thrice", "pair", None, "later"],
        ["thrice", "pair", "late", "later", "later"],
    ]
    for i, keys in enumerate(batches):
        arrival = T0 - timedelta(hours=9 * i)
        rows = [(f"f{i}", n, arrival, _rec(k, status="?" if k == "bad" else "success")) for n, k in enumerate(keys)]
        df = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, body string")
        df.coalesce(1).write.parquet(f"{landing}/part-{i:04d}")
    paths = cs.StreamPaths(f"{tmp_dir}/out")
    assert cs.current_clean(spark, paths).count() == 0
    cs.start_clean_stream(cs.read_landing(spark, f"{landing}/*", files_per_trigger=1), paths).awaitTermination()
    assert _rows(cs.current_clean(spark, paths)) == _rows(_expected(spark, landing))
    signs = {}
    for r in cs.read_changelog(spark, paths).collect():
        signs.setdefault(r.log_id, []).append(r.sign)
    assert {k: sorted(v) for k, v in signs.items()} == {
        "once": [1], "twice": [-1, 1], "thrice": [-1, 1], None: [1], "later": [-1, 1], "late": [1],
    }
