"""Parsing landed JSON lines. Bodies are made up for the tests, including the
deliberately broken ones."""

from datetime import datetime

from logsieve.sources import landed

LINES = [
    ("f1", 1, '{"log_id":"a","timestamp":"2024-03-01T10:00:00Z","version":1.2,"meta":{"k":1}}'),
    ("f1", 2, '[{"log_id":"b"},{"log_id":"c","action":"tab\\there"}]'),
    ("f1", 3, ""),
    ("f1", 4, "#not json"),
    ("f1", 5, '{"log_id":"d","timesta'),
    ("f1", 6, "[1,2]"),
    ("f1", 7, '{"version":"v1.0","log_id":null,"session":"s"}'),
    ("f1", 8, "[]"),
    ("f1", 9, '{"log_id":"x"}]'),
    ("f1", 10, '{"log_id":"x"}] junk'),
    ("f1", 11, '[{"log_id":"x"}]] x'),
    ("f1", 12, '{"log_id":NaN}'),
    ("f1", 13, '{"log_id":"x"},{"log_id":"y"}'),
]


def _lines(spark, rows=LINES):
    t = datetime(2024, 3, 1, 12, 0, 0)
    return spark.createDataFrame([(f, n, t, b) for f, n, b in rows], "file_name string, line_no long, received_at timestamp, body string")


def test_records_quarantine_and_law(spark):
    lines = _lines(spark)
    recs = landed.parse_landed_lines(lines)
    got = {(r.line_no, r.log_id): r for r in recs.collect()}
    assert set(got) == {(1, "a"), (2, "b"), (2, "c"), (7, None)}
    assert got[(1, "a")].version == "1.2" and got[(2, "c")].action == "tab\there"
    bad = sorted(r.line_no for r in landed.quarantine_lines(lines).collect())
    assert bad == [4, 5, 6, *range(8, 14)]
    # Every non-empty line either yields records or is quarantined, never both.
    assert set(bad).isdisjoint({n for n, _ in got}) and set(bad) | {n for n, _ in got} == {1, 2, *range(4, 14)}


def test_key_coverage_counts_records_per_top_level_key(spark):
    cov = {r.key_name: (r.records, r.in_schema) for r in landed.json_key_coverage(_lines(spark)).collect()}
    assert cov["log_id"] == (4, True)
    assert cov["meta"] == (1, False) and cov["session"] == (1, False)
    assert "k" not in cov


def test_whole_file_json_reads(spark, tmp_dir):
    from logsieve.sources.logs import read_json_logs_files

    # Made-up export files: an array, a single object, JSON Lines and a truncated array.
    docs = {
        "array.json": '[{"log_id":"a","user_id":"u1"},\n {"log_id":"b","version":"v1.0"}]',
        "object.json": '{\n "log_id": "c",\n "status": "failed"\n}',
    }
    for name, text in docs.items():
        with open(f"{tmp_dir}/{name}", "w") as f:
            f.write(text)
    got = sorted((r.log_id, r.user_id, r.status) for r in read_json_logs_files(spark, tmp_dir).collect())
    assert got == [("a", "u1", None), ("b", None, None), ("c", None, "failed")]
    lines_dir = f"{tmp_dir}/lines"
    import os

    os.makedirs(lines_dir)
    with open(f"{lines_dir}/x.jsonl", "w") as f:
        f.write('{"log_id":"l1"}\n{"log_id":"l2"}\n')
    assert [r.log_id for r in read_json_logs_files(spark, lines_dir).collect()] == ["l1"]
    assert sorted(r.log_id for r in read_json_logs_files(spark, lines_dir, multi_line=False).collect()) == ["l1", "l2"]
    bad_dir = f"{tmp_dir}/bad"
    os.makedirs(bad_dir)
    with open(f"{bad_dir}/t.json", "w") as f:
        f.write('[{"log_id":"t1"}, {"log_id":')
    rows = read_json_logs_files(spark, bad_dir, corrupt_column="_corrupt").collect()
    assert len(rows) == 1 and rows[0].log_id is None and rows[0]._corrupt is not None


def test_reading_with_a_corrupt_column_leaves_the_log_schema_alone(spark, tmp_dir):
    from logsieve.schema import LOG_COLUMNS, LOG_SCHEMA
    from logsieve.sources.logs import read_json_logs_files

    with open(f"{tmp_dir}/one.json", "w") as f:
        f.write('{"log_id":"a"}')
    read_json_logs_files(spark, tmp_dir, corrupt_column="_corrupt").collect()
    assert tuple(LOG_SCHEMA.fieldNames()) == LOG_COLUMNS


def test_only_whole_json_records_are_read(spark):
    # Bodies made up for the test, most of them damaged on purpose.
    good = {'{"log_id":"a"}': 1, '[{"log_id":"a"},{"log_id":"b"}]': 2, ' {"log_id":null} ': 1, "{}": 1}
    bad = [
        '{"log_id":"a"} tail', '{"log_id":"a"}{"log_id":"b"}', '{"log_id":"a"},{"log_id":"b"}', "{'log_id':'a'}",
        '["{\\"log_id\\":\\"a\\"}"]', '[{"log_id":"a"},"{}"]', '[{"log_id":"a"}] tail', "[]", "[null]", "null", "5",
    ]
    rows = [(body, i) for i, body in enumerate([*good, *bad])]
    lines = spark.createDataFrame(rows, "body string, line_no long").selectExpr(
        "'f' as file_name", "line_no", "timestamp'2024-03-01 00:00:00' as received_at", "body"
    )
    counts = {r["line_no"]: r["count"] for r in landed.parse_landed_lines(lines).groupBy("line_no").count().collect()}
    assert counts == dict(enumerate(good.values()))
    assert {r["body"] for r in landed.quarantine_lines(lines).collect()} == set(bad)
