"""Each quality rule on a few offending rows mixed with valid ones."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logsieve.functions.columns import event_time
from logsieve.operators.quality import annotate, rule_failures
from rows import frame, record

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# (rule, changes to a valid record that must be flagged, changes that must not)
CASES = [
    ("null_user_id", [dict(user_id=None)], [dict(user_id=""), dict(user_id="  ")]),
    ("null_status", [dict(status=None)], [dict(status=""), dict(status="unknown")]),
    (
        "invalid_status",
        [dict(status="unknown"), dict(status="SUCCESS"), dict(status=" success"), dict(status="failed\n"), dict(status="")],
        [dict(status=None), dict(status="failed")],
    ),
    (
        "invalid_timestamp",
        [
            dict(timestamp="invalid"),
            dict(timestamp=None),
            dict(timestamp="2024-02-30T10:00:00Z"),
            dict(timestamp="2024-03-01 10:00:00"),
            dict(timestamp="2024-03-01T10:00:00.123Z"),
            dict(timestamp="2024-03-01T10:00:00+05:30"),
            dict(timestamp=" 2024-03-01T10:00:00Z"),
            dict(timestamp="1709287200"),
            dict(timestamp="2024-13-01T10:00:00Z"),
            dict(timestamp=""),
        ],
        [dict(timestamp="2024-03-01t10:00:00z"), dict(timestamp="2999-01-01T00:00:00Z")],
    ),
    (
        "missing_ip",
        [dict(ip_address=None), dict(ip_address=""), dict(ip_address=" ")],
        [dict(ip_address="not-an-ip"), dict(ip_address="\t"), dict(ip_address="\u00a0")],
    ),
    (
        "invalid_region",
        [dict(region="XX"), dict(region="in"), dict(region="EU "), dict(region="")],
        [dict(region=None), dict(region="AU")],
    ),
    (
        "empty_action",
        [dict(action=None), dict(action=""), dict(action="  ")],
        [dict(action="\t"), dict(action="view\u200b"), dict(action="Login")],
    ),
    (
        "invalid_version",
        [dict(version="vX"), dict(version="v1.2.3"), dict(version="V2.1"), dict(version="1.0"), dict(version="v 3.0"),
         dict(version="v\uff11.0"), dict(version=""), dict(version="v1.0\n\n"), dict(version="v1.0\r")],
        [dict(version=None), dict(version="v10.25"), dict(version="v1.0\n")],
    ),
    (
        "future_timestamp",
        [dict(timestamp="2025-01-01T00:00:01Z"), dict(timestamp="2999-01-01T00:00:00Z")],
        [dict(timestamp="2025-01-01T00:00:00Z"), dict(timestamp="invalid"), dict(timestamp=None)],
    ),
]


@pytest.mark.parametrize("rule,bad,good", CASES, ids=[c[0] for c in CASES])
def test_rule_flags_exactly_the_offending_rows(spark, rule, bad, good):
    rows = [record(log_id=f"b{i}", **c) for i, c in enumerate(bad)]
    rows += [record(log_id=f"g{i}", **c) for i, c in enumerate(good)]
    rows.append(record(log_id="plain"))
    df = frame(spark, rows)
    flagged = sorted(r.log_id for r in rule_failures(df, rule, AS_OF).collect())
    assert flagged == sorted(f"b{i}" for i in range(len(bad)))
    tagged = {r.log_id: r.violations for r in annotate(df, AS_OF).collect()}
    assert sorted(k for k, v in tagged.items() if rule in v) == flagged


def test_duplicate_key_flags_every_copy_and_never_null_keys(spark):
    rows = [record(log_id="a"), record(log_id="a"), record(log_id="b", user_id="u2"), record(log_id="b"),
            record(log_id=None), record(log_id=None), record(log_id="c"), record(log_id="A")]
    df = frame(spark, rows)
    out = rule_failures(df, "duplicate_log_id", AS_OF).collect()
    assert sorted(r.log_id for r in out) == ["a", "a", "b", "b"]
    assert out[0].__fields__ == list(df.columns)


def test_annotate_lists_rules_in_fixed_order_and_empty_for_clean(spark):
    df = frame(spark, [record(status="unknown", timestamp="invalid", version="vX"), record(log_id="ok")])
    got = {r.log_id: r.violations for r in annotate(df, AS_OF).collect()}
    assert got["log_1"] == ["invalid_status", "invalid_timestamp", "invalid_version"]
    assert got["ok"] == []


def test_rules_read_columns_by_name_in_any_order(spark):
    rows = [record(user_id=None), record(log_id="x")]
    df = frame(spark, rows)
    shuffled = df.select(*reversed(df.columns))
    a = sorted(tuple(r) for r in rule_failures(df, "null_user_id", AS_OF).select(*df.columns).collect())
    b = sorted(tuple(r) for r in rule_failures(shuffled, "null_user_id", AS_OF).select(*df.columns).collect())
    assert a == b and len(a) == 1
    assert rule_failures(shuffled, "null_user_id", AS_OF).columns == shuffled.columns


def test_time_rules_accept_parsed_timestamps(spark):
    from logsieve.operators.quality import parse_time_column

    df = frame(spark, [record(timestamp="invalid"), record(log_id="f", timestamp="2026-01-01T00:00:00Z"), record(log_id="ok")])
    parsed = parse_time_column(df)
    assert parsed.schema["timestamp"].dataType.typeName() == "timestamp"
    again = parse_time_column(parsed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, parsed.collect()))
    got = {r.log_id: r.violations for r in annotate(parsed, AS_OF).collect()}
    assert got == {"log_1": ["invalid_timestamp"], "f": ["future_timestamp"], "ok": []}
    assert parsed.where(F.col("log_id") == "ok").first().timestamp.isoformat().startswith("2024-03-01T10:00")


def test_a_signed_year_is_no_valid_time(spark):
    for text in ("-2024-03-01T10:00:00Z", "+12024-03-01T10:00:00Z", "-024-03-01T10:00:00Z"):
        df = spark.createDataFrame([(text,)], "t string")
        assert df.select(event_time(F.col("t"))).first()[0] is None
