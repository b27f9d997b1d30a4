"""Clean/bad split, run totals, defaults and the laws tying them together."""

from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators import quality
from logsieve.schema import LOG_COLUMNS
from rows import frame, record

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Made up for the test: every record fails a rule, the first only because its key comes again.
PIPELINE_CASE = [
    ("k-70", "2024-07-02T21:15:09Z", "mara", "purchase", "failed", "10.4.0.9", "AU", "v12.3"),
    ("k-71", "2024-02-30T00:00:00Z", "odo", "search", "success", "10.4.0.10", "EU", "v2.0"),
    ("k-72", "2024-07-03T05:00:00Z", None, "view", None, "10.4.0.11", "US", "v2.0"),
    ("k-73", "2024-07-03T06:30:00Z", "ines", " ", "success", "fe80::1", "Mars", "2.0"),
    ("k-70", "2024-07-04T00:00:01Z", "mara", "click", "done", None, "AU", "v12.3"),
]
LATER = datetime(2025, 12, 1, tzinfo=timezone.utc)


def _frame(spark, rows, columns):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.createDataFrame([tuple(r[LOG_COLUMNS.index(c)] for c in columns) for r in rows], schema)


def test_pipeline_case_in_both_column_orders(spark):
    for columns in (list(LOG_COLUMNS), sorted(LOG_COLUMNS)):
        df = _frame(spark, PIPELINE_CASE, columns)
        clean = quality.clean_records(df, LATER)
        assert clean.count() == 0
        assert clean.columns == columns
        assert quality.bad_records(df, LATER).count() == 10
        counts = quality.run_counts(df, LATER).first().asDict()
        assert counts == dict(raw_count=5, with_user_count=4, bad_count=10, filled_bad_count=10, clean_count=0)


def test_identical_null_key_rows_collapse_and_differing_ones_stay(spark):
    rows = [record(log_id=None), record(log_id=None), record(log_id=None, user_id="u9")]
    clean = quality.clean_records(frame(spark, rows), AS_OF)
    assert clean.count() == 2
    assert quality.bad_records(frame(spark, rows), AS_OF).count() == 0


def test_null_region_and_version_are_clean_and_kept(spark):
    rows = [record(log_id="a", region=None), record(log_id="b", version=None), record(log_id="c", user_id="")]
    clean = quality.clean_records(frame(spark, rows), AS_OF)
    assert sorted(r.log_id for r in clean.collect()) == ["a", "b", "c"]


def test_clean_equals_except_of_union_definition(spark):
    """Single-pass split equals input EXCEPT DISTINCT the union of per-rule failures."""
    from logsieve.operators.rules import LOG_RULES

    rows = [record(log_id=f"k{i % 7}", user_id=None if i % 5 == 0 else f"u{i}", status="failed" if i % 3 else "x",
                   region=None if i % 4 == 0 else "US", timestamp="invalid" if i % 11 == 0 else "2024-03-01T10:00:00Z")
            for i in range(40)]
    rows += [record(log_id=f"solo{i}", action=" " if i == 1 else "view") for i in range(5)] + [record(log_id=None)] * 3
    df = frame(spark, rows)
    union = None
    for rule in LOG_RULES:
        part = quality.rule_failures(df, rule, AS_OF)
        union = part if union is None else union.unionByName(part)
    expected = quality.parse_time_column(df.subtract(union))
    got = quality.clean_records(df, AS_OF)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert quality.bad_records(df, AS_OF).count() == union.count()


def test_cleaning_is_idempotent_and_partitioning_does_not_matter(spark):
    rows = [record(log_id=f"id{i}", user_id=f"u{i % 3}") for i in range(30)] + [record(log_id="id1")]
    df = frame(spark, rows)
    once = quality.clean_records(df, AS_OF)
    twice = quality.clean_records(once, AS_OF)
    spread = quality.clean_records(df.repartition(7), AS_OF)

    def key(rows):
        return sorted(map(tuple, rows), key=str)

    assert key(once.collect()) == key(twice.collect()) == key(spread.collect())
    assert once.count() == 29


def test_fill_defaults_touches_only_nulls(spark):
    df = frame(spark, [(None, None, None, None, None, None, None, None), ("x", "t", "", "  ", "bad", "", "in", "vX")])
    got = sorted(map(tuple, quality.fill_defaults(df).collect()), key=str)
    assert (None, None, "UNKNOWN_USER", "unknown", "unknown", "0.0.0.0", "UNKNOWN", "v0.0") in got
    assert ("x", "t", "", "  ", "bad", "", "in", "vX") in got


def test_rule_counts_have_every_rule_and_sum_to_bad_rows(spark):
    df = frame(spark, [record(user_id=None), record(log_id="z")])
    counts = {r.rule: r.failed_rows for r in quality.rule_counts(df, AS_OF).collect()}
    assert len(counts) == 10 and counts["null_user_id"] == 1 and counts["null_status"] == 0
    assert sum(counts.values()) == quality.bad_records(df, AS_OF).count()


def test_empty_input_gives_empty_outputs_and_zero_counts(spark):
    df = frame(spark, [])
    assert quality.clean_records(df, AS_OF).count() == 0
    assert quality.run_counts(df, AS_OF).first().asDict() == dict(
        raw_count=0, with_user_count=0, bad_count=0, filled_bad_count=0, clean_count=0
    )


def test_daily_rule_counts_sum_to_rule_counts(spark):
    df = frame(spark, [record(user_id=None), record(log_id="b", timestamp="invalid", user_id=None), record(log_id="c")])
    daily = quality.daily_rule_counts(df, AS_OF)
    per_rule = daily.groupBy("rule").agg(F.sum("failed_rows").alias("n")).collect()
    assert {r.rule: r.n for r in per_rule} == {"null_user_id": 2, "invalid_timestamp": 1}
    assert daily.where(F.col("day").isNull()).count() == 2
