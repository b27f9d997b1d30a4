"""Hot keys under the plan used for large data: no broadcasts, and adaptive
execution allowed to split skewed partitions. Results must stay exact."""

import collections
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logsieve.operators import graph, merge, quality, reports
from logsieve.operators.quality import parse_time_column
from logsieve.plans.clean_job import run_clean_job
from rows import frame, record

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
LARGE_DATA_PLAN = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def large_plan(spark):
    old = {k: spark.conf.get(k, None) for k in LARGE_DATA_PLAN}
    for k, v in LARGE_DATA_PLAN.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture()
def many_partitions(large_plan):
    """Shuffled rows stay in as many partitions as they were dealt to."""
    large_plan.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield large_plan
    large_plan.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _rows(n=6000):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            key = "hot"
        elif i % 11 == 0:
            key = None
        else:
            key = f"k{i}"
        user = "user_1" if i % 2 == 0 else f"u{i % 50}"
        rows.append(record(log_id=key, user_id=user, ip_address=f"10.0.{i % 7}.{i % 13}"))
    return rows


def test_hot_key_cleaning_is_exact(large_plan):
    spark = large_plan
    rows = _rows()
    df = frame(spark, rows).repartition(16)
    keys = collections.Counter(r[0] for r in rows if r[0] is not None)
    expected = {r for r in rows if r[0] is None or keys[r[0]] == 1}
    got = {tuple(r[:1]) + (r[1].strftime("%Y-%m-%dT%H:%M:%SZ"),) + tuple(r[2:]) for r in quality.clean_records(df, AS_OF).collect()}
    assert got == expected
    assert quality.rule_failures(df, "duplicate_log_id", AS_OF).count() == keys["hot"]
    counts = {r.user_id: r.activity_count for r in reports.top_active_users(quality.clean_records(df, AS_OF)).collect()}
    assert counts == dict(collections.Counter(r[2] for r in expected))


def test_upsert_into_target_with_hot_key(large_plan):
    spark = large_plan
    target = parse_time_column(frame(spark, _rows(3000))).repartition(8)
    source = parse_time_column(frame(spark, [record(log_id="k1", user_id="new"), record(log_id="fresh")]))
    out = merge.merge_upsert(target, source)
    rows = out.collect()
    assert len(rows) == 3000 + 1
    assert sum(1 for r in rows if r.log_id == "hot") == 1000
    assert [r.user_id for r in rows if r.log_id == "k1"] == ["new"]


def _spans(df, place):
    """Per place, the number of rows and the width of the range of ``n`` they come from."""
    n = F.regexp_extract("log_id", "([0-9]+)$", 1).cast("int")
    return [tuple(r) for r in df.groupBy(place).agg(F.count("*"), F.max(n) - F.min(n) + 1).drop("place").collect()]


def test_rows_with_a_key_of_their_own_are_judged_where_they_lie(many_partitions, tmp_dir):
    rows = [record(log_id=f"k{i}", status=["success", "odd"][i % 5 == 0]) for i in range(2000)]
    twice = [record(log_id=f"twice{i % 10}", user_id=f"u{i}") for i in range(20)]
    keyless = [record(log_id=None, user_id=f"u{i % 3}") for i in range(9)]
    run = run_clean_job(many_partitions, frame(many_partitions, rows + twice + keyless), f"{tmp_dir}/clean", AS_OF)
    alone = run.annotated.where("log_id like 'k%'")
    assert all(count == width for count, width in _spans(alone, F.input_file_name().alias("place")))
    failed = {r.log_id: r.violations for r in run.annotated.collect() if r.violations}
    assert failed == {f"k{i}": ["invalid_status"] for i in range(0, 2000, 5)} | {f"twice{i}": ["duplicate_log_id"] for i in range(10)}
    assert run.clean.count() == run.counts.first().clean_count == 1600 + 3


def test_upsert_leaves_source_rows_where_they_lie(many_partitions):
    target = parse_time_column(frame(many_partitions, [record(log_id=f"k{i}") for i in range(500, 3000)] + [record(log_id=None)]))
    source = parse_time_column(frame(many_partitions, [record(log_id=f"k{i}", user_id="new") for i in range(2000)]))
    out = merge.merge_upsert(target, source)
    assert out.count() == 3000 + 1
    assert all(count == width for count, width in _spans(out.where("user_id = 'new'"), F.spark_partition_id().alias("place")))


def test_a_giant_group_is_connected_and_dealt_to_many_tasks(large_plan):
    """Two thirds of the nodes hang on node 0, the others form pairs; one chain is long."""
    star = [(0, i) for i in range(1, 4000)]
    pairs = [(i, i + 1) for i in range(10_000, 12_000, 2)]
    chain = [(i, i + 1) for i in range(20_000, 20_040)]
    links = star + pairs + chain
    edges = large_plan.createDataFrame(links + [(b, a) for a, b in links], "src long, dst long")
    nodes = edges.select(edges.src.alias("node")).distinct()
    labels = {r["node"]: r["label"] for r in graph.connected_components(nodes, edges).collect()}
    want = {b: a for a, b in star + pairs} | {a: a for a, _ in pairs} | {0: 0} | dict.fromkeys(range(20_000, 20_041), 20_000)
    assert labels == want
