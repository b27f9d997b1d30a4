"""Partitioned Parquet, snapshot table and published-table round trips."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from logsieve import jobs
from logsieve.operators.layout import cluster_by_user
from logsieve.operators.quality import parse_time_column
from logsieve.schema import CLEAN_SCHEMA
from logsieve.sources import files
from logsieve.sources.snapshots import SnapshotError, SnapshotTable
from logsieve.sources.tables import TableStore
from rows import frame, record


def _clean(spark, n=40):
    rows = [record(log_id=f"l{i}", user_id=f"u{i % 5}", region=[None, "IN", "US", "EU"][i % 4]) for i in range(n)]
    return parse_time_column(frame(spark, rows))


def test_partitioned_round_trip_keeps_null_region(spark, tmp_dir):
    df = _clean(spark)
    path = f"{tmp_dir}/clean"
    files.write_partitioned(df, path)
    back = files.read_partitioned(spark, path, df.schema)
    assert back.columns[-1] == "region"
    assert sorted(map(tuple, back.select(*df.columns).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.where("region IS NULL").count() == 10
    assert any("__HIVE_DEFAULT_PARTITION__" in d for d in os.listdir(path))
    files.write_partitioned(df.limit(3), path)
    assert files.read_partitioned(spark, path, df.schema).count() == 3


def test_empty_write_reads_back_empty_with_schema(spark, tmp_dir):
    df = spark.createDataFrame([], CLEAN_SCHEMA)
    files.write_partitioned(df, f"{tmp_dir}/e")
    back = files.read_partitioned(spark, f"{tmp_dir}/e")
    assert back.count() == 0 and set(back.columns) == set(CLEAN_SCHEMA.fieldNames())


def test_region_read_prunes_partitions(spark, tmp_dir):
    df = _clean(spark)
    files.write_partitioned(df, f"{tmp_dir}/p")
    one = files.read_partition(spark, f"{tmp_dir}/p", "IN", df.schema)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(region" in plan and "= IN)" in plan
    assert one.count() == 10


def test_clustered_files_are_sorted_by_user(spark, tmp_dir):
    df = _clean(spark, 200)
    files.write_partitioned(cluster_by_user(df, 4), f"{tmp_dir}/c")
    part_files = glob.glob(f"{tmp_dir}/c/*/*.parquet")
    assert part_files
    for f in part_files:
        users = pq.ParquetFile(f).read(columns=["user_id"]).column("user_id").to_pylist()
        assert users == sorted(users)
    # Rows of one user within one region lie in one file here (no hot user).
    seen = {}
    for f in part_files:
        region = os.path.basename(os.path.dirname(f))
        for u in set(pq.ParquetFile(f).read(columns=["user_id"]).column("user_id").to_pylist()):
            seen.setdefault((region, u), set()).add(f)
    assert all(len(v) == 1 for v in seen.values())


def test_snapshot_table_overwrite_evolve_and_incomplete_write(spark, tmp_dir):
    from pyspark.sql import functions as F

    t = SnapshotTable(spark, f"{tmp_dir}/t")
    with pytest.raises(SnapshotError):
        t.read()
    first = _clean(spark, 10)
    t.overwrite(first)
    with pytest.raises(SnapshotError):
        t.overwrite(first.withColumn("extra", F.lit("x")))
    t.overwrite(first.limit(4).withColumn("extra", F.lit("x")), evolve=True)
    assert t.read().columns == first.columns + ["extra"] and t.read().count() == 4
    # A write that stopped part way (no _SUCCESS marker) is ignored.
    os.makedirs(f"{tmp_dir}/t/v=7")
    first.limit(1).toPandas().to_parquet(f"{tmp_dir}/t/v=7/part-0.parquet")
    assert t.read().count() == 4
    assert t.versions() == [0, 1]


def test_table_store_replace_twice_keeps_one_copy_and_views_follow(spark, tmp_dir):
    store = TableStore(spark, database="logsieve_test_store", location=f"{tmp_dir}/tables")
    df = _clean(spark, 12)
    store.replace("clean_logs", df)
    views = store.create_views("clean_logs")
    assert store.replace("clean_logs", df).count() == 12
    assert views["region_in_view"].count() == 3
    store.replace("clean_logs", df.limit(0))
    assert spark.table("region_in_view").count() == 0
    s1 = store.append_for_run("log_summary_table", spark.createDataFrame([(5, 1)], "total_logs long, failed_logs long"), "r1")
    assert [tuple(r) for r in s1.collect()] == [(5, 1)]
    store.append_for_run("log_summary_table", spark.createDataFrame([(6, 2)], "total_logs long, failed_logs long"), "r1")
    store.append_for_run("log_summary_table", spark.createDataFrame([(7, 3)], "total_logs long, failed_logs long"), "r2")
    assert sorted(tuple(r) for r in store.read("log_summary_table").collect()) == [(6, 2, "r1"), (7, 3, "r2")]


def test_clustered_write_spreads_a_hot_user_over_sorted_files(spark, tmp_dir):
    rows = [record(log_id=f"h{i}", user_id="hot" if i % 5 else f"u{i % 40:02d}", region="IN") for i in range(2000)]
    df = parse_time_column(frame(spark, rows))
    files.write_partitioned(cluster_by_user(df, 8), f"{tmp_dir}/hot")
    part_files = glob.glob(f"{tmp_dir}/hot/*/*.parquet")
    with_hot = 0
    for f in part_files:
        users = pq.ParquetFile(f).read(columns=["user_id"]).column("user_id").to_pylist()
        assert users == sorted(users)
        with_hot += "hot" in users
    assert with_hot >= 4
    back = files.read_partitioned(spark, f"{tmp_dir}/hot", df.schema)
    assert back.count() == 2000


def test_summary_table_grows_by_one_row_per_run(spark, tmp_dir, data_root):
    """Also when a new catalog meets the folder that earlier runs have filled."""
    data = f"{data_root}/sf0.001"
    store = TableStore(spark, database="summary_runs", location=f"{tmp_dir}/published")
    first = jobs.log_summary(spark, data, run_id="monday", store=store).collect()
    assert jobs.log_summary(spark, data, run_id="tuesday", store=store).collect() == first
    jobs.log_summary(spark, data, run_id="tuesday", store=store)
    assert store.read("log_summary_table").count() == 2
    later = TableStore(spark, database="summary_runs_later", location=f"{tmp_dir}/published")
    jobs.log_summary(spark, data, run_id="wednesday", store=later)
    assert later.read("log_summary_table").count() == 3
