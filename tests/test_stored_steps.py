"""Jobs whose steps read the same rows several times prepare them once, and deal busy groups to several tasks."""

import glob
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logsieve import jobs
from logsieve.operators import graph
from logsieve.plans import repair
from logsieve.plans.ingest import LandedLogTable
from rows import frame, record


@pytest.fixture()
def small_partitions(spark):
    changes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in changes}
    for k, v in changes.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_lines_of_one_arrival_date_are_noted_by_several_tasks(spark, tmp_dir, small_partitions):
    rows = [(f"file-{i % 50}", i, datetime(2024, 3, 1, 12), "{}") for i in range(4000)]
    table = LandedLogTable(spark, f"{tmp_dir}/logs")
    table.load(spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, body string"))
    assert len(glob.glob(f"{tmp_dir}/logs/loaded/run=*/arrival_date=*/*.parquet")) > 1
    assert table.loaded().count() == 4000


def test_risk_model_reads_stored_clean_rows(spark, tmp_dir):
    times = [f"2024-03-01T{i // 60:02d}:{i % 60:02d}:00Z" for i in range(200)]
    rows = [record(log_id=f"r{i}", timestamp=t, status=["success", "failed"][i % 3 == 0], action=f"a{i % 2}") for i, t in enumerate(times)]
    frame(spark, rows).write.parquet(f"{tmp_dir}/app_logs.parquet")
    scored = jobs.failure_risk_model(spark, tmp_dir)
    assert scored.count() > 0 and not any("app_logs" in f for f in scored.inputFiles())


def test_rows_are_repaired_once(spark, tmp_dir, monkeypatch):
    judged, annotate = [], repair.annotate
    monkeypatch.setattr(repair, "annotate", lambda df, as_of: judged.append(df) or annotate(df, as_of))
    rows = [record(log_id="a", status=" Success"), record(log_id="b", timestamp="2024-03-01 10:00:00+01:00"), record(log_id="c")]
    rescued, _ = repair.run_repair(spark, frame(spark, rows), f"{tmp_dir}/out")
    assert {r["log_id"] for r in rescued.collect()} == {"a", "b"}
    assert judged[1].inputFiles()


def test_address_groups_read_the_clean_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(address):
        read.add(1)
        return address

    rows = frame(spark, [record(log_id=f"g{i}", user_id=f"u{i}", ip_address=f"10.0.0.{i // 2}") for i in range(40)])
    groups = graph.shared_address_groups(rows.withColumn("ip_address", counted("ip_address"))).collect()
    assert len(groups) == 40 and {r["group_size"] for r in groups} == {2}
    assert read.value == 40
