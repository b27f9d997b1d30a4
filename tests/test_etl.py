"""The whole batch job: every side output, and a rerun after a stop."""

import os
import uuid

import pytest

from compare import duckdb_rows, spark_rows
from logsieve import jobs
from logsieve import jobs_sql as sql
from logsieve.plans.etl import STEPS, EtlConfig, run_etl_job
from logsieve.sources.snapshots import SnapshotTable


class _Stop(RuntimeError):
    pass


def test_side_outputs_and_rerun(spark, data_root, tmp_dir):
    data = f"{data_root}/sf0.001"
    config = EtlConfig(output_dir=f"{tmp_dir}/out", database=f"etl_test_{uuid.uuid4().hex[:8]}")
    raw, mod = jobs.raw_logs(spark, data), jobs.modified_logs(spark, data)
    seen = []

    def stop_after_summary(step):
        seen.append(step)
        if step == "summary":
            raise _Stop(step)

    with pytest.raises(_Stop):
        run_etl_job(spark, raw, mod, config, on_step=stop_after_summary)
    assert seen == list(STEPS[: STEPS.index("summary") + 1])
    merged = run_etl_job(spark, raw, mod, config)

    _, want_merged = duckdb_rows(sql.MERGE_UPSERT, data)
    assert spark_rows(merged) == want_merged
    db = config.database
    _, want_clean = duckdb_rows(sql.CLEAN_RECORDS, data)
    assert spark_rows(spark.table(f"{db}.clean_logs")) == want_clean
    _, want_dirty = duckdb_rows(sql.DIRTY_LOGS_LOAD, data)
    assert spark_rows(spark.table(f"{db}.dirty_logs")) == want_dirty
    summary = spark.table(f"{db}.log_summary_table").collect()
    assert len(summary) == 1 and summary[0].run_id == "2025-01-01T00:00:00Z"
    _, want_summary = duckdb_rows(sql.LOG_SUMMARY, data)
    assert {(summary[0].total_logs, summary[0].failed_logs)} == set(want_summary)
    _, want_login = duckdb_rows(sql.VIEW_LOGIN, data)
    assert spark_rows(spark.table("login_view")) == want_login
    paths = config.paths()
    for snapshot in ("clean_raw", "clean_modified"):
        assert any(d.startswith("region=") for d in os.listdir(paths[snapshot]))
    assert spark.read.parquet(paths["reports"]).count() > 0
    assert SnapshotTable(spark, paths["table"]).read().columns[-2:] == ["event_time", "cdc_flag"]
