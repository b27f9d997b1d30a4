"""Shape of the physical plans: one scan for all rules, no Python in batch jobs."""

from logsieve import jobs
from logsieve.operators.quality import annotate, clean_records
from logsieve.operators.reports import report_suite
from logsieve.sources.logs import read_logs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_and_clean_split_need_no_python_and_prune_columns(spark, data_root):
    df = read_logs(spark, f"{data_root}/sf0.001/app_logs.parquet")
    for q in (annotate(df), clean_records(df), report_suite(clean_records(df))):
        plan = _plan(q)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The key-count side of the uniqueness rule reads only the key column.
    assert "ReadSchema: struct<log_id:string>" in _plan(annotate(df))


def test_report_suite_is_one_aggregation_over_one_scan(spark, data_root):
    df = read_logs(spark, f"{data_root}/sf0.001/app_logs.parquet")
    plan = report_suite(clean_records(df)).select("report")
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Expand") == 1


def test_null_keys_are_spread_in_the_key_count_join(spark, data_root):
    """Without broadcasts, the key-count join must use (log_id, spread) on both sides."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = read_logs(spark, f"{data_root}/sf0.001/app_logs.parquet")
        plan = _plan(annotate(df))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    join = [line for line in plan.split("\n") if "SortMergeJoin" in line][0]
    assert join.count("__spread") == 2, join


def test_comparing_snapshots_reads_each_table_twice(spark, data_root):
    """Once for the rows and once, the key alone, to count keys."""
    plan = _plan(jobs.snapshot_diff(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == 4 and plan.count("ReadSchema: struct<log_id:string>") == 2
