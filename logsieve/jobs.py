"""Ready-to-run jobs over a data folder.

Each function takes a SparkSession and a folder holding the Parquet tables
``app_logs``, ``app_logs_modified``, ``log_files`` and ``session_logs``, plus
optional parameters, and returns a DataFrame. They are thin compositions of the
operators in ``logsieve.operators`` and the plans in ``logsieve.plans``; the
operators themselves take DataFrames and can be used on any source.

Jobs that publish files or tables write below a fresh run folder inside the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import secrets
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve import schema
from logsieve.operators import breakdowns, graph, history, layout, merge, periods, profiles, quality, reports, sessions, sharing, sketches
from logsieve.operators.active_users import DailyUsers
from logsieve.operators.quality import annotate, bad_records as _bad_records
from logsieve.operators.rules import RULES_BY_NAME
from logsieve.plans.archive import write_archive
from logsieve.plans.backfill import PublishedLogs
from logsieve.plans.cdc import apply_cdc
from logsieve.plans.clean_job import run_clean_job
from logsieve.plans.daily_load import DailyLogTable
from logsieve.plans.erasure import erase_users, erasure_limits
from logsieve.plans.etl import EtlConfig, run_etl_job
from logsieve.plans.quality_gate import publish_if_good
from logsieve.plans.repair import run_repair
from logsieve.session import run_dir, shared_dir, stored, use_utc
from logsieve.sources import files, landed
from logsieve.sources.logs import LANDED_LINES, MODIFIED_LOGS, RAW_LOGS, SESSION_LOGS, read_logs, read_table, table_path
from logsieve.sources.snapshots import SnapshotTable
from logsieve.sources.tables import CLEAN_LOG_VIEWS, TableStore

AsOf = datetime | str | None


# -- inputs -------------------------------------------------------------------
def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log snapshot, eight strings per row, session set to UTC."""
    use_utc(spark)
    return read_logs(spark, table_path(data_dir, RAW_LOGS))


def modified_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later log snapshot, eight strings per row, session set to UTC."""
    use_utc(spark)
    return read_logs(spark, table_path(data_dir, MODIFIED_LOGS))


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON lines: file_name, line_no, received_at and the raw body."""
    use_utc(spark)
    return read_table(spark, data_dir, LANDED_LINES)


def clean_records(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct raw rows failing no rule, time parsed."""
    return quality.clean_records(raw_logs(spark, data_dir), as_of)


def clean_modified_records(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct rows of the later snapshot failing no rule, judged within it."""
    return quality.clean_records(modified_logs(spark, data_dir), as_of)


def clean_session_logs(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct rows of the session logs failing no rule, with their session and device."""
    use_utc(spark)
    return quality.clean_records(read_table(spark, data_dir, SESSION_LOGS), as_of)


# -- rules --------------------------------------------------------------------
def _rule(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
        return quality.rule_failures(raw_logs(spark, data_dir), RULES_BY_NAME[name], as_of)

    job.__name__ = f"dq_{name}"
    job.__doc__ = f"Raw rows failing rule {name}, unchanged, each as often as it occurs."
    return job


dq_null_user_id = _rule("null_user_id")
dq_null_status = _rule("null_status")
dq_invalid_status = _rule("invalid_status")
dq_invalid_timestamp = _rule("invalid_timestamp")
dq_missing_ip = _rule("missing_ip")
dq_invalid_region = _rule("invalid_region")
dq_duplicate_log_id = _rule("duplicate_log_id")
dq_empty_action = _rule("empty_action")
dq_invalid_version = _rule("invalid_version")
dq_future_timestamp = _rule("future_timestamp")


def dq_annotate(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every raw row, repeats kept, with the list of rules it fails (empty when clean)."""
    return annotate(raw_logs(spark, data_dir), as_of)


def bad_records(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """One row per (raw row, failed rule), time kept as text; the rejected-rows bag."""
    return _bad_records(raw_logs(spark, data_dir), as_of)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with NULL fields replaced by the fixed defaults; nothing else changes."""
    return quality.fill_defaults(raw_logs(spark, data_dir))


def drop_null_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that have a user_id (empty counts), time parsed."""
    return quality.drop_null_user_id(raw_logs(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the time text replaced by its UTC instant, NULL when invalid."""
    return quality.parse_time_column(raw_logs(spark, data_dir))


def dq_run_counts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The five totals of a cleaning run as one row: raw, with user, bad, filled bad, clean."""
    return quality.run_counts(raw_logs(spark, data_dir), as_of)


def dq_rule_counts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rows failing each rule, one row per rule, zero included."""
    return quality.rule_counts(raw_logs(spark, data_dir), as_of)


def dq_daily_rule_counts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rule failures per UTC event day (NULL for an invalid time) and rule."""
    return quality.daily_rule_counts(raw_logs(spark, data_dir), as_of)


def dq_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated log_id: rows sharing it and distinct full rows among them."""
    return quality.duplicate_groups(raw_logs(spark, data_dir))


# -- reports ------------------------------------------------------------------
def filter_region_status(
    spark: SparkSession, data_dir: str, region: str = "IN", status: str = "success", as_of: AsOf = None
) -> DataFrame:
    """Clean rows of one region with one status (by default IN and success)."""
    return reports.filter_region_status(clean_records(spark, data_dir, as_of), region, status)


def count_by_action(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean rows per action, largest first."""
    return reports.count_by_action(clean_records(spark, data_dir, as_of))


def daily_action_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean rows per UTC day and action, ordered by day then action."""
    return reports.daily_action_summary(clean_records(spark, data_dir, as_of))


def top_active_users(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean rows per user, most active first, every user."""
    return reports.top_active_users(clean_records(spark, data_dir, as_of))


def top_k_users(spark: SparkSession, data_dir: str, k: int = 10, as_of: AsOf = None) -> DataFrame:
    """The k most active users over clean rows, ranked, ties by user_id."""
    return reports.top_k_users(clean_records(spark, data_dir, as_of), k)


def version_usage_stats(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean rows per app version, largest first, NULL its own group."""
    return reports.version_usage_stats(clean_records(spark, data_dir, as_of))


def region_status_pivot(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per region, clean rows with status failed and with status success."""
    return reports.region_status_pivot(clean_records(spark, data_dir, as_of))


def region_failure_rate(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per region, clean rows, failed rows and their ratio."""
    return reports.region_failure_rate(clean_records(spark, data_dir, as_of))


def hourly_activity(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean rows per UTC hour and region."""
    return reports.hourly_activity(clean_records(spark, data_dir, as_of))


def user_daily_activity(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean rows and failed rows per user and UTC day."""
    return reports.user_daily_activity(clean_records(spark, data_dir, as_of))


def report_suite(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The six activity reports over clean rows, stacked as (report, group1, group2, count)."""
    return reports.report_suite(clean_records(spark, data_dir, as_of))


def approx_distinct_users_daily(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per UTC day: clean rows and an estimate of distinct users."""
    return sketches.approx_distinct_users_daily(clean_records(spark, data_dir, as_of))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.01, error: float = 0.001, as_of: AsOf = None
) -> DataFrame:
    """Users holding at least ``share`` of the clean rows, with their counts."""
    return sketches.heavy_users(clean_records(spark, data_dir, as_of), share, error)


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per region: users and percentiles of clean rows per user."""
    return sketches.user_activity_quantiles(clean_records(spark, data_dir, as_of))


def shared_ip_user_groups(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Groups of users linked, directly or through others, by a shared address."""
    return graph.shared_address_groups(clean_records(spark, data_dir, as_of))


# -- snapshots compared -------------------------------------------------------
def _both_clean(spark: SparkSession, data_dir: str, as_of: AsOf, keyed_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Clean rows of both snapshots, on request only those with a log_id."""
    raw, mod = raw_logs(spark, data_dir), modified_logs(spark, data_dir)
    return quality.clean_records(raw, as_of, keyed_only), quality.clean_records(mod, as_of, keyed_only)


def _both_stored(spark: SparkSession, data_dir: str, as_of: AsOf) -> tuple[DataFrame, DataFrame]:
    """Clean rows of both snapshots, written to the shared folder once.

    For jobs that read their inputs several times: each reading takes only the
    columns it needs, and a lost executor never makes the rules run again.
    """
    stored = []
    for name, df in zip(("raw", "modified"), _both_clean(spark, data_dir, as_of)):
        path = run_dir(spark, f"clean-{name}")
        df.write.parquet(path)
        stored.append(spark.read.schema(df.schema).parquet(path))
    return stored[0], stored[1]


def merge_counts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """What merging the two clean snapshots does: matched, changed, one-sided and NULL-key counts."""
    return merge.merge_counts(*_both_clean(spark, data_dir, as_of))


def snapshot_diff(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each log_id of the two clean snapshots as added, removed, changed or unchanged."""
    return merge.snapshot_diff(*_both_clean(spark, data_dir, as_of, keyed_only=True))


def changed_columns(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """For log_ids in both clean snapshots, each changed column with old and new value."""
    return merge.changed_columns(*_both_clean(spark, data_dir, as_of, keyed_only=True))


def version_transitions(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Log_ids per (old version, new version) between the two clean snapshots."""
    return merge.version_transitions(*_both_clean(spark, data_dir, as_of, keyed_only=True))


def cdc_stamp(spark: SparkSession, data_dir: str, flag: str = schema.FLAG_SOURCE, as_of: AsOf = None) -> DataFrame:
    """Clean rows with event_time = as_of and a constant cdc_flag."""
    return merge.cdc_stamp(clean_records(spark, data_dir, as_of), flag, as_of)


def merge_upsert(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Raw clean rows ('updated') upserted into modified clean rows ('inserted')."""
    raw, mod = _both_stored(spark, data_dir, as_of)
    target = merge.cdc_stamp(mod, schema.FLAG_TARGET, as_of)
    source = merge.cdc_stamp(raw, schema.FLAG_SOURCE, as_of)
    return merge.merge_upsert(target, source)


def merge_newer_wins(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Modified clean rows ('updated') upserted into raw clean rows ('inserted')."""
    raw, mod = _both_stored(spark, data_dir, as_of)
    target = merge.cdc_stamp(raw, schema.FLAG_TARGET, as_of)
    source = merge.cdc_stamp(mod, schema.FLAG_SOURCE, as_of)
    return merge.merge_upsert(target, source)


# -- layout and published files -----------------------------------------------
def salted_repartition(spark: SparkSession, data_dir: str, buckets: int = 10, as_of: AsOf = None) -> DataFrame:
    """Clean rows with a stable salt, repartitioned on (user_id, salt)."""
    return layout.salted_repartition(clean_records(spark, data_dir, as_of), buckets)


def sink_parquet_partitioned(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean rows written one folder per region, then read back."""
    out = f"{run_dir(spark, 'sink_parquet_partitioned')}/clean"
    clean = clean_records(spark, data_dir, as_of)
    files.write_partitioned(clean, out)
    return files.read_partitioned(spark, out, clean.schema)


def cluster_by_user(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean rows written clustered and sorted by user in region folders, read back."""
    out = f"{run_dir(spark, 'cluster_by_user')}/clean"
    clean = clean_records(spark, data_dir, as_of)
    files.write_partitioned(layout.cluster_by_user(clean), out)
    return files.read_partitioned(spark, out, clean.schema).select(*clean.columns)


def read_region_partition(spark: SparkSession, data_dir: str, region: str | None = "IN", as_of: AsOf = None) -> DataFrame:
    """One region's clean rows read back from the region-partitioned folder, pruning the others."""
    out = f"{run_dir(spark, 'read_region_partition')}/clean"
    clean = clean_records(spark, data_dir, as_of)
    files.write_partitioned(clean, out)
    return files.read_partition(spark, out, region, clean.schema)


def dq_clean_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, location: str | None = None) -> DataFrame:
    """Clean the raw snapshot, publish it by region clustered by user, record run counts; returns the stored rows."""
    out = location or f"{run_dir(spark, 'dq_clean_job')}/clean"
    return run_clean_job(spark, raw_logs(spark, data_dir), out, as_of).clean


# -- snapshot table -----------------------------------------------------------
def table_overwrite(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """A snapshot table holding clean raw rows, replaced by the clean modified rows; read back."""
    raw, mod = _both_clean(spark, data_dir, as_of)
    table = SnapshotTable(spark, f"{run_dir(spark, 'table_overwrite')}/logs")
    table.overwrite(raw)
    table.overwrite(mod)
    return table.read()


def table_overwrite_evolve(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The table overwritten with stamped clean modified rows, its schema widened; read back."""
    raw, mod = _both_clean(spark, data_dir, as_of)
    table = SnapshotTable(spark, f"{run_dir(spark, 'table_overwrite_evolve')}/logs")
    table.overwrite(raw)
    table.overwrite(merge.cdc_stamp(mod, schema.FLAG_TARGET, as_of), evolve=True)
    return table.read()


def table_scan_latest(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The latest complete snapshot of a table written twice; read with the declared schema."""
    raw, mod = _both_clean(spark, data_dir, as_of)
    table = SnapshotTable(spark, f"{run_dir(spark, 'table_scan_latest')}/logs")
    table.overwrite(raw)
    table.overwrite(mod)
    return table.read(mod.schema)


def cdc_apply(spark: SparkSession, data_dir: str, as_of: AsOf = None, location: str | None = None) -> DataFrame:
    """Stamp both clean snapshots, write the modified one as the table, merge the raw one in."""
    raw, mod = _both_stored(spark, data_dir, as_of)
    return apply_cdc(spark, raw, mod, location or f"{run_dir(spark, 'cdc_apply')}/logs", as_of)


# -- published tables ---------------------------------------------------------
def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, database=f"logsieve_{uuid.uuid4().hex[:10]}", location=f"{run_dir(spark, name)}/tables")


def clean_logs_load(spark: SparkSession, data_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """The clean_logs table replaced by the clean raw rows; read back."""
    return (store or _store(spark, "clean_logs_load")).replace("clean_logs", clean_records(spark, data_dir, as_of))


def dirty_logs_load(spark: SparkSession, data_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """The dirty_logs table replaced by filled rejected raw rows, time as text; read back."""
    bad = _bad_records(raw_logs(spark, data_dir), as_of).drop(quality.RULE)
    return (store or _store(spark, "dirty_logs_load")).replace("dirty_logs", quality.fill_defaults(bad))


def log_summary(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, run_id: str | None = None, store: TableStore | None = None
) -> DataFrame:
    """One (total, failed) row appended to log_summary_table for this run; returns that row.

    The table lies in ``store``, by default in the catalog database
    ``logsieve`` in the shared folder, and outlives the call: each call adds a
    row, and a repeated ``run_id`` replaces its own.
    """
    store = store or TableStore(spark, database="logsieve", location=f"{shared_dir(spark)}/published")
    clean_logs = store.replace("clean_logs", clean_records(spark, data_dir, as_of))
    return store.append_for_run("log_summary_table", reports.log_summary(clean_logs), run_id or uuid.uuid4().hex)


def _view(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
        store = _store(spark, name)
        store.replace("clean_logs", clean_records(spark, data_dir, as_of))
        return store.create_views("clean_logs")[name]

    job.__doc__ = (
        f"Clean rows through the named view {name} over a freshly loaded clean_logs table "
        f"(condition: {CLEAN_LOG_VIEWS[name]})."
    )
    return job


view_login = _view("login_view")
view_login.__name__ = "view_login"
view_region_in = _view("region_in_view")
view_region_in.__name__ = "view_region_in"
view_failed_status = _view("failed_status_view")
view_failed_status.__name__ = "view_failed_status"


# -- landed JSON lines --------------------------------------------------------
def read_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of landed JSON lines with their file, line and arrival time."""
    return landed.parse_landed_lines(landed_lines(spark, data_dir))


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty landed lines that are not a JSON object or array of objects."""
    return landed.quarantine_lines(landed_lines(spark, data_dir))


def json_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level key in landed records: how many records carry it, and whether the schema knows it."""
    return landed.json_key_coverage(landed_lines(spark, data_dir))


# -- whole job and model --------------------------------------------------------
def etl_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, config: EtlConfig | None = None) -> DataFrame:
    """The whole batch job over both snapshots; returns the merged table.

    ``config`` says where the outputs go; by default to a new run folder.
    """
    config = config or EtlConfig(
        output_dir=f"{run_dir(spark, 'etl_job')}/out", as_of=as_of, database=f"etl_{uuid.uuid4().hex[:10]}"
    )
    return run_etl_job(spark, raw_logs(spark, data_dir), modified_logs(spark, data_dir), config)


def failure_risk_model(spark: SparkSession, data_dir: str, holdout: float = 0.2, as_of: AsOf = None) -> DataFrame:
    """Fit the failure-risk model on the earlier clean rows, score the latest ``holdout`` share.

    The split instant is an approximate quantile of event time, so training
    and scoring rows never overlap in time, as when scoring new events.
    """
    from logsieve.operators.risk import failure_risk

    columns = ("log_id", "timestamp", "action", "region", "version", "status")
    clean = stored(clean_records(spark, data_dir, as_of).select(*columns), "risk")
    split_us = clean.agg(F.percentile_approx(F.unix_micros("timestamp"), 1 - holdout, 10000)).first()[0]
    split_at = datetime.fromtimestamp(split_us / 1_000_000, tz=schema.DEFAULT_AS_OF.tzinfo)
    return failure_risk(clean, split_at)


# -- profiles -------------------------------------------------------------------
def action_variants(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Raw action spellings that merge under case, space and invisible-character normalisation."""
    from logsieve.operators.profiles import action_variants as variants

    return variants(raw_logs(spark, data_dir), as_of)


def region_hopping_users(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Users seen in more than one region on one day, over clean rows."""
    from logsieve.operators.profiles import region_hopping_users as hopping

    return hopping(clean_records(spark, data_dir, as_of))


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30, as_of: AsOf = None) -> DataFrame:
    """Per user, sessions of clean rows split at gaps longer than ``gap_minutes``."""
    return sessions.user_sessions(clean_records(spark, data_dir, as_of), gap_minutes)


# -- trends and alerts ----------------------------------------------------------
def version_share_daily(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per UTC day and app version: clean rows and their share of the day."""
    return reports.version_share_daily(clean_records(spark, data_dir, as_of))


def weekly_user_return(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Of the users first seen in a week, how many come back in each later week."""
    return reports.weekly_user_return(clean_records(spark, data_dir, as_of))


def region_failure_alerts(
    spark: SparkSession, data_dir: str, days: int = 7, factor: float = 1.5, as_of: AsOf = None
) -> DataFrame:
    """Days on which a region fails more than ``factor`` times as often as in the ``days`` before."""
    return reports.region_failure_alerts(clean_records(spark, data_dir, as_of), days, factor)


def session_report(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per client session: its time range, events, failures, users and devices."""
    return sessions.session_report(clean_session_logs(spark, data_dir, as_of))


def session_funnel(
    spark: SparkSession,
    data_dir: str,
    steps: tuple[str, ...] = ("view", "add_to_cart", "purchase"),
    as_of: AsOf = None,
) -> DataFrame:
    """How many client sessions take the steps in order, one row per step."""
    return sessions.session_funnel(clean_session_logs(spark, data_dir, as_of), steps)


def failed_login_bursts(
    spark: SparkSession, data_dir: str, max_pause_seconds: int = 120, min_attempts: int = 5, as_of: AsOf = None
) -> DataFrame:
    """Addresses with many failed logins in close succession."""
    return sessions.failed_login_bursts(clean_session_logs(spark, data_dir, as_of), max_pause_seconds, min_attempts)


def new_device_alerts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """First use of a device by a user who is known from other devices."""
    return sessions.new_device_alerts(clean_session_logs(spark, data_dir, as_of))


# -- publishing -----------------------------------------------------------------
def share_logs_job(spark: SparkSession, data_dir: str, secret: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Clean rows with tokens in place of user ids and addresses.

    The same secret gives the same tokens in every run. Without one, a random
    secret is drawn, and the tokens can't be linked to those of other runs.
    """
    return sharing.share_logs(clean_records(spark, data_dir, as_of), secret or secrets.token_hex(32))


def log_history_job(
    spark: SparkSession,
    data_dir: str,
    first_time: datetime = datetime(2024, 6, 1, tzinfo=timezone.utc),
    next_time: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc),
    as_of: AsOf = None,
) -> DataFrame:
    """Every version of each clean record in the two snapshots, with the time range in which it held."""
    return history.log_history(*_both_stored(spark, data_dir, as_of), first_time, next_time)


def quality_gate_job(
    spark: SparkSession, data_dir: str, max_rise: float = 0.002, location: str | None = None, as_of: AsOf = None
) -> DataFrame:
    """Publish the raw snapshot, then the later one unless a rule fails clearly more often in it.

    The table lies at ``location``, by default in a new run folder. Returns
    the verdict on each rule.
    """
    raw, candidate = raw_logs(spark, data_dir), modified_logs(spark, data_dir)
    table = SnapshotTable(spark, location or f"{run_dir(spark, 'quality_gate')}/logs")
    table.overwrite(quality.clean_records(raw, as_of))
    return publish_if_good(table, raw, candidate, as_of, max_rise)


# -- daily loads ----------------------------------------------------------------
def _daily_table(spark: SparkSession, data_dir: str, location: str | None, as_of: AsOf) -> DailyLogTable:
    table = DailyLogTable(spark, location or f"{run_dir(spark, 'daily_load')}/logs")
    table.load(landed_lines(spark, data_dir), as_of)
    return table


def daily_load_job(spark: SparkSession, data_dir: str, location: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Load the landed days that the table at ``location`` lacks; returns the table.

    Without a location a new table is made and loaded with all days.
    """
    return _daily_table(spark, data_dir, location, as_of).read()


def log_summary_history(spark: SparkSession, data_dir: str, location: str | None = None, as_of: AsOf = None) -> DataFrame:
    """As ``daily_load_job``; returns how many rows the table had after each day, and how many failed."""
    return _daily_table(spark, data_dir, location, as_of).summary()


# -- repaired, archived and compared rows ----------------------------------------
def repair_job(spark: SparkSession, data_dir: str, location: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Raw rows that pass all rules once spelling, time format and repetition are repaired.

    Those still bad are stored next to them, with the rules they fail.
    """
    return run_repair(spark, raw_logs(spark, data_dir), location or f"{run_dir(spark, 'repair')}/rows", as_of)[0]


def log_archive_job(
    spark: SparkSession, data_dir: str, files: int = 16, location: str | None = None, as_of: AsOf = None
) -> DataFrame:
    """Clean rows archived so that one user and one hour can each be read from few files."""
    return write_archive(spark, clean_records(spark, data_dir, as_of), location or f"{run_dir(spark, 'archive')}/logs", files)


def rolling_active_users(spark: SparkSession, data_dir: str, location: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Per date about how many users were active on it and in the week and four weeks up to it."""
    users = DailyUsers(spark, location or f"{run_dir(spark, 'active_users')}/daily")
    users.add(clean_records(spark, data_dir, as_of))
    return users.rolling()


def overlapping_sessions(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Stays of users who are active on another device at the same time."""
    return sessions.overlapping_stays(clean_session_logs(spark, data_dir, as_of))


def last_success_before_failure(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each failed action with the time and app version of the user's last success at it."""
    return sessions.last_success_before_failure(clean_records(spark, data_dir, as_of))


def failure_rate_periods(spark: SparkSession, data_dir: str, limit: float = 1.36, as_of: AsOf = None) -> DataFrame:
    """Periods of steady failure rate per region and action."""
    return periods.failure_rate_periods(clean_records(spark, data_dir, as_of), limit)


def frequent_action_paths(spark: SparkSession, data_dir: str, min_share: float = 0.05, as_of: AsOf = None) -> DataFrame:
    """Series of two or three actions that many client sessions go through."""
    return sessions.frequent_action_paths(clean_session_logs(spark, data_dir, as_of), min_share)


# -- breakdowns -----------------------------------------------------------------
def failure_breakdown(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Events and failures by region, version and action in every combination, with subtotals."""
    return breakdowns.failure_breakdown(clean_records(spark, data_dir, as_of))


def network_failures(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Addresses, users, events and failures per network."""
    return breakdowns.network_failures(clean_records(spark, data_dir, as_of))


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of each day's landed records had arrived after how many days."""
    lines = landed.first_delivery(landed_lines(spark, data_dir))
    return breakdowns.arrival_completeness(landed.parse_landed_lines(lines))


def user_profiles(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per user: since when and how often they are active, and what they mostly do, where and on which version."""
    return profiles.user_profiles(clean_records(spark, data_dir, as_of))


# -- corrections of published tables ----------------------------------------------
def renamed_merge_job(spark: SparkSession, data_dir: str, location: str | None = None, as_of: AsOf = None) -> DataFrame:
    """The later snapshot merged into the earlier one, renamed records recognised; returns the table at ``location``."""
    old, new = _both_stored(spark, data_dir, as_of)
    table = SnapshotTable(spark, location or f"{run_dir(spark, 'renamed_merge')}/logs")
    table.overwrite(merge.merge_renamed(old, new), evolve=True)
    return table.read()


def backfill_job(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2024, 4, 1),
    to_date: date = date(2024, 4, 30),
    location: str | None = None,
    as_of: AsOf = None,
) -> DataFrame:
    """Replace a range of days of the published logs and their report by those of the later snapshot.

    The logs at ``location`` are first published from the raw snapshot if
    there are none. Returns the whole table.
    """
    published = PublishedLogs(spark, location or f"{run_dir(spark, 'backfill')}/published")
    if not published.logs.exists():
        published.publish(clean_records(spark, data_dir, as_of))
    published.publish(clean_modified_records(spark, data_dir, as_of), from_date, to_date)
    return published.logs.read()


def erase_users_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """Publish the raw, clean and rejected rows, then erase users who deleted their account from all three.

    Returns the raw rows that are left.
    """
    store = store or _store(spark, "erase_users")
    store.replace("raw_logs", raw_logs(spark, data_dir))
    clean = clean_logs_load(spark, data_dir, as_of, store)
    dirty_logs_load(spark, data_dir, as_of, store)
    erase_users(store, ["clean_logs", "dirty_logs", "raw_logs"], erasure_limits(clean), as_of)
    return store.read("raw_logs")
