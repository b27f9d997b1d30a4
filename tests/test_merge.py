"""Keyed upsert cases, conflicts and snapshot comparisons."""

from datetime import datetime, timezone

import pytest

from logsieve.operators import merge
from logsieve.operators.quality import parse_time_column
from rows import frame, record

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _stamped(spark, rows, flag):
    return merge.cdc_stamp(parse_time_column(frame(spark, rows)), flag, AS_OF)


def test_upsert_cases(spark):
    target = _stamped(spark, [record(log_id="both", version="v2.0"), record(log_id="mod_only"),
                              record(log_id=None, user_id="t_null")], "inserted")
    source = _stamped(spark, [record(log_id="both", region=None), record(log_id="raw_only"),
                              record(log_id=None, user_id="s_null")], "updated")
    out = {(r.log_id, r.user_id): r for r in merge.merge_upsert(target, source).collect()}
    assert len(out) == 5
    both = out[("both", "user_1")]
    assert both.cdc_flag == "updated" and both.region is None and both.version == "v1.0"
    assert out[("raw_only", "user_1")].cdc_flag == "updated"
    assert out[("mod_only", "user_1")].cdc_flag == "inserted"
    assert out[(None, "t_null")].cdc_flag == "inserted" and out[(None, "s_null")].cdc_flag == "updated"
    assert {r.event_time for r in out.values()} == {AS_OF.replace(tzinfo=None)}


def test_upsert_is_idempotent(spark):
    target = _stamped(spark, [record(log_id="a"), record(log_id="b", status="failed")], "inserted")
    source = _stamped(spark, [record(log_id="b"), record(log_id="c")], "updated")
    once = merge.merge_upsert(target, source)
    twice = merge.merge_upsert(once, source)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_several_source_rows_for_one_target_row_fail(spark):
    target = _stamped(spark, [record(log_id="a")], "inserted")
    source = _stamped(spark, [record(log_id="a"), record(log_id="a", user_id="u2")], "updated")
    with pytest.raises(merge.MergeConflictError):
        merge.merge_upsert(target, source)
    # Repeated source keys the target does not hold are not a conflict.
    other = _stamped(spark, [record(log_id="z"), record(log_id="z", user_id="u2")], "updated")
    assert merge.merge_upsert(target, other).count() == 3


def test_diff_counts_and_changed_columns(spark):
    raw = parse_time_column(frame(spark, [record(log_id="same"), record(log_id="chg"), record(log_id="gone"),
                                          record(log_id=None)]))
    mod = parse_time_column(frame(spark, [record(log_id="same"), record(log_id="chg", version=None, status="failed"),
                                          record(log_id="new")]))
    diff = {r.log_id: r.change for r in merge.snapshot_diff(raw, mod).collect()}
    assert diff == {"same": "unchanged", "chg": "changed", "gone": "removed", "new": "added"}
    counts = merge.merge_counts(raw, mod).first().asDict()
    assert counts == dict(matched=2, matched_changed=1, version_changed=1, raw_only=1, modified_only=1,
                          null_key_raw=1, null_key_modified=0)
    cells = sorted(tuple(r) for r in merge.changed_columns(raw, mod).collect())
    assert cells == [("chg", "status", "success", "failed"), ("chg", "version", "v1.0", None)]
    trans = {(r.old_version, r.new_version): r.keys for r in merge.version_transitions(raw, mod).collect()}
    assert trans == {("v1.0", "v1.0"): 1, ("v1.0", None): 1}


def test_apply_cdc_conflict_leaves_table_untouched(spark, tmp_dir):
    from logsieve.plans.cdc import apply_cdc
    from logsieve.sources.snapshots import SnapshotTable

    path = f"{tmp_dir}/table"
    raw = parse_time_column(frame(spark, [record(log_id="a"), record(log_id="n")]))
    mod = parse_time_column(frame(spark, [record(log_id="a", version="v2.0"), record(log_id="m")]))
    first = apply_cdc(spark, raw, mod, path, AS_OF)
    assert sorted((r.log_id, r.cdc_flag, r.version) for r in first.collect()) == [
        ("a", "updated", "v1.0"), ("m", "inserted", "v1.0"), ("n", "updated", "v1.0")]
    versions = SnapshotTable(spark, path).versions()
    clash = parse_time_column(frame(spark, [record(log_id="m"), record(log_id="m", user_id="u2")]))
    with pytest.raises(merge.MergeConflictError):
        apply_cdc(spark, clash, mod, path, AS_OF)
    assert SnapshotTable(spark, path).versions() == versions
