"""Networks, erased users, renamed records and rebuilt days. All rows are made up for the tests."""

import collections
import glob
import ipaddress
import os
from datetime import date

from logsieve import jobs
from logsieve.operators.breakdowns import failure_breakdown, network_failures
from logsieve.operators.merge import merge_renamed
from logsieve.operators.quality import clean_records
from logsieve.plans.backfill import PublishedLogs
from logsieve.schema import CLEAN_SCHEMA
from logsieve.sources.tables import TableStore
from rows import frame, record

ADDRESSES = [
    "10.1.2.3", "10.1.2.4", "10.1.02.3", "256.1.1.1", "1.2.3", "1.2.3.4.5", " 10.1.2.3", "10.1.2.3\n", "localhost",
    "2001:db8::1", "2001:DB8:0:0:0::1", "2001:0db8:0000:0000:0000:0000:0000:0001", "2001:db8::0.0.0.1", "::", "::1", "1::",
    "::ffff:10.1.2.3", "::FFFF:a01:203", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4::5:6:7:8", "1:2:3:4:5:6:7",
    "1:2:3:4:5:6:7:8:9", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "1::2::3", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:", ":::", ":",
    "12345::", "g::", "fe80::1%eth0", "2001:db8::/32", "::1.2.3.04", "1.2.3.4::", "::1.2.3.4:5", "1::2:", ":1::2", "::00a.1.1.1",
]


def network(text):
    """(network, address) by Python's own address parser."""
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None, text
    if address.version == 4:
        return text.rsplit(".", 1)[0] + ".0/24", text
    if address.scope_id:
        return None, text
    groups = [f"{int(address) >> shift & 0xFFFF:x}" for shift in range(112, -1, -16)]
    return ":".join(groups[:4]) + "/64", ":".join(groups)


def expected_networks(rows):
    found = collections.defaultdict(lambda: (set(), set(), [], []))
    for address, user, status in rows:
        name, spelled = network(address)
        addresses, users, events, failed = found[name]
        addresses.add(spelled), users.add(user), events.append(1), failed.extend([1] * (status == "failed"))
    return {name: tuple(map(len, sets)) for name, sets in found.items()}


def counted(df):
    return {r["network"]: (r["addresses"], r["users"], r["events"], r["failed"]) for r in df.collect()}


def test_networks_are_those_of_the_standard_parser(spark, data_root):
    rows = [record(log_id=f"a{i}", ip_address=a, user_id=f"u{i % 3}", status=("failed", "success")[i % 2]) for i, a in enumerate(ADDRESSES)]
    clean = clean_records(frame(spark, rows))
    assert clean.count() == len(rows)
    assert counted(network_failures(clean)) == expected_networks((r[5], r[2], r[4]) for r in rows)
    real = jobs.clean_records(spark, f"{data_root}/sf0.01")
    seen = [(r["ip_address"], r["user_id"], r["status"]) for r in real.collect()]
    assert counted(jobs.network_failures(spark, f"{data_root}/sf0.01")) == expected_networks(seen)


def test_breakdown_of_no_rows_and_of_no_failures(spark):
    assert failure_breakdown(spark.createDataFrame([], CLEAN_SCHEMA)).count() == 0
    rows = failure_breakdown(clean_records(frame(spark, [record(region=None)]))).collect()
    assert len(rows) == 8 and {r["failure_share"] for r in rows} == {0.0} and {r["region"] for r in rows} == {None}


def test_renamed_records_need_a_single_partner(spark):
    old = [record(log_id="a"), record(log_id="b", action="view"), record(log_id="c", action="buy"), record(log_id=None)]
    old += [record(log_id="same", action="stay")]
    new = [record(log_id="x", version="v2.0"), record(log_id="y", action="buy"), record(log_id="z", action="buy"), record(log_id=None)]
    new += [record(log_id="same", action="stay", region=None)]
    merged = merge_renamed(*(clean_records(frame(spark, rows)) for rows in (old, new))).collect()
    found = sorted((r["log_id"] or "", r["old_log_id"], r["version"], r["region"]) for r in merged)
    plain = lambda key: (key, None, "v1.0", "IN")
    assert found == sorted([plain(""), plain(""), plain("b"), plain("c"), ("same", None, "v1.0", None), ("x", "a", "v2.0", "IN"), plain("y"), plain("z")])


def test_rebuilt_days_leave_the_others_alone(spark, tmp_dir):
    day = lambda n, **more: record(log_id=f"d{n}{more}", timestamp=f"2024-04-0{n}T23:59:59Z", **more)
    published = PublishedLogs(spark, f"{tmp_dir}/published")
    published.publish(clean_records(frame(spark, [day(1), day(2), day(3), day(4)])))
    before = published.logs.day_folders()
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_dir}/published/*/*/*/*.parquet")}
    fixed = clean_records(frame(spark, [day(1, action="x"), day(3, action="x"), day(3, action="y"), day(4, action="x")]))
    for _ in range(2):
        published.publish(fixed, date(2024, 4, 2), date(2024, 4, 3))
        rows = sorted((r["timestamp"].day, r["action"]) for r in published.logs.read().collect())
        assert rows == [(1, "login"), (3, "x"), (3, "y"), (4, "login")]
        assert sorted((r["date"].day, r["action"]) for r in published.report.read().collect()) == rows
    after = published.logs.day_folders()
    assert [d.day for d in after] == [1, 4, 3] and all(after[d] == before[d] for d in before if d.day in (1, 4))
    assert all(os.stat(f).st_mtime_ns == at for f, at in files.items())
    # A replacement without its commit marker doesn't count.
    os.makedirs(f"{tmp_dir}/published/logs/00000009_0001-01-01_9999-12-31/stored_day=2024-04-05")
    assert published.logs.day_folders() == after


def test_erased_rows_leave_every_table_and_are_counted(spark, tmp_dir):
    gone = dict(user_id="gone")
    rows = [
        record(log_id="ask", action="delete_account", timestamp="2024-03-02T00:00:00Z", **gone), record(log_id="early", **gone),
        record(log_id="back", timestamp="2024-03-03T00:00:00Z", **gone), record(log_id="undated", timestamp="?", **gone),
        record(log_id="future", timestamp="2030-01-01T00:00:00Z", **gone), record(log_id="nobody", user_id=None),
        record(log_id="failed", action="delete_account", status="failed"), record(log_id=None), record(log_id=None),
        record(log_id="late and bad", region="?", timestamp="2024-03-03T00:00:00Z", **gone),
    ]
    frame(spark, rows).write.parquet(f"{tmp_dir}/app_logs.parquet")
    store = TableStore(spark, database=f"erasure_{os.path.basename(tmp_dir).replace('-', '_')}", location=f"{tmp_dir}/tables")
    left = jobs.erase_users_job(spark, tmp_dir, store=store)
    ids = lambda df: sorted(r["log_id"] or "" for r in df.collect())
    assert ids(left) == ["", "", "back", "failed", "late and bad", "nobody"]
    assert ids(store.read("clean_logs")) == ["", "back", "failed"]
    assert ids(store.read("dirty_logs")) == ["late and bad", "nobody"]
    assert {r["table_name"]: r["erased_rows"] for r in store.read("erasures").collect()} == {"clean_logs": 2, "dirty_logs": 2, "raw_logs": 4}
    stored = [f for f in glob.glob(f"{tmp_dir}/tables/**/*.parquet", recursive=True)]
    assert stored and not any("early" in str(spark.read.parquet(f).collect()) for f in stored)
