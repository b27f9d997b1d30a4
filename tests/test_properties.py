"""Rules and cleaning checked against a plain-Python statement of the rules on
generated rows. Values are made up for the tests and include odd ones."""

import re
from collections import Counter
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsieve.operators.quality import annotate, clean_records
from logsieve.schema import LOG_COLUMNS, RULE_NAMES
from rows import frame

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

POOL = {
    "log_id": [None, "a", "b", "c", "A", "a ", ""],
    "timestamp": [None, "2024-03-01T10:00:00Z", "2024-03-01t10:00:00z", "2024-02-30T10:00:00Z", "2024-02-29T23:59:59Z",
                  "2025-01-01T00:00:00Z", "2025-01-01T00:00:01Z", " 2024-03-01T10:00:00Z", "2024-03-01 10:00:00",
                  "2024-03-01T10:00:00.5Z", "2024-03-01T10:00:00+05:30", "1709287200", "invalid", ""],
    "user_id": [None, "u1", "", " ", "USER_1"],
    "action": [None, "view", "", "  ", "\t", "view\u200b", " login"],
    "status": [None, "success", "failed", "SUCCESS", "failed\n", "", " success"],
    "ip_address": [None, "10.0.0.1", "", " ", "\u00a0", "not-an-ip"],
    "region": [None, "IN", "US", "EU", "AU", "in", "EU ", ""],
    "version": [None, "v1.0", "v10.25", "v1.0\n", "v1.0\n\n", "v1.2.3", "V2.1", "v\uff11.0", "", "v1.0\r"],
}
_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}[Zz]")
_VERSION = re.compile(r"v[0-9]+\.[0-9]+\n?")


def _time(text):
    if text is None or not _TIME.fullmatch(text):
        return None
    try:
        return datetime.strptime(text.upper(), "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def _blank(v):
    return v is None or v.strip(" ") == ""


def _failures(row, key_counts):
    r = dict(zip(LOG_COLUMNS, row))
    t = _time(r["timestamp"])
    checks = {
        "null_user_id": r["user_id"] is None,
        "null_status": r["status"] is None,
        "invalid_status": r["status"] is not None and r["status"] not in ("success", "failed"),
        "invalid_timestamp": t is None,
        "missing_ip": _blank(r["ip_address"]),
        "invalid_region": r["region"] is not None and r["region"] not in ("IN", "US", "EU", "AU"),
        "duplicate_log_id": r["log_id"] is not None and key_counts[r["log_id"]] > 1,
        "empty_action": _blank(r["action"]),
        "invalid_version": r["version"] is not None and not _VERSION.fullmatch(r["version"]),
        "future_timestamp": t is not None and t > AS_OF,
    }
    return [n for n in RULE_NAMES if checks[n]]


rows_strategy = st.lists(st.tuples(*[st.sampled_from(POOL[c]) for c in LOG_COLUMNS]), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_rules_and_clean_rows_match_plain_python(spark, rows):
    df = frame(spark, rows)
    keys = Counter(r[0] for r in rows if r[0] is not None)
    want_tags = Counter((row, tuple(_failures(row, keys))) for row in rows)
    got_tags = Counter((tuple(r[c] for c in LOG_COLUMNS), tuple(r.violations)) for r in annotate(df, AS_OF).collect())
    assert got_tags == want_tags
    want_clean = {
        (r[0], _time(r[1]).replace(tzinfo=None), *r[2:]) for r in rows if not _failures(r, keys)
    }
    got_clean = [tuple(r) for r in clean_records(df, AS_OF).collect()]
    assert len(got_clean) == len(set(got_clean))
    assert set(got_clean) == want_clean
