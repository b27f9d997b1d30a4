"""Small hand-built log rows for tests. All values are made up for the tests."""

from __future__ import annotations

from logsieve.schema import LOG_COLUMNS, LOG_SCHEMA

VALID = {
    "log_id": "log_1",
    "timestamp": "2024-03-01T10:00:00Z",
    "user_id": "user_1",
    "action": "login",
    "status": "success",
    "ip_address": "10.0.0.1",
    "region": "IN",
    "version": "v1.0",
}


def record(**changes) -> tuple:
    row = dict(VALID)
    row.update(changes)
    return tuple(row[c] for c in LOG_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(list(rows), LOG_SCHEMA)
