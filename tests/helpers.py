"""Small helpers to build test tables and compare results."""

from __future__ import annotations

import datetime as dt

from quietwire.sources import CHANGELOG_SCHEMA, MESSAGE_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def ts(i: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=i)


def changelog(spark, rows):
    """rows: (seq, key, value)."""
    return spark.createDataFrame([(s, ts(s), k, v) for s, k, v in rows], CHANGELOG_SCHEMA)


def message_log(spark, rows):
    """rows: (seq, sender, payload) with payload bytes or str."""
    def b(x):
        if x is None or isinstance(x, bytes):
            return x
        return x.encode("utf-8")
    return spark.createDataFrame([(s, ts(s), b(k), b(v)) for s, k, v in rows], MESSAGE_LOG_SCHEMA)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in rows}
