"""Helpers that build small broker-record tables for tests."""

from __future__ import annotations

import datetime as dt

from sigfuse.sources.topics import RECORD_SCHEMA

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)
LETTER_TOPIC = {"A": "statusA", "B": "statusB", "C": "valueC", "D": "valueD", "E": "eventE"}


def trace_records(trace: str, key: bytes | None = b"st-1", step_ms: int = 10,
                  start: dt.datetime = T0, first_offset: int = 0):
    """Rows for a trace like ``E=start A=1 B=1 C=6 D=3`` on one key, 10 ms apart."""
    rows = []
    for i, tok in enumerate(trace.split()):
        letter, _, payload = tok.partition("=")
        rows.append((key, payload.encode("utf-8"), LETTER_TOPIC[letter], 0, first_offset + i,
                     start + dt.timedelta(milliseconds=step_ms * i), 0))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
