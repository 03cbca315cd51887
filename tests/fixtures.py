"""Small stores built by the tests (tenants, emails and values are made up for them)."""

from __future__ import annotations

import hashlib
import tempfile
from datetime import datetime

from meterwise.tables import REJECTION_STORE_SCHEMA, SOURCE_LEDGER_SCHEMA, USAGE_STORE_SCHEMA

SOURCE = hashlib.sha256(b"fixture source").hexdigest()
UNPUBLISHED = hashlib.sha256(b"never published").hexdigest()
LOADED = datetime(2026, 8, 2, 0, 0, 0)


def fact(i, customer, event_type, at, duration=None, endpoint=None, status=None, plan=None, email=None,
         source=SOURCE, ingested=LOADED):
    digest = hashlib.sha256(f"fact {i}".encode()).hexdigest()
    return (digest, source, i, customer, event_type, endpoint, email, plan, at, duration, status, "{}", ingested)


def golden_facts():
    """Usage of three invented tenants around October 2026."""
    d = datetime
    rows = [
        # A weather station: four timed events and one without a duration, two endpoints, three people.
        fact(0, "station-9", "forecast", d(2026, 10, 2, 7), 40, "/forecast", "ok", "basic", "ida@station.test"),
        fact(1, "station-9", "forecast", d(2026, 10, 5, 7), 45, "/forecast", "ok", "basic", "ida@station.test"),
        fact(2, "station-9", "forecast", d(2026, 10, 8, 7), 1000, "/forecast", "slow", "basic", "bo@station.test"),
        fact(3, "station-9", "upload", d(2026, 10, 8, 8), 15, "/readings", "ok", "basic", "cy@station.test"),
        fact(4, "station-9", "upload", d(2026, 10, 9, 8), None, "/readings", "ok", "basic", "ida@station.test"),
        # Bare events on both edges of October: the first instant counts, the last doesn't.
        fact(5, "edge", "ping", d(2026, 10, 1)),
        fact(6, "edge", "ping", d(2026, 11, 1)),
        fact(7, "edge", "ping", d(2026, 10, 31, 23, 59)),
        # A change of plan on 12 November.
        fact(8, "mover", "render", d(2026, 11, 3), 7, "/render", "ok", "basic"),
        fact(9, "mover", "render", d(2026, 11, 12), 11, "/render", "ok", "team"),
        fact(10, "mover", "render", d(2026, 11, 30), 13, "/render", "ok", "team"),
    ]
    # A copy of a fact, and a fact whose source never finished publishing.
    return [*rows, rows[0], fact(11, "station-9", "forecast", d(2026, 10, 6), 777, source=UNPUBLISHED)]


def write_store(spark, rows, rejections=()) -> str:
    base = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    spark.createDataFrame(rows, USAGE_STORE_SCHEMA).coalesce(1).write.parquet(f"{base}/usage_store.parquet")
    spark.createDataFrame(
        [(SOURCE, "/landing/2026/08/02/usage_p01_000001.json", 1234, LOADED)], SOURCE_LEDGER_SCHEMA
    ).coalesce(1).write.parquet(f"{base}/source_ledger.parquet")
    spark.createDataFrame(list(rejections), REJECTION_STORE_SCHEMA).coalesce(1).write.parquet(
        f"{base}/rejection_store.parquet"
    )
    return base


def publish(spark, base, source):
    """The ledger row of a source whose facts are stored already."""
    row = (source, "/landing/2026/08/03/usage_p01_000002.json", 99, LOADED)
    spark.createDataFrame([row], SOURCE_LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/source_ledger.parquet")
