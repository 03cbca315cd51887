import tempfile
from datetime import datetime

import pytest

from meterwise.operators.audit import audit
from meterwise.plans import  monitoring
from meterwise.streaming import store_stream
from meterwise.tables import REJECTION_STORE_SCHEMA, SOURCE_LEDGER_SCHEMA, USAGE_STORE_SCHEMA, read_table


def fresh():
    return tempfile.mkdtemp(prefix="upkeep-", dir="/tmp")


def test_audit_counts_each_breach(spark):
    sha, when = "a" * 64, datetime(2026, 7, 1)
    fact = (sha, sha, 0, "t", "login", None, None, None, when, 5, None, "{}", when)
    facts = [fact, fact, ("B" * 64, "b" * 64, -1, " ", None, None, None, None, when, -5, None, "{}", when)]
    refused = [(sha, None, -1, "{}", "no_such_reason", when)]
    ledger = [(sha, "x.json", 1, when), (sha, "y.json", -1, when)]
    tables = [(facts, USAGE_STORE_SCHEMA), (ledger, SOURCE_LEDGER_SCHEMA), (refused, REJECTION_STORE_SCHEMA)]
    found = audit(*[spark.createDataFrame(rows, schema) for rows, schema in tables])
    assert {r.check_name: r.violations for r in found.collect() if r.violations} == {
        "blank_customer_id": 1, "bad_ingest_hash": 1, "negative_source_index": 2, "negative_duration": 1,
        "null_required": 2, "dup_ingest_hash": 1, "orphan_fact_source": 1, "dup_content_sha256": 1,
        "negative_byte_size": 1, "bad_reason": 1, "orphan_rejection_source": 1,
    }
    empty = audit(*[spark.createDataFrame([], schema) for _, schema in tables]).collect()
    assert len(empty) == 15 and not any(r.violations for r in empty)


def test_anomaly_monitor_flags_a_spike(spark):
    days = [("t", datetime(2026, 7, d).date(), 10, 0) for d in range(1, 29)] + [("t", datetime(2026, 7, 29).date(), 200, 0)]
    daily = spark.createDataFrame(days, "customer_id string, usage_date date, event_count bigint, total_duration_ms bigint")
    flagged = [r.usage_date.day for r in monitoring.usage_anomalies(daily).collect() if r.anomaly]
    assert flagged == [29]


def test_anomaly_monitor_sees_a_tenant_go_silent(spark):
    july = [datetime(2026, 7, d).date() for d in range(1, 21)]
    days = [("quiet", d, 50, 5) for d in july[:10]] + [("busy", d, 50, 5) for d in july]
    daily = spark.createDataFrame(days, "customer_id string, usage_date date, event_count bigint, total_duration_ms bigint")
    rows = monitoring.usage_anomalies(daily).collect()
    flagged = {(r.customer_id, r.usage_date.day, r.direction) for r in rows if r.anomaly}
    # Ten days of 50 and one of 0 put the 12th 3.2 deviations off, the next 0 puts the 13th 2.2 off.
    assert flagged == {("quiet", 11, "drop"), ("quiet", 12, "drop")}
    assert len(rows) == 40 and all(r.baseline_mean == 50 for r in rows if r.customer_id == "busy" and r.usage_date.day > 1)


def test_rejection_spike_needs_rate_above_floor(spark):
    rows = [("p", datetime(2026, 7, d).date(), 1, 1000, 10) for d in range(1, 20)]
    rows += [("p", datetime(2026, 7, 20).date(), 1, 1000, 200), ("p", datetime(2026, 7, 21).date(), 1, 1, 1)]
    days = spark.createDataFrame(rows, "producer string, day date, sources bigint, elements bigint, rejected bigint")
    spikes = {r.day.day: r.spike for r in monitoring.rejection_spikes(days).collect()}
    assert spikes[20] is True and spikes[5] is False
