"""Billing answers over a small store, worked out by hand."""

from datetime import datetime

import pytest

from meterwise.plans import billing
from tests.fixtures import golden_facts, write_store

OCTOBER = (datetime(2026, 10, 1), datetime(2026, 11, 1))
MAY = (datetime(2026, 5, 1), datetime(2026, 6, 1))
NOVEMBER = (datetime(2026, 11, 1), datetime(2026, 12, 1))


@pytest.fixture(scope="module")
def store(spark):
    return write_store(spark, golden_facts())


def buckets(df):
    return {(r.dimension, r.bucket): (r.event_count, r.total_duration_ms, r.rank) for r in df.collect()}


def test_breakdown_of_a_month(spark, store):
    totals = billing.tenant_usage_totals(spark, store, "station-9", *OCTOBER).collect()
    assert [(r.event_count, r.total_duration_ms) for r in totals] == [(5, 1100)]
    assert buckets(billing.tenant_usage_breakdown(spark, store, "station-9", *OCTOBER, dims=["status", "endpoint"])) == {
        ("totals", None): (5, 1100, 1),
        ("status", "ok"): (4, 100, 1),
        ("status", "slow"): (1, 1000, 2),
        ("endpoint", "/forecast"): (3, 1085, 1),
        ("endpoint", "/readings"): (2, 15, 2),
    }


def test_endpoint_detail(spark, store):
    rows = billing.tenant_endpoint_detail(spark, store, "station-9", *OCTOBER).orderBy("rank").collect()
    # 1085 / 3 = 361.67; an event without a duration isn't timed.
    assert [(r.endpoint, r.event_count, r.timed_event_count, r.avg_duration_ms, r.max_duration_ms) for r in rows] == [
        ("/forecast", 3, 3, 362, 1000),
        ("/readings", 2, 1, 15, 15),
    ]
    assert [(s.status, s.event_count, s.total_duration_ms) for s in rows[0].by_status] == [("ok", 2, 85), ("slow", 1, 1000)]


def test_users_are_ranked_by_events_first(spark, store):
    rows = billing.tenant_usage_by_user(spark, store, "station-9", *OCTOBER).orderBy("rank").collect()
    assert [(r.user_email, r.event_count, r.total_duration_ms) for r in rows] == [("ida@station.test", 3, 85), ("bo@station.test", 1, 1000), ("cy@station.test", 1, 15)]


def test_edges_of_a_window_and_missing_values(spark, store):
    assert buckets(billing.tenant_usage_breakdown(spark, store, "edge", *OCTOBER)) == {
        ("totals", None): (2, 0, 1),
        ("event_type", "ping"): (2, 0, 1),
        **{(name, None): (2, 0, 1) for name in ("status", "plan", "endpoint")},
    }
    detail = billing.tenant_endpoint_detail(spark, store, "edge", *OCTOBER).collect()
    assert [(r.endpoint, r.timed_event_count, r.avg_duration_ms, r.max_duration_ms) for r in detail] == [(None, 0, None, None)]


def test_month_without_usage(spark, store):
    assert buckets(billing.tenant_usage_breakdown(spark, store, "edge", *MAY)) == {("totals", None): (0, 0, 1)}
    nested = billing.tenant_usage_summary_nested(spark, store, "edge", *MAY, dims=["plan"]).collect()
    assert len(nested) == 1 and nested[0].by_plan == [] and nested[0].by_status is None


@pytest.mark.parametrize("tenant", ["STATION-9", "someone else", None])
def test_others_see_nothing(spark, store, tenant):
    for query in (billing.tenant_usage_totals, billing.tenant_scoped_facts, billing.tenant_usage_summary_nested):
        assert query(spark, store, tenant, *OCTOBER).count() == 0


def test_change_of_plan(spark, store):
    got = buckets(billing.tenant_usage_breakdown(spark, store, "mover", *NOVEMBER, dims=["plan"]))
    assert got == {("totals", None): (3, 31, 1), ("plan", "team"): (2, 24, 1), ("plan", "basic"): (1, 7, 2)}


def test_scoped_facts_leave_out_copies_and_unpublished_rows(spark, store):
    facts = billing.tenant_scoped_facts(spark, store, "station-9", *OCTOBER).collect()
    assert sorted(f.duration_ms or 0 for f in facts) == [0, 15, 40, 45, 1000]


def test_ranking_of_tenants(spark, store):
    rows = billing.top_customers(spark, store, *OCTOBER, limit=2).collect()
    assert [(r.rank, r.customer_id, r.event_count) for r in rows] == [(1, "station-9", 5), (2, "edge", 2)]
    with pytest.raises(ValueError, match="limit"):
        billing.top_customers(spark, store, *OCTOBER, limit=0)
