"""Jobs on the live store: what reports see afterwards, and which files stay."""

import json
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from meterwise.plans import live
from meterwise.sources.store import published_facts
from meterwise.tables import read_table

COLUMNS = ("customer_id", "occurred_at", "duration_ms")


def days_with_other_files(before, after, name="usage_store"):
    return {day for day, _ in set(before.tables[name]) ^ set(after.tables[name])}


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nightly_run_equals_its_steps(spark, request, which):
    base = request.getfixturevalue(which)
    got = rows(live.nightly_billing_run(spark, base), "*")
    # The same steps by plain queries: all facts in the store, and what the landing adds to them.
    from meterwise.plans.landing import new_facts_for_store

    facts = published_facts(read_table(spark, base, "usage_store"), read_table(spark, base, "source_ledger")).select("ingest_hash", *COLUMNS, "user_email")
    facts = facts.unionByName(new_facts_for_store(spark, base).select(facts.columns)).toPandas()
    corrections = read_table(spark, base, "duration_corrections").toPandas().sort_values(["requested_at", "correction_id"])
    latest = dict(zip(corrections.ingest_hash, corrections.duration_ms.astype(object), strict=True))
    erased = {(r.customer_id, r.user_email) for r in read_table(spark, base, "erasure_requests").collect()}
    bills = {}
    for f in facts.itertuples():
        bill = bills.setdefault((f.customer_id, f"{f.occurred_at:%Y-%m}"), [0, 0, set()])
        ms = latest.get(f.ingest_hash, f.duration_ms)
        bill[0] += 1
        bill[1] += 0 if ms is None or ms != ms else int(ms)
        if f.user_email is not None and (f.customer_id, f.user_email) not in erased:
            bill[2].add(f.user_email)
    assert got == sorted(((*key, n, ms, len(users)) for key, (n, ms, users) in bills.items()), key=str)
