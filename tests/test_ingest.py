import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterwise.operators import ingest
from meterwise.operators.ingest import run_load
from meterwise.plans import landing as L
from meterwise.sources.landing import classify
from meterwise.sources.store import published, published_facts
from meterwise.tables import LANDED_FILES_SCHEMA, Store

T0 = datetime(2026, 12, 1, 8, 0, 0)


def event(i, **kw):
    # Made-up usage event for the tests.
    row = {
        "customer_id": f"cust_{i % 3}",
        "event_type": "api_call",
        "occurred_at": f"2026-11-{1 + i % 28:02d}T10:00:{i % 60:02d}Z",
        "endpoint": "/v1/data/query",
        "metadata": {"duration_ms": 100 + i, "status": "success"},
    }
    row.update(kw)
    return row


def files_df(spark, items):
    rows = []
    for k, (name, content) in enumerate(items):
        data = content if isinstance(content, bytes) else content.encode("utf-8")
        rows.append((f"file:/landing/{name}", T0 + timedelta(minutes=k), len(data), bytearray(data)))
    return spark.createDataFrame(rows, LANDED_FILES_SCHEMA)


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def summary_by_path(df):
    return {r.path.rsplit("/", 1)[-1]: r for r in df.collect()}


def test_source_level_outcomes(spark):
    good = json.dumps([event(1), event(2, customer_id="cust\u0000x")])
    files = files_df(
        spark,
        [
            ("a_broken.json", "{"),
            ("b_bad_utf8.json", b"[\xff]"),
            ("c_object.json", '{"events": []}'),
            ("d_trailing.json", "[1] x"),
            ("e_extra_bracket.json", "[1]]"),
            ("f_good.json", good),
            ("g_copy.json", good),
            ("h_bom.json", b"\xef\xbb\xbf" + json.dumps([event(3)]).encode()),
            ("i_empty.json", "[]"),
        ],
    )
    out = fresh("ingest-")
    store = Store.from_folder(fresh("empty-"), f"{out}/store")
    s = summary_by_path(run_load(spark, files, store, f"{out}/staging").summaries)
    assert (s["a_broken.json"].status, s["a_broken.json"].error) == ("failed", "invalid_json")
    assert (s["b_bad_utf8.json"].status, s["b_bad_utf8.json"].error) == ("failed", "invalid_utf8")
    assert (s["c_object.json"].status, s["c_object.json"].error) == ("failed", "root_not_array")
    assert s["d_trailing.json"].error == "invalid_json"
    assert s["e_extra_bracket.json"].error == "invalid_json"
    f = s["f_good.json"]
    assert (f.status, f.accepted, f.duplicate, f.rejected) == ("succeeded", 1, 0, 1)
    assert f.rejected_by_reason == {"invalid_customer_id": 1}
    g = s["g_copy.json"]
    assert (g.status, g.source_duplicate, g.accepted, g.rejected) == ("skipped", True, 0, 0)
    assert g.source_id == f.source_id
    assert s["h_bom.json"].accepted == 1
    assert (s["i_empty.json"].status, s["i_empty.json"].accepted) == ("succeeded", 0)
    for r in s.values():
        if r.status == "failed":
            assert r.source_id is None and r.rejected_by_reason == {}


def test_rerun_changes_nothing_and_duplicates_count(spark):
    first = json.dumps([event(i) for i in range(10)] + [event(0)])
    second = json.dumps([event(i) for i in range(5, 15)])
    files = files_df(spark, [("one.json", first), ("two.json", second)])
    out = fresh("ingest-")
    store = Store.from_folder(fresh("empty-"), f"{out}/store")
    s = summary_by_path(run_load(spark, files, store, f"{out}/staging", load_id="load-a").summaries)
    assert (s["one.json"].accepted, s["one.json"].duplicate) == (10, 1)
    assert (s["two.json"].accepted, s["two.json"].duplicate) == (5, 5)
    facts = store.read(spark, "usage_store")
    ledger = store.read(spark, "source_ledger")
    assert published_facts(facts, ledger).count() == 15
    assert facts.groupBy("ingest_hash").count().where("count > 1").count() == 0

    again = summary_by_path(run_load(spark, files, store, f"{out}/staging", load_id="load-b").summaries)
    assert {r.status for r in again.values()} == {"skipped"}
    assert store.read(spark, "usage_store").count() == 15
    assert store.read(spark, "source_ledger").count() == 2


def test_unfinished_load_is_invisible_and_replay_is_idempotent(spark):
    files = files_df(spark, [("one.json", json.dumps([event(i) for i in range(6)]))])
    out = fresh("ingest-")
    store = Store.from_folder(fresh("empty-"), f"{out}/store")
    run_load(spark, files, store, f"{out}/staging", load_id="load-x")
    # Simulate a crash before the ledger row was written: drop the ledger part.
    ledger_dir = f"{out}/store/source_ledger/load_id=load-x"
    for name in os.listdir(ledger_dir):
        os.remove(os.path.join(ledger_dir, name))
    os.rmdir(ledger_dir)
    facts, ledger = store.read(spark, "usage_store"), store.read(spark, "source_ledger")
    assert facts.count() == 0 and published(facts, ledger).count() == 0
    # The same load id is run again: it replaces its own output.
    s = summary_by_path(run_load(spark, files, store, f"{out}/staging", load_id="load-x").summaries)
    assert (s["one.json"].status, s["one.json"].accepted) == ("succeeded", 6)
    facts, ledger = store.read(spark, "usage_store"), store.read(spark, "source_ledger")
    assert facts.count() == 6 and published(facts, ledger).count() == 6


def test_crashed_load_run_again_under_a_new_id(spark, monkeypatch):
    files = files_df(spark, [("one.json", json.dumps([event(1), event(2), event(3, plan=5)]))])
    out = fresh("ingest-")
    store = Store.from_folder(fresh("empty-"), f"{out}/store")
    write = ingest._write

    def stop_before_the_ledger(df, path):
        if "/source_ledger/" in path:
            raise OSError("stopped for this test")
        write(df, path)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(ingest, "_write", stop_before_the_ledger)
        run_load(spark, files, store, f"{out}/staging")
    assert [store.read(spark, t).count() for t in ("usage_store", "rejection_store", "source_ledger")] == [0, 0, 0]
    run_load(spark, files, store, f"{out}/staging")
    assert [store.read(spark, t).count() for t in ("usage_store", "rejection_store", "source_ledger")] == [2, 1, 1]


def test_array_larger_than_a_variant(spark):
    # 140 MB in one file; a single VARIANT holds 128 MiB at most.
    text = json.dumps([event(1, note="x" * 7_000_000)] * 20)
    files = files_df(spark, [("large.json", text), ("cut.json", text[:-1])])
    got = {r.path.rsplit("/", 1)[-1]: (r.outcome, r.elements) for r in classify(files).collect()}
    assert got == {"large.json": ("ok", 20), "cut.json": ("invalid_json", None)}


@pytest.mark.parametrize("text", ["[1]]", "[1] x", "[1],[]", "[1],", "[],[]", "['a']", "[NaN]", "[1,]", "", "[", "[1]]]", "[[]", "[],[]]"])
def test_text_around_an_array_is_refused(spark, text):
    assert [r.outcome for r in classify(files_df(spark, [("a.json", text)])).collect()] == ["invalid_json"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_of_the_landing_is_consistent(spark, request, which):
    base = request.getfixturevalue(which)
    out = fresh("ingest-")
    summary = L.ingest_landed_files(spark, base, out=out)
    rows = summary.collect()
    landed = spark.read.parquet(os.path.join(base, "landed_files.parquet")).count()
    assert len(rows) == landed
    check = {r.path: r.balanced for r in L.ingest_counter_check(spark, base).collect()}
    assert check and all(check.values())
    store = Store.from_folder(base, f"{out}/store")
    appended = spark.read.parquet(f"{out}/store/usage_store")
    expected = L.new_facts_for_store(spark, base)
    assert appended.select("ingest_hash").exceptAll(expected.select("ingest_hash")).count() == 0
    assert expected.select("ingest_hash").exceptAll(appended.select("ingest_hash")).count() == 0
    ledger_new = spark.read.parquet(f"{out}/store/source_ledger").select("content_sha256", "source_uri", "byte_size")
    assert ledger_new.exceptAll(L.ledger_rows_to_append(spark, base)).count() == 0
    rej_new = spark.read.parquet(f"{out}/store/rejection_store").select("rejection_hash")
    assert rej_new.exceptAll(L.landed_rejection_rows(spark, base).select("rejection_hash")).count() == 0
    succeeded = sum(r.accepted for r in rows)
    assert appended.count() == succeeded
    # A second load of the same landing against the grown store writes nothing new.
    files = spark.read.parquet(os.path.join(base, "landed_files.parquet"))
    second = run_load(spark, files, store, f"{out}/staging").summaries
    assert second.where(F.col("status") == "succeeded").count() == 0


def test_summaries_are_not_joined_through_the_driver(spark):
    statuses = spark.createDataFrame([("a", "succeeded", "ok", "s1"), ("b", "failed", "invalid_json", "s2")], "path string, status string, outcome string, source_id string")
    classes = spark.createDataFrame([("a", "accepted", None), ("a", "rejected", "bad")], "path string, klass string, reason string")
    found = ingest.summaries(statuses, classes)
    assert sorted((r.path, r.accepted, r.rejected, r.rejected_by_reason) for r in found.collect()) == [("a", 1, 1, {"bad": 1}), ("b", 0, 0, {})]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
