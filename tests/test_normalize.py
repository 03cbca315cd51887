import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterwise.operators.normalize import normalize
from meterwise.sources import landing
from meterwise.tables import read_table
from tests import rules_by_hand

#: An event of an invented tenant, every field filled in.
EVENT = {
    "customer_id": "\u2003harbour-4\t",
    "event_type": "Crane Lift",
    "occurred_at": "2025-03-30T23:45:00.5+01:30",
    "endpoint": "/cranes/7 ",
    "user_email": "\u00a0Mia@Harbour.test",
    "plan": "Gold",
    "metadata": {"status": " Done", "duration_ms": "075ms", "load": {"tons": 12, "kind": "steel"}},
}
#: Values no field of text accepts.
NOT_TEXT = (0, True, ["x"], {"a": "b"})


def refused():
    """(event, reason) for one fault at a time, field by field."""
    for element in (None, 3, "harbour-4", [EVENT]):
        yield element, "invalid_record"
    for name in ("customer_id", "event_type"):
        for empty in (None, "", "\u2003\n"):
            yield EVENT | {name: empty}, f"missing_{name}"
        yield {k: v for k, v in EVENT.items() if k != name}, f"missing_{name}"
    for name in ("customer_id", "event_type", "endpoint", "user_email", "plan"):
        for value in (*NOT_TEXT, "a\0b"):
            yield EVENT | {name: value}, f"invalid_{name}"
    for name in ("endpoint", "user_email", "plan"):
        yield EVENT | {name: "\t"}, f"invalid_{name}"
    yield EVENT | {"occurred_at": None}, "missing_occurred_at"
    for value in (*NOT_TEXT, "2025-04-31T01:00Z", "2025-13-01T01:00Z", "2025-03-30T01:60Z", "2025-03-30T01:00+24:00", "25-03-30T01:00Z", "2025-03-30T01Z", "2025-03-30T01:00.5Z", "2025-03-30T01:00:00.Z", "Z"):
        yield EVENT | {"occurred_at": value}, "invalid_occurred_at"
    for value in ("yesterday", "2025-03-30", "2025-03-30T01:00:00+0100", "2025-03-30T01:00:00 UTC", "2025-03-30T01:00+1:00"):
        yield EVENT | {"occurred_at": value}, "ambiguous_occurred_at"
    for value in (0, "x", [EVENT["metadata"]], {"deep": [{"\0": 1}]}, {"deep": {"er": ["\0"]}}, {"status": "\0"}):
        yield EVENT | {"metadata": value}, "invalid_metadata"
    for value in (-75, 0.75, 1e10, "75", "75 ms", "75Ms", "ms", "-75ms", "٧ms", "99999999999999999999999ms", False, [], {}):
        yield EVENT | {"metadata": {"duration_ms": value}}, "invalid_duration_ms"
    for value in (*NOT_TEXT, "", "\u3000"):
        yield EVENT | {"metadata": {"status": value}}, "invalid_status"


def run(spark, elements):
    texts = [(i, json.dumps(e)) for i, e in enumerate(elements)]
    df = spark.createDataFrame(texts, "source_index int, text string").select(
        "source_index", F.parse_json("text").alias("element")
    )
    return {r["source_index"]: r for r in normalize(df).collect()}


def test_each_fault_has_its_reason(spark):
    cases = list(refused())
    out = run(spark, [event for event, _ in cases])
    wrong = [(event, want, out[i].reason) for i, (event, want) in enumerate(cases) if out[i].reason != want]
    assert not wrong
    assert all(r.ingest_hash is None and r.customer_id is None and r.raw is not None for r in out.values())
    assert [rules_by_hand.normalize(event)[0] for event, _ in cases] == [want for _, want in cases]


def test_the_first_fault_counts(spark):
    faults = {"customer_id": 1, "event_type": "", "occurred_at": "now", "plan": 1, "metadata": {"duration_ms": "x", "status": ""}}
    reasons = []
    for name in faults:
        reasons.append(run(spark, [EVENT | faults])[0].reason)
        faults[name] = EVENT[name]
    assert reasons == ["invalid_customer_id", "missing_event_type", "ambiguous_occurred_at", "invalid_plan", "invalid_duration_ms"]


def test_fields_are_trimmed_and_moved_out_of_metadata(spark):
    r = run(spark, [EVENT])[0]
    assert r.reason is None
    assert [r.customer_id, r.event_type, r.endpoint, r.user_email, r.plan, r.status] == ["harbour-4", "Crane Lift", "/cranes/7", "Mia@Harbour.test", "Gold", "Done"]
    assert (r.duration_ms, r.occurred_at.isoformat(), r.metadata) == (75, "2025-03-30T22:15:00.500000", '{"load":{"kind":"steel","tons":12}}')
    assert r.ingest_hash == rules_by_hand.normalize(EVENT)[2]


def test_durations_within_range(spark):
    given = {0: 0, 3: 3, 3.0: 3, "000ms": 0, "2147483647ms": 2**31 - 1}
    out = run(spark, [EVENT | {"metadata": {"duration_ms": value}} for value in [*given, None]])
    assert [out[i].duration_ms for i in range(len(out))] == [*given.values(), None]


def test_other_spellings_of_an_event_have_its_hash(spark):
    same = [
        EVENT,
        dict(reversed(EVENT.items())) | {"retry": 2},
        EVENT | {"occurred_at": "2025-03-30T22:15:00.5009Z", "plan": " Gold "},
        EVENT | {"metadata": {"load": {"kind": "steel", "tons": 12.0}, "duration_ms": 75, "status": "Done"}},
    ]
    bare = {k: EVENT[k] for k in ("customer_id", "event_type", "occurred_at")}
    empty = [bare, bare | {"metadata": None, "plan": None}, bare | {"metadata": {"status": None}}]
    out = run(spark, same + empty + [EVENT | {"plan": "gold"}])
    hashes = [out[i].ingest_hash for i in range(len(out))]
    assert None not in hashes and len(set(hashes[:4])) == len(set(hashes[4:7])) == 1 and len(set(hashes)) == 3


def test_times_beyond_the_reach_of_sparks_parser(spark):
    times = {
        "2025-03-30T01:00Z": "2025-03-30T01:00:00.000Z",
        "2025-03-30T01:00-23:59": "2025-03-31T00:59:00.000Z",
        "2024-02-29T12:00:00.98765432+18:30": "2024-02-28T17:30:00.987Z",
    }
    out = run(spark, [EVENT | {"occurred_at": t} for t in times])
    assert [r.reason for r in out.values()] == [None] * 3
    assert [r.occurred_at.isoformat(timespec="milliseconds") + "Z" for _, r in sorted(out.items())] == [*times.values()]
    no_times = ("2025-02-29T01:00Z", "2025-03-30T24:00:00Z", "2025-03-30T01:00:60Z", "2025-03-30T01:00:00+05:60")
    assert {r.reason for r in run(spark, [EVENT | {"occurred_at": t} for t in no_times]).values()} == {"invalid_occurred_at"}


def test_accepted_rows_alone_pass_the_rules_once(spark, tmp_path):
    events = [EVENT, 3, EVENT | {"plan": "\0"}, EVENT | {"plan": None, "metadata": None}, EVENT | {"customer_id": " "}, EVENT]
    texts = [(i, json.dumps(e)) for i, e in enumerate(events)] + [(6, None)]
    # Written first, as in memory the rows would be normalized while the query is planned.
    spark.createDataFrame(texts, "source_index int, text string").write.parquet(f"{tmp_path}/events")
    rows = spark.read.parquet(f"{tmp_path}/events").select("source_index", F.parse_json("text").alias("element"))
    accepted = normalize(rows, accepted_only=True).drop("element")
    kept = normalize(rows).where("reason is null").drop("element")
    assert sorted(accepted.collect()) == sorted(kept.collect())
    assert [r.source_index for r in accepted.orderBy("source_index").collect()] == [0, 3, 5]
    plan = accepted.select("source_index", "metadata")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("THEN ambiguous_occurred_at") == 1


def test_refused_text_is_stored_without_nul(spark):
    row = run(spark, [{"z": ["\0"], "k\0": None}])[0]
    assert (row.reason, row.raw) == ("missing_customer_id", '{"k\ufffd":null,"z":["\ufffd"]}')


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_landed_element_matches_rules_by_hand(spark, request, which):
    base = request.getfixturevalue(which)
    files = pq.read_table(os.path.join(base, "landed_files.parquet")).to_pylist()
    expected = {}
    for f in files:
        parsed = rules_by_hand.parse_file(f["content"])
        if isinstance(parsed, str):
            continue
        for i, element in enumerate(parsed):
            reason, fact, digest = rules_by_hand.normalize(element)
            expected[(f["path"], i)] = (reason, digest)
    rows = normalize(landing.elements(read_table(spark, base, "landed_files"))).select(
        "path", "source_index", "reason", "ingest_hash"
    ).collect()
    got = {(r.path, r.source_index): (r.reason, r.ingest_hash) for r in rows}
    assert got.keys() == expected.keys()
    wrong = {k: (got[k], expected[k]) for k in expected if got[k] != expected[k]}
    assert not wrong, list(wrong.items())[:5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_file_outcomes_match_rules_by_hand(spark, request, which):
    base = request.getfixturevalue(which)
    files = pq.read_table(os.path.join(base, "landed_files.parquet")).to_pylist()
    expected = {}
    for f in files:
        parsed = rules_by_hand.parse_file(f["content"])
        expected[f["path"]] = (parsed, None) if isinstance(parsed, str) else ("ok", len(parsed))
    got = {r.path: (r.outcome, r.elements) for r in landing.classify(read_table(spark, base, "landed_files")).collect()}
    assert got == expected
