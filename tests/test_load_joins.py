from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meterwise.operators.ingest import file_status, run_load
from meterwise.sources import landing
from meterwise.sources.store import published_hashes_on_days
from meterwise.tables import LANDED_FILES_SCHEMA, SOURCE_LEDGER_SCHEMA, STORE_TABLES, SCHEMAS, Store, table_path

NOON = datetime(2026, 5, 1, 12)


def final_plan(rows):
    """Collected rows, and the plan as it ran."""
    return [tuple(row) for row in rows.collect()], rows._jdf.queryExecution().toString()


def test_a_load_broadcasts_nothing(spark, tmp_path):
    stored = [("a", "s1", NOON), ("a", "s1", NOON), ("b", "unfinished", NOON), ("c", "s1", NOON - timedelta(days=3))]
    store = spark.createDataFrame(stored, "ingest_hash string, source_id string, occurred_at timestamp")
    ledger = spark.createDataFrame([("s1", "file:/s1.json", 2, NOON)], SOURCE_LEDGER_SCHEMA)
    facts = spark.createDataFrame([("a", NOON), ("b", NOON), ("new", NOON)], "ingest_hash string, occurred_at timestamp")
    found, plan = final_plan(published_hashes_on_days(store, ledger, facts))
    assert found == [("a",)] and "Broadcast" not in plan

    files = spark.createDataFrame([("file:/a.json", NOON, 2, bytearray(b"[]")), ("file:/b.json", NOON, 1, bytearray(b"["))], LANDED_FILES_SCHEMA)
    found, plan = final_plan(file_status(files, ledger).select("path", "status"))
    assert sorted(found) == [("file:/a.json", "succeeded"), ("file:/b.json", "failed")] and "Broadcast" not in plan

    for name in STORE_TABLES:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    kept = Store.from_folder(str(tmp_path), f"{tmp_path}/appended")
    # An event made up for the test.
    event = b'[{"customer_id": "c", "event_type": "login", "occurred_at": "2026-05-01T10:00:00Z"}]'
    landed = spark.createDataFrame([("file:/c.json", NOON, len(event), bytearray(event))], LANDED_FILES_SCHEMA)
    run_load(spark, landed, kept, f"{tmp_path}/work", load_id="first")
    found, plan = final_plan(kept.read(spark, "usage_store").select("customer_id"))
    assert found == [("c",)] and "Broadcast" not in plan


def test_landed_files_are_parsed_behind_the_shuffle_only(spark, tmp_path):
    texts = ['[{"a": 1}, null, 3]', "[]", '{"a": 1}', "[1", "\ufeff[[]]", None]
    rows = [(f"/landing/{i}.json", datetime(2026, 1, 1), 1, text and bytearray(text.encode())) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, LANDED_FILES_SCHEMA).write.parquet(f"{tmp_path}/files")
    elements = landing.elements(spark.read.parquet(f"{tmp_path}/files"))
    found = elements.select("path", "source_index", F.to_json("element")).collect()
    assert sorted(map(tuple, found)) == [("/landing/0.json", 0, '{"a":1}'), ("/landing/0.json", 1, "null"), ("/landing/0.json", 2, "3"), ("/landing/4.json", 0, "[]")]
    parsing, spreading = elements._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "from_json" in parsing and "from_json" not in spreading
