"""Reports fed by the store's stream equal the batch reports, whatever the order of files."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from meterwise.streaming import store_stream
from meterwise.streaming.store_stream import BUCKETS, COUNTED, counted_facts, not_in, uncounted
from meterwise.tables import USAGE_STORE_SCHEMA, read_table
from tests.fixtures import fact, write_store


def add_file(spark, base, rows):
    spark.createDataFrame(rows, USAGE_STORE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/usage_store.parquet")


def test_batches_before_are_searched_once(spark, tmp_path):
    base = write_store(spark, [fact(1, "t", "e", datetime(2026, 5, 1), 10)])
    plans = []

    def partial_counts(facts):
        plans.append(facts._jdf.queryExecution().toString())
        return facts.groupBy("customer_id").count()

    stream = store_stream.store_stream(spark, base)
    parts = store_stream.published_partials(spark, stream, lambda: read_table(spark, base, "source_ledger"), partial_counts, str(tmp_path))
    assert [r["count"] for r in spark.read.parquet(parts).collect()] == [1]
    # What a batch adds is worked out before it is summed, not again for the sums.
    assert plans and not any("Join" in plan for plan in plans)


def test_batches_before_are_not_shuffled(spark, tmp_path):
    at = datetime(2026, 5, 1)
    rows = [(f"h{i}", "c", at, i, at) for i in range(200)]
    with counted_facts(spark, f"{tmp_path}/counted") as table:
        for batch in range(2):
            mine = spark.createDataFrame(rows[batch * 50 : batch * 50 + 50], COUNTED)
            mine.withColumn("batch", F.lit(batch).cast("bigint")).write.insertInto(table, overwrite=True)
        new = not_in(spark.createDataFrame(rows[80:], COUNTED), spark.table(table))
        assert {row.ingest_hash for row in new.collect()} == {f"h{i}" for i in range(100, 200)}
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning") == 1
    # The files stay for the next run, which finds them by their folder.
    with counted_facts(spark, f"{tmp_path}/counted") as table:
        assert spark.table(table).count() == 100


def test_more_partitions_than_buckets_do_not_shuffle_the_batches_before(spark, tmp_path):
    at = datetime(2026, 5, 1)
    base = write_store(spark, [fact(i, "t", "e", at, i) for i in (1, 2, 2, 3)])
    store, ledger = read_table(spark, base, "usage_store"), read_table(spark, base, "source_ledger")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * BUCKETS))
    try:
        with counted_facts(spark, f"{tmp_path}/counted") as table:
            first = uncounted(store.where("duration_ms = 1"), ledger, spark.table(table))
            first.withColumn("batch", F.lit(0).cast("bigint")).write.insertInto(table, overwrite=True)
            new = uncounted(store, ledger, spark.table(table))
            assert sorted(row.duration_ms for row in new.collect()) == [2, 3]
            plan = new._jdf.queryExecution().executedPlan().toString()
            assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning(ingest_hash") == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
