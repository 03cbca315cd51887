"""Reports kept current while facts stream into the store.

A fact counts once its source is published, and once however often it is stored.
A load writes its facts before its ledger row, so a fact may arrive before it is
publishable; such facts wait in a *pending* set carried from batch to batch until
the ledger names their source. A report also counts facts that were published after
the last batch, without taking them off that set. Copies are dropped only after that check, and
against the hashes of all batches before, so neither the order nor the distance
of two copies matters. Each micro-batch writes its partial aggregate
(``batch=<id>``, overwritten on replay) and the report is the roll-up of all
partials.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.plans.defaults import DEFAULT_LATE_GRACE_DAYS
from meterwise.plans.periodic import late_rows
from meterwise.session import configure, work_root
from meterwise.sources.store import published
from meterwise.streaming.deltas import all_batches, batch_folder, last_output, previous_output, run_available, table_stream
from meterwise.tables import USAGE_STORE_SCHEMA, path_exists, read_table

#: What is kept of each counted fact: its hash and what the reports are made of.
COUNTED = "ingest_hash string, customer_id string, occurred_at timestamp, duration_ms int, ingested_at timestamp"

#: Buckets of the counted facts' hashes; fixed, since all batches under one folder must agree.
BUCKETS = 32


def store_stream(spark: SparkSession, base: str, files_per_batch: int = 8) -> DataFrame:
    """The ``usage_store`` table of ``base`` as a stream."""
    return table_stream(spark, base, "usage_store", USAGE_STORE_SCHEMA, files_per_batch)


@contextmanager
def counted_facts(spark: SparkSession, folder: str) -> Iterator[str]:
    """Name of a table over ``folder``, with the counted facts of each batch in buckets by hash.

    A batch is dealt to the buckets when it is compared with the batches before, which stay
    where they are. Only the name is dropped in the end, not the files.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    place = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    table = f"meterwise_counted_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table} ({COUNTED}, batch BIGINT) USING parquet PARTITIONED BY (batch) "
        f"CLUSTERED BY (ingest_hash) INTO {BUCKETS} BUCKETS LOCATION :place",
        {"place": place},
    )
    try:
        if path_exists(spark, folder):  # the batches of earlier runs
            spark.catalog.recoverPartitions(table)
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")


def not_in(facts: DataFrame, earlier: DataFrame) -> DataFrame:
    """``facts`` whose hash is not among ``earlier`` ones of :func:`counted_facts`, which are not shuffled.

    ``facts`` are dealt to the same buckets. With more partitions than that, Spark would shuffle ``earlier`` to match them.
    """
    dealt = facts.repartition(BUCKETS, "ingest_hash")
    return dealt.join(earlier.select("ingest_hash").hint("merge"), "ingest_hash", "left_anti")


def uncounted(candidates: DataFrame, ledger: DataFrame, earlier: DataFrame) -> DataFrame:
    """Published facts of ``candidates``, once each, that are not among the ``earlier`` ones of :func:`counted_facts`."""
    # A copy has the time of its fact, so only facts of the same days can be copies. Facts without a time may be of any day.
    day = F.to_date("occurred_at")
    days = [row[0] for row in candidates.select(day).distinct().collect()]
    facts = published(candidates, ledger).select(*[column.split()[0] for column in COUNTED.split(", ")])
    # Copies are dropped last: they are in one bucket by then and need no shuffle of their own.
    return not_in(facts, earlier.where(day.isNull() | day.isin(days))).dropDuplicates(["ingest_hash"])


def published_partials(
    spark: SparkSession,
    stream: DataFrame,
    read_ledger: Callable[[], DataFrame],
    partial: Callable[[DataFrame], DataFrame],
    out: str,
) -> str:
    """Run ``partial`` over each batch of newly published facts; return the partials folder."""
    pending_root, parts, counted = f"{out}/pending", f"{out}/partials", f"{out}/counted"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = batch.unionByName(previous_output(spark, pending_root, batch_id, USAGE_STORE_SCHEMA))
        ledger = read_ledger()
        still = candidates.join(
            ledger.select(F.col("content_sha256").alias("source_id")), "source_id", "left_anti"
        )
        still.write.mode("overwrite").parquet(batch_folder(pending_root, batch_id))
        new = uncounted(candidates, ledger, spark.table(table).where(F.col("batch") < batch_id))
        # Written once and read back, so that the batches before are searched once.
        new.withColumn("batch", F.lit(batch_id).cast("bigint")).write.insertInto(table, overwrite=True)
        new = spark.table(table).where(F.col("batch") == batch_id).drop("batch")
        partial(new).write.mode("overwrite").parquet(batch_folder(parts, batch_id))

    configure(spark)
    with counted_facts(spark, counted) as table:
        run_available(stream, per_batch, f"{out}/checkpoint")
    return parts


def _run(spark: SparkSession, base: str, partial, out: str | None, name: str) -> DataFrame:
    configure(spark)
    out = out or f"{work_root(spark)}/meterwise-{name}/{uuid.uuid4().hex}"
    parts = published_partials(
        spark, store_stream(spark, base), lambda: read_table(spark, base, "source_ledger"), partial, out
    )
    # What was published since the last batch is counted anew by each report until a batch takes it up.
    waiting = last_output(spark, f"{out}/pending", USAGE_STORE_SCHEMA)
    since = f"{out}/since/{uuid.uuid4().hex}"
    with counted_facts(spark, f"{out}/counted") as table:
        late = partial(uncounted(waiting, read_table(spark, base, "source_ledger"), spark.table(table)))
        late.write.parquet(since)
    late = spark.read.schema(late.schema).parquet(since)
    return all_batches(spark, parts, late.schema).select(late.columns).unionByName(late)


def _daily_partial(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id", F.to_date("occurred_at").alias("usage_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.sum(F.col("duration_ms").cast("bigint")).alias("total_duration_ms"),
        F.count("duration_ms").cast("bigint").alias("timed_event_count"),
    )


def stream_tenant_daily_usage(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per tenant and UTC day, kept current as facts stream in (late facts to their day)."""
    parts = _run(spark, base, _daily_partial, out, "daily")
    return parts.groupBy("customer_id", "usage_date").agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.coalesce(F.sum("total_duration_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms"),
        F.sum("timed_event_count").cast("bigint").alias("timed_event_count"),
    )


def _registry_partial(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id").agg(
        F.min("ingested_at").alias("created_at"),
        F.min("occurred_at").alias("first_occurred_at"),
        F.count_distinct("ingest_hash").cast("bigint").alias("fact_count"),
    )


def stream_customer_registry(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The customer registry maintained incrementally from the fact stream."""
    parts = _run(spark, base, _registry_partial, out, "registry")
    return parts.groupBy("customer_id").agg(
        F.min("created_at").alias("created_at"),
        F.min("first_occurred_at").alias("first_occurred_at"),
        F.sum("fact_count").cast("bigint").alias("fact_count"),
    )


def _late_partial(facts: DataFrame) -> DataFrame:
    return late_rows(facts, DEFAULT_LATE_GRACE_DAYS).groupBy(
        "customer_id", F.date_format("occurred_at", "yyyy-MM").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_events"),
        F.sum(F.col("duration_ms").cast("bigint")).alias("late_duration_ms"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def stream_late_restatement(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per tenant-month count of late facts reopening a closed month, as facts stream in."""
    parts = _run(spark, base, _late_partial, out, "late")
    return parts.groupBy("customer_id", "month").agg(
        F.sum("late_events").cast("bigint").alias("late_events"),
        F.coalesce(F.sum("late_duration_ms"), F.lit(0)).cast("bigint").alias("late_duration_ms"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
