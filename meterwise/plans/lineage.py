"""Lineage and registry reports over the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.plans.inputs import store_and_ledger, table
from meterwise.sources.store import published


def registry_rows(published_rows: DataFrame) -> DataFrame:
    """Per tenant id: first load, first event, distinct facts (copies counted once)."""
    return published_rows.groupBy("customer_id").agg(
        F.min("ingested_at").alias("created_at"),
        F.min("occurred_at").alias("first_occurred_at"),
        F.count_distinct("ingest_hash").cast("bigint").alias("fact_count"),
    )


def customer_registry(spark: SparkSession, base: str) -> DataFrame:
    """Every tenant id ever seen on a published fact, with when it first appeared."""
    store, ledger = store_and_ledger(spark, base)
    return registry_rows(published(store, ledger))


def customer_exists(spark: SparkSession, base: str) -> DataFrame:
    """For each tenant named in requests: has any usage ever been published for it?"""
    store, ledger = store_and_ledger(spark, base)
    asked = table(spark, base, "usage_requests").where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    seen = published(store, ledger).select("customer_id").distinct().withColumn("known", F.lit(True))
    return asked.join(seen, "customer_id", "left").select(
        "customer_id", F.coalesce("known", F.lit(False)).alias("known")
    )


def source_lineage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per ledger row: distinct facts and rejections held, and the largest index."""
    store, ledger = store_and_ledger(spark, base)
    rejections = table(spark, base, "rejection_store")
    facts = store.groupBy("source_id").agg(
        F.count_distinct("ingest_hash").cast("bigint").alias("facts"),
        F.max("source_index").alias("fact_max_index"),
    )
    rejected = rejections.groupBy("source_id").agg(
        F.count_distinct("rejection_hash").cast("bigint").alias("rejections"),
        F.max("source_index").alias("rejection_max_index"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        ledger.join(facts, ledger["content_sha256"] == facts["source_id"], "left")
        .drop("source_id")
        .join(rejected, ledger["content_sha256"] == rejected["source_id"], "left")
        .select(
            "content_sha256",
            "source_uri",
            "byte_size",
            "created_at",
            F.coalesce("facts", zero).alias("facts"),
            F.coalesce("rejections", zero).alias("rejections"),
            F.greatest("fact_max_index", "rejection_max_index").cast("int").alias("max_index"),
        )
    )


def unpublished_facts(spark: SparkSession, base: str) -> DataFrame:
    """Stored facts whose source never finished publishing (billing ignores them)."""
    store, ledger = store_and_ledger(spark, base)
    orphans = store.join(
        ledger.select(F.col("content_sha256").alias("source_id")), "source_id", "left_anti"
    )
    return orphans.groupBy("source_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("ingest_hash").cast("bigint").alias("distinct_hashes"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def repeated_ingest_hashes(spark: SparkSession, base: str) -> DataFrame:
    """Delivery duplicates already in the store: hashes held by more than one row."""
    store = table(spark, base, "usage_store")
    return (
        store.groupBy("ingest_hash")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.first("customer_id").alias("customer_id"),
            F.first("occurred_at").alias("occurred_at"),
            F.count_distinct("source_id").cast("bigint").alias("sources"),
        )
        .where(F.col("copies") > 1)
    )


def reused_source_uris(spark: SparkSession, base: str) -> DataFrame:
    """Source paths loaded with more than one distinct content."""
    ledger = table(spark, base, "source_ledger")
    return (
        ledger.groupBy("source_uri")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.min("created_at").alias("first_loaded_at"),
            F.max("created_at").alias("last_loaded_at"),
            F.sum("byte_size").cast("bigint").alias("total_bytes"),
        )
        .where(F.col("versions") >= 2)
    )


def rejections_daily_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Daily stored rejections per reason, each rejection hash counted once."""
    rejections = table(spark, base, "rejection_store").dropDuplicates(["rejection_hash"])
    return rejections.groupBy(F.to_date("rejected_at").alias("reject_date"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejections"),
        F.count_distinct("source_id").cast("bigint").alias("sources"),
    )


# ---------------------------------------------------------------- DuckDB check SQL
# DuckDB statements over the tables registered as views under their own names.

CUSTOMER_REGISTRY_SQL = """
SELECT customer_id, min(ingested_at) AS created_at, min(occurred_at) AS first_occurred_at,
       CAST(count(DISTINCT ingest_hash) AS BIGINT) AS fact_count
FROM usage_store
WHERE source_id IN (SELECT content_sha256 FROM source_ledger)
GROUP BY customer_id
"""

CUSTOMER_EXISTS_SQL = """
SELECT r.customer_id,
       EXISTS (SELECT 1 FROM usage_store u
               WHERE u.customer_id = r.customer_id
                 AND u.source_id IN (SELECT content_sha256 FROM source_ledger)) AS known
FROM (SELECT DISTINCT customer_id FROM usage_requests WHERE customer_id IS NOT NULL) r
"""

SOURCE_LINEAGE_COUNTS_SQL = """
SELECT l.content_sha256, l.source_uri, l.byte_size, l.created_at,
       CAST(coalesce(f.facts, 0) AS BIGINT) AS facts,
       CAST(coalesce(r.rejections, 0) AS BIGINT) AS rejections,
       CAST(greatest(f.mx, r.mx) AS INTEGER) AS max_index
FROM source_ledger l
LEFT JOIN (SELECT source_id, count(DISTINCT ingest_hash) AS facts, max(source_index) AS mx
           FROM usage_store GROUP BY source_id) f ON f.source_id = l.content_sha256
LEFT JOIN (SELECT source_id, count(DISTINCT rejection_hash) AS rejections, max(source_index) AS mx
           FROM rejection_store GROUP BY source_id) r ON r.source_id = l.content_sha256
"""

UNPUBLISHED_FACTS_SQL = """
SELECT source_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ingest_hash) AS BIGINT) AS distinct_hashes,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM usage_store
WHERE source_id NOT IN (SELECT content_sha256 FROM source_ledger)
GROUP BY source_id
"""

REPEATED_INGEST_HASHES_SQL = """
SELECT ingest_hash, CAST(count(*) AS BIGINT) AS copies, any_value(customer_id) AS customer_id,
       any_value(occurred_at) AS occurred_at, CAST(count(DISTINCT source_id) AS BIGINT) AS sources
FROM usage_store GROUP BY ingest_hash HAVING count(*) > 1
"""

REUSED_SOURCE_URIS_SQL = """
SELECT source_uri, CAST(count(*) AS BIGINT) AS versions, min(created_at) AS first_loaded_at,
       max(created_at) AS last_loaded_at, CAST(sum(byte_size) AS BIGINT) AS total_bytes
FROM source_ledger GROUP BY source_uri HAVING count(*) >= 2
"""

REJECTIONS_DAILY_BY_REASON_SQL = """
SELECT CAST(rejected_at AT TIME ZONE 'UTC' AS DATE) AS reject_date, reason,
       CAST(count(DISTINCT rejection_hash) AS BIGINT) AS rejections,
       CAST(count(DISTINCT source_id) AS BIGINT) AS sources
FROM rejection_store GROUP BY ALL
"""
