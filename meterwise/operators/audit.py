"""The store's declared constraints as violation counts.

Parquet enforces no key, check or reference, so each constraint of the store
becomes a count of offending rows; a healthy store reports zeros. Every check
is a conditional count, taken per key first so that the same pass over a table
also counts the rows beyond the first of each key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.text import js_trim
from meterwise.vocab import REJECTION_REASONS

HEX64 = r"\A[0-9a-f]{64}\z"

STORE_REQUIRED = ("ingest_hash", "source_id", "source_index", "customer_id", "event_type",
                  "occurred_at", "metadata", "ingested_at")
LEDGER_REQUIRED = ("content_sha256", "source_uri", "byte_size", "created_at")
REJECTION_REQUIRED = ("rejection_hash", "source_id", "source_index", "raw", "reason", "rejected_at")


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _any_null(cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _violations(rows: DataFrame, key: str, checks: dict[str, Column]) -> DataFrame:
    """``check_name, violations`` of one table, with its rows beyond the first of each ``key``."""
    per_key = rows.groupBy(key).agg(
        (F.count(F.lit(1)) - 1).alias(f"dup_{key}"), *[_count(bad).alias(name) for name, bad in checks.items()]
    )
    names = [f"dup_{key}", *checks]
    return per_key.agg(*[F.sum(name).alias(name) for name in names]).unpivot([], names, "check_name", "violations")


def audit(store: DataFrame, ledger: DataFrame, rejections: DataFrame) -> DataFrame:
    """One row per check: ``check_name, violations``. A check of several tables sums them."""
    known = ledger.select(F.col("content_sha256").alias("source_id"), F.lit(True).alias("_known")).distinct()
    orphan = F.col("_known").isNull()
    found = [
        _violations(store.join(known, "source_id", "left"), "ingest_hash", {
            "blank_customer_id": js_trim(F.col("customer_id")) == "",
            "blank_event_type": js_trim(F.col("event_type")) == "",
            "bad_ingest_hash": ~F.col("ingest_hash").rlike(HEX64),
            "negative_source_index": F.col("source_index") < 0,
            "negative_duration": F.col("duration_ms") < 0,
            "null_required": _any_null(STORE_REQUIRED),
            "orphan_fact_source": orphan,
        }),
        _violations(ledger, "content_sha256", {
            "bad_content_sha256": ~F.col("content_sha256").rlike(HEX64),
            "negative_byte_size": F.col("byte_size") < 0,
            "null_required": _any_null(LEDGER_REQUIRED),
        }),
        _violations(rejections.join(known, "source_id", "left"), "rejection_hash", {
            "bad_rejection_hash": ~F.col("rejection_hash").rlike(HEX64),
            "bad_reason": ~F.col("reason").isin(*REJECTION_REASONS),
            "negative_source_index": F.col("source_index") < 0,
            "null_required": _any_null(REJECTION_REQUIRED),
            "orphan_rejection_source": orphan,
        }),
    ]
    violations = F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations")
    return reduce(DataFrame.unionByName, found).groupBy("check_name").agg(violations)
