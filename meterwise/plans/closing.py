"""What closed months were billed, and what is due for them now.

A month closes some days after it ends. The invoice counts the facts that were loaded by
then, with the durations they had. Facts that arrive later and corrections of durations
change what is due, whenever they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.metrics import month_of, safe_integer
from meterwise.operators.maintenance import winning_corrections
from meterwise.plans.billing import PUBLISHED_FACTS_CTE
from meterwise.plans.defaults import DEFAULT_LATE_GRACE_DAYS
from meterwise.plans.inputs import store_and_ledger, table
from meterwise.plans.periodic import SERIES
from meterwise.sources.store import published_facts


def true_up(facts: DataFrame, corrections: DataFrame, grace_days: int) -> DataFrame:
    """Per tenant and month whose bill changes: events and duration billed at closing, due now, and the change."""
    month_end = F.timestamp_add("MONTH", F.lit(1), F.date_trunc("MONTH", "occurred_at"))
    at_closing = F.col("ingested_at") < F.timestamp_add("DAY", F.lit(grace_days), month_end)
    winners = winning_corrections(corrections).withColumn("corrected", F.lit(True))
    known = facts.join(winners, "ingest_hash", "left")
    now = F.when(F.col("corrected"), F.col("new_duration_ms")).otherwise(F.col("duration_ms")).cast("bigint")

    def total(duration, name: str):
        return safe_integer(F.coalesce(F.sum(duration), F.lit(0).cast("bigint")), name).alias(name)

    sums = known.groupBy("customer_id", month_of().alias("month")).agg(
        F.count_if(at_closing).alias("billed_events"),
        total(F.when(at_closing, F.col("duration_ms").cast("bigint")), "billed_duration_ms"),
        F.count("*").alias("due_events"),
        total(now, "due_duration_ms"),
    )
    changes = sums.select(
        "*",
        (F.col("due_events") - F.col("billed_events")).alias("event_change"),
        (F.col("due_duration_ms") - F.col("billed_duration_ms")).alias("duration_change_ms"),
    )
    return changes.where("event_change <> 0 or duration_change_ms <> 0")


def month_close_true_up(spark: SparkSession, base: str, grace_days: int = DEFAULT_LATE_GRACE_DAYS) -> DataFrame:
    """Adjustments to closed months after late facts and duration corrections; stored facts stay as they are."""
    store, ledger = store_and_ledger(spark, base)
    facts = published_facts(store, ledger, columns=(*SERIES, "ingested_at"))
    return true_up(facts, table(spark, base, "duration_corrections"), grace_days)


MONTH_CLOSE_TRUE_UP_SQL = f"""
WITH {PUBLISHED_FACTS_CTE},
winners AS (
  SELECT ingest_hash, duration_ms AS new_ms FROM duration_corrections
  QUALIFY row_number() OVER (PARTITION BY ingest_hash ORDER BY requested_at DESC, correction_id DESC) = 1
),
known AS (
  SELECT p.customer_id, strftime(occurred_at AT TIME ZONE 'UTC', '%Y-%m') AS month, p.duration_ms AS old_ms,
         CASE WHEN w.ingest_hash IS NULL THEN p.duration_ms ELSE w.new_ms END AS new_ms,
         ingested_at AT TIME ZONE 'UTC' < date_trunc('month', occurred_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH + INTERVAL {DEFAULT_LATE_GRACE_DAYS} DAY AS billed
  FROM published p LEFT JOIN winners w USING (ingest_hash)
),
sums AS (
  SELECT customer_id, month, count(*) FILTER (billed) AS billed_events, coalesce(sum(old_ms) FILTER (billed), 0)::BIGINT AS billed_duration_ms,
         count(*) AS due_events, coalesce(sum(new_ms), 0)::BIGINT AS due_duration_ms
  FROM known GROUP BY ALL
)
SELECT *, due_events - billed_events AS event_change, due_duration_ms - billed_duration_ms AS duration_change_ms
FROM sums WHERE event_change <> 0 OR duration_change_ms <> 0
"""
