"""Sanity alarms learned from each tenant's or producer's own history.

Both monitors work on small per-day aggregates (one row per tenant-day or
producer-day), so their windows, partitioned by tenant or producer, hold at
most one row per day of history however large the tenant is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.plans.inputs import store_and_ledger, table
from meterwise.plans.periodic import daily_rows
from meterwise.sources.store import published_facts

# A producer is named by the source file name without its sequence number and
# extension: ``usage_p00_000123.json`` comes from producer ``usage_p00``.
PRODUCER_PATTERN = r"([^/]+?)_[0-9]+\.[A-Za-z0-9]+$"


def _trailing(partition: str, days: int) -> Window:
    return (
        Window.partitionBy(partition)
        .orderBy(F.unix_date(F.col("day")))
        .rangeBetween(-days, -1)
    )


def with_silent_days(daily: DataFrame, days: int) -> DataFrame:
    """Add days without usage, with counts of 0, for up to ``days`` days after each day with usage.

    They end with the newest day of any tenant. A longer silence is the tenant's new
    normal, and a far-off date in the data can't produce years of empty days.
    """
    newest = daily.agg(F.max("day")).scalar()
    in_order = Window.partitionBy("customer_id").orderBy("day")
    before_next = F.date_sub(F.lead("day").over(in_order), 1)
    until = F.least(F.coalesce(before_next, newest), F.date_add("day", days))
    spans = daily.withColumns({"first_day": F.min("day").over(in_order), "until": until})
    filled = spans.withColumn("date", F.explode(F.sequence("day", "until")))
    used = F.col("date") == F.col("day")
    return filled.select(
        "customer_id",
        F.col("date").alias("day"),
        "first_day",
        *[F.when(used, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("event_count", "total_duration_ms")],
    )


def usage_anomalies(daily: DataFrame, history_days: int = 28, min_history_days: int = 7,
                    threshold: float = 3.0, min_change: int = 10) -> DataFrame:
    """Tenant-days whose event count departs from the tenant's trailing baseline.

    Baseline: mean and standard deviation of daily event counts over the
    ``history_days`` calendar days before (fewer if the tenant is newer), days
    without usage counting as 0. Such days are judged too, so a tenant that goes
    silent is seen. A day is flagged when its z-score exceeds ``threshold`` in
    either direction, the tenant has at least ``min_history_days`` of history, and
    the change is at least ``min_change`` events (so tiny tenants do not page).
    """
    d = with_silent_days(daily.withColumnRenamed("usage_date", "day"), history_days)
    w = _trailing("customer_id", history_days)
    total = F.coalesce(F.sum("event_count").over(w), F.lit(0))
    squares = F.coalesce(F.sum(F.col("event_count") * F.col("event_count")).over(w), F.lit(0))
    age = F.datediff("day", "first_day")
    days = F.greatest(F.least(age, F.lit(history_days)), F.lit(1))
    scored = d.select(
        "customer_id",
        "day",
        "event_count",
        "total_duration_ms",
        age.alias("history_days"),
        (total / days).alias("baseline_mean"),
        (squares / days).alias("_mean_sq"),
    )
    std = F.sqrt(F.greatest(F.col("_mean_sq") - F.col("baseline_mean") ** 2, F.lit(0.0)))
    change = F.col("event_count") - F.col("baseline_mean")
    z: Column = F.when(std > 0, change / std)
    flagged = (
        (F.col("history_days") >= min_history_days)
        & (F.abs(change) >= min_change)
        & F.coalesce(F.abs(z) > threshold, change != 0)
    )
    return scored.select(
        "customer_id",
        F.col("day").alias("usage_date"),
        "event_count",
        "total_duration_ms",
        F.round("baseline_mean", 3).alias("baseline_mean"),
        F.round(std, 3).alias("baseline_std"),
        F.round(z, 3).alias("z_score"),
        F.when(change > 0, "spike").otherwise("drop").alias("direction"),
        flagged.alias("anomaly"),
    )


def tenant_usage_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Tenant-days departing from the tenant's own normal daily usage."""
    store, ledger = store_and_ledger(spark, base)
    facts = published_facts(store, ledger, columns=("customer_id", "occurred_at", "duration_ms"))
    return usage_anomalies(daily_rows(facts))


def producer_days(store: DataFrame, ledger: DataFrame, rejections: DataFrame) -> DataFrame:
    """Per producer and UTC day of publishing: elements stored and rejected."""
    sources = ledger.select(
        F.col("content_sha256").alias("source_id"),
        F.regexp_extract("source_uri", PRODUCER_PATTERN, 1).alias("producer"),
        F.to_date("created_at").alias("day"),
    )
    facts = store.groupBy("source_id").agg(F.count_distinct("ingest_hash").alias("facts"))
    rejected = rejections.groupBy("source_id").agg(F.count_distinct("rejection_hash").alias("rejected"))
    per_source = (
        sources.join(facts, "source_id", "left")
        .join(rejected, "source_id", "left")
        .fillna(0, ["facts", "rejected"])
    )
    return per_source.groupBy("producer", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("sources"),
        F.sum(F.col("facts") + F.col("rejected")).cast("bigint").alias("elements"),
        F.sum("rejected").cast("bigint").alias("rejected"),
    )


def rejection_spikes(days: DataFrame, history_days: int = 28, floor: float = 0.05,
                     threshold: float = 3.0) -> DataFrame:
    """Producer-days whose rejection rate spikes above the producer's history.

    Baseline rate = rejected / elements over the previous ``history_days``
    days. A day is a spike when its rate exceeds ``floor`` (one rejected row
    alone never pages) and lies more than ``threshold`` binomial standard
    errors above the baseline; with no history the floor alone decides.
    """
    w = _trailing("producer", history_days)
    base_rej = F.coalesce(F.sum("rejected").over(w), F.lit(0))
    base_all = F.coalesce(F.sum("elements").over(w), F.lit(0))
    scored = days.select(
        "*",
        F.when(F.col("elements") > 0, F.col("rejected") / F.col("elements")).alias("rejection_rate"),
        F.when(base_all > 0, base_rej / base_all).alias("baseline_rate"),
    )
    p = F.col("baseline_rate")
    se = F.sqrt(p * (1 - p) / F.col("elements"))
    above = F.when(p.isNull(), F.lit(True)).when(se > 0, (F.col("rejection_rate") - p) / se > threshold).otherwise(
        F.col("rejection_rate") > p
    )
    spike = F.coalesce((F.col("rejection_rate") > floor) & above, F.lit(False))
    return scored.select(
        "producer",
        "day",
        "sources",
        "elements",
        "rejected",
        F.round("rejection_rate", 6).alias("rejection_rate"),
        F.round("baseline_rate", 6).alias("baseline_rate"),
        spike.alias("spike"),
    )


def rejection_spike_detection(spark: SparkSession, base: str) -> DataFrame:
    """Per producer and day: rejection rate against the producer's own history."""
    store, ledger = store_and_ledger(spark, base)
    return rejection_spikes(producer_days(store, ledger, table(spark, base, "rejection_store")))


def publish_latency(store: DataFrame, ledger: DataFrame, rejections: DataFrame, sla_minutes: int = 60) -> DataFrame:
    """Per published source: load start (its rows' load time), publish time, latency.

    A load stamps every fact and rejection of a source with the time it ran
    and writes the ledger row when it finishes, so the gap is how long the
    source took to become billable. Sources without rows (empty arrays) have
    no load start and no latency.
    """
    started = (
        store.select("source_id", F.col("ingested_at").alias("t"))
        .unionByName(rejections.select("source_id", F.col("rejected_at").alias("t")))
        .groupBy("source_id")
        .agg(F.min("t").alias("load_started_at"))
    )
    joined = ledger.join(started, ledger["content_sha256"] == started["source_id"], "left")
    seconds = F.unix_micros("created_at") - F.unix_micros("load_started_at")
    return joined.select(
        "content_sha256",
        "source_uri",
        "load_started_at",
        F.col("created_at").alias("published_at"),
        (seconds / F.lit(1_000_000)).alias("publish_seconds"),
        F.coalesce(seconds > F.lit(sla_minutes * 60 * 1_000_000), F.lit(False)).alias("over_sla"),
    )


def source_publish_latency(spark: SparkSession, base: str, sla_minutes: int = 60) -> DataFrame:
    """How long each published source took from load start to billable, with an SLA flag."""
    store, ledger = store_and_ledger(spark, base)
    return publish_latency(store, ledger, table(spark, base, "rejection_store"), sla_minutes)
