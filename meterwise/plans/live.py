"""Jobs on the live store: the nightly run, loads side by side, clean-up, the daily rollup.

Each job starts a live store under ``out`` (default: a fresh folder in the session's
checkpoint folder) from the tables of ``base``, which are only read. Where a live store
exists already, use :mod:`meterwise.operators.live_changes` on it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.metrics import month_of, safe_integer
from meterwise.operators.live_changes import correct_durations, daily_usage, erase_emails, load_files, roll_back_unfinished
from meterwise.plans.inputs import table
from meterwise.plans.periodic import SERIES
from meterwise.session import configure, work_root
from meterwise.sources.landing import parsed_files
from meterwise.sources.live_store import LiveStore, Snapshot
from meterwise.sources.store import published_facts
from meterwise.tables import STORE_TABLES


def _store(spark: SparkSession, base: str, out: str | None, more: dict[str, DataFrame] | None = None) -> LiveStore:
    configure(spark)
    root = out or f"{work_root(spark)}/meterwise-live/{uuid.uuid4().hex}"
    return LiveStore.create(spark, root, {name: table(spark, base, name) for name in STORE_TABLES} | (more or {}))


def monthly_bills(store: LiveStore, seen: Snapshot | None = None) -> DataFrame:
    """Per tenant and UTC month: events, duration sum and users, from the published facts of the store.

    Facts are summed per email first, so that a tenant with many facts isn't counted in one task.
    """
    seen = seen or store.snapshot()
    facts = published_facts(store.read("usage_store", seen), store.read("source_ledger", seen), columns=(*SERIES, "user_email"))
    by_user = facts.groupBy("customer_id", month_of().alias("month"), "user_email").agg(F.count("*").alias("n"), F.sum(F.col("duration_ms").cast("bigint")).alias("ms"))
    return by_user.groupBy("customer_id", "month").agg(
        F.sum("n").alias("event_count"),
        safe_integer(F.coalesce(F.sum("ms"), F.lit(0).cast("bigint")), "total_duration_ms").alias("total_duration_ms"),
        F.count("user_email").alias("users"),
    )


def nightly_billing_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the landing, correct durations, erase emails, then bill every tenant by month from the same store."""
    store = _store(spark, base, out)
    load_files(store, table(spark, base, "landed_files"))
    correct_durations(store, table(spark, base, "duration_corrections"))
    erase_emails(store, table(spark, base, "erasure_requests"))
    return monthly_bills(store)


def concurrent_landing_loads(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Two loads of the whole landing at once on one store, reported per distinct source."""
    store, files = _store(spark, base, out), table(spark, base, "landed_files")
    with ThreadPoolExecutor(2) as pool:
        loads = [pool.submit(load_files, store, files) for _ in range(2)]
        first, second = (load.result().report for load in loads)
    return delivery_of_sources(files, first.unionByName(second), store.read("source_ledger"))


def delivery_of_sources(files: DataFrame, reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per distinct content of the usable files, what became of it in the loads of ``reports``."""
    copies = parsed_files(files).where("outcome = 'ok'").groupBy("source_id").agg(F.count("*").alias("copies"))
    counted = reports.where("source_id is not null").groupBy("source_id").agg(
        F.count_if(F.col("status") == "succeeded").alias("succeeded_loads"),
        F.count_if(F.col("status") == "skipped").alias("skipped_loads"),
        F.sum(F.col("accepted") + F.col("duplicate") + F.col("rejected")).alias("elements"),
    )
    held = ledger.groupBy(F.col("content_sha256").alias("source_id")).agg(F.count("*").alias("ledger_rows"))
    joined = copies.join(counted, "source_id", "left").join(held, "source_id", "left")
    return joined.select("source_id", "copies", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("succeeded_loads", "skipped_loads", "elements", "ledger_rows")))


def roll_back_unfinished_loads(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Remove what loads that never finished have left in the store, and report it per source."""
    return roll_back_unfinished(_store(spark, base, out)).report


def refresh_daily_rollup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the landing into a store with a daily rollup, and report the tenant-days that the load changed."""
    facts = published_facts(table(spark, base, "usage_store"), table(spark, base, "source_ledger"), columns=SERIES)
    store = _store(spark, base, out, {"daily_usage": daily_usage(facts)})
    load = load_files(store, table(spark, base, "landed_files"))
    return changed_days(store, load.before, load.after)


def changed_days(store: LiveStore, before: Snapshot, after: Snapshot) -> DataFrame:
    """Tenant-days whose number of events differs between two snapshots; only days with other files are read."""
    old, new = (set(s.tables.get("daily_usage", ())) for s in (before, after))
    days = {day for day, _ in old ^ new}

    def sums(seen: Snapshot, suffix: str) -> DataFrame:
        rows = store.read("daily_usage", seen, days)
        return rows.select("customer_id", "usage_date", F.col("event_count").alias(f"events_{suffix}"), F.col("total_duration_ms").alias(f"duration_{suffix}_ms"))

    both = sums(before, "before").join(sums(after, "after"), ["customer_id", "usage_date"], "full")
    filled = both.select("customer_id", "usage_date", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("events_before", "duration_before_ms", "events_after", "duration_after_ms")))
    return filled.where("events_before <> events_after")
