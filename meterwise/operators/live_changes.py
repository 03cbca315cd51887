"""Changes to the live store: loads, corrections, erasures, clean-up.

Each job reads one snapshot, writes what changes and commits it in one step. If another
job has committed meanwhile, it drops its own parts and starts again from the new
state. Two loads of one source therefore publish it once: the second finds the source
in the ledger and skips it. Jobs that correct rows rewrite the days that hold such rows
and no others. A store that has a ``daily_usage`` table gets it changed in the same commit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.metrics import event_count, timed_count, total_duration
from meterwise.operators import maintenance
from meterwise.operators.ingest import SUMMARY_SCHEMA, element_classes, rows_to_store, staged_status, summaries
from meterwise.sources.live_store import DAY, LiveStore, Part, Snapshot
from meterwise.sources.store import published_facts

DAILY_KEYS = ("customer_id", "usage_date")
DAILY_SUMS = ("event_count", "total_duration_ms", "timed_event_count")


@dataclass(frozen=True)
class Change:
    """What a job reports, and the snapshots before and after it."""

    report: DataFrame
    before: Snapshot
    after: Snapshot


def daily_usage(facts: DataFrame) -> DataFrame:
    """Rows of the ``daily_usage`` table for published facts that are counted once each."""
    return facts.groupBy("customer_id", F.to_date("occurred_at").alias("usage_date")).agg(event_count(), total_duration(), timed_count())


def _days(rows: DataFrame, day: str = DAY) -> list[date]:
    """Distinct days of ``rows``; the calendar bounds their number."""
    return sorted(r[0] for r in rows.select(day).distinct().collect())


def _grown_usage(store: LiveStore, seen: Snapshot, facts: DataFrame) -> tuple[Part, list[date]]:
    """The daily usage of the days that new facts touch: their sums are added to the stored ones."""
    days = _days(facts.select(F.to_date("occurred_at").alias(DAY)))
    old = store.read("daily_usage", seen, days).drop(DAY)
    both = old.unionByName(daily_usage(facts)).groupBy(*DAILY_KEYS).agg(*(F.sum(c).alias(c) for c in DAILY_SUMS))
    return store.write("daily_usage", both), days


def load_by(store: LiveStore, classified: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]) -> Change:
    """Load sources; ``classified(facts, ledger)`` gives their statuses and their elements' classes against a store."""
    while True:
        seen = store.snapshot()
        statuses, elements = classified(store.read("usage_store", seen), store.read("source_ledger", seen))
        files, files_folder = store.keep(statuses, "files")
        rows, rows_folder = store.keep(elements, "elements")
        report, report_folder = store.keep(summaries(files, rows).select(*SUMMARY_SCHEMA.names), "summaries")

        load_time = datetime.now(timezone.utc)
        facts, rejections, ledger_rows = rows_to_store(files, rows, store.read("rejection_store", seen), load_time)
        parts = [store.write("usage_store", facts), store.write("rejection_store", rejections), store.write("source_ledger", ledger_rows)]
        replaced = {}
        if "daily_usage" in seen.tables:
            usage, days = _grown_usage(store, seen, facts)
            parts.append(usage)
            replaced["daily_usage"] = days
        store.discard(files_folder, rows_folder)
        if not any(part.folders for part in parts):
            return Change(report, seen, seen)
        if store.commit(seen, parts, replaced):
            return Change(report, seen, store.snapshot())
        store.discard(*parts, report_folder)


def load_files(store: LiveStore, files: DataFrame) -> Change:
    """Load landed JSON array files; the report has one row per file."""

    def classified(facts: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
        statuses = staged_status(files, ledger)
        return statuses.drop("rows"), element_classes(statuses, facts, ledger)

    return load_by(store, classified)


def _change_facts(
    store: LiveStore,
    named: Callable[[DataFrame], DataFrame],
    touched: Callable[[DataFrame], DataFrame],
    change: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> Change:
    """Rewrite the days on which ``touched`` finds rows; ``change`` gives a report and the changed rows.

    The whole store is searched once, for the rows that the requests name (``named``);
    the report and the days are made from these.
    """
    while True:
        seen = store.snapshot()
        found, found_folder = store.keep(named(store.read("usage_store", seen)), "found")
        report, folder = store.keep(change(found)[0], "report")
        days = _days(touched(found))
        store.discard(found_folder)
        if not days:
            return Change(report, seen, seen)
        changed = store.write("usage_store", change(store.read("usage_store", seen, days))[1])
        parts, replaced = [changed], {"usage_store": days}
        if "daily_usage" in seen.tables:
            rows = store.read_part(changed)
            usage = daily_usage(published_facts(rows, store.read("source_ledger", seen), columns=("customer_id", "occurred_at", "duration_ms")))
            parts.append(store.write("daily_usage", usage))
            replaced["daily_usage"] = days
        if store.commit(seen, parts, replaced):
            return Change(report, seen, store.snapshot())
        store.discard(*parts, folder)


def correct_durations(store: LiveStore, corrections: DataFrame) -> Change:
    """Apply the latest correction of each fact; the report tells per correction how many rows it changed."""
    return _change_facts(
        store,
        lambda facts: facts.select("ingest_hash", "duration_ms", DAY).join(corrections.select("ingest_hash"), "ingest_hash", "left_semi"),
        lambda found: maintenance.rows_to_correct(found, corrections),
        lambda facts: maintenance.apply_duration_corrections(facts, corrections),
    )


def erase_emails(store: LiveStore, requests: DataFrame) -> Change:
    """Null the emails that were asked to be erased; the report tells per request how many rows it changed."""
    return _change_facts(
        store,
        lambda facts: maintenance.rows_to_erase(facts.select("customer_id", "user_email", DAY), requests),
        lambda found: found,
        lambda facts: maintenance.erase_user_emails(facts, requests),
    )


def roll_back_unfinished(store: LiveStore) -> Change:
    """Remove facts and rejections of sources that the ledger doesn't name; the report counts them per source.

    No load may be running: its sources aren't in the ledger yet.
    """
    while True:
        seen = store.snapshot()
        known = store.read("source_ledger", seen).select(F.col("content_sha256").alias("source_id"))
        counts, days = [], {}
        for name in ("usage_store", "rejection_store"):
            left = store.read(name, seen).join(known, "source_id", "left_anti")
            counts.append(left.groupBy("source_id").agg(F.count("*").alias(name)))
            days[name] = _days(left)
        zero = F.lit(0).cast("bigint")
        report = counts[0].join(counts[1], "source_id", "full").select(
            "source_id",
            F.coalesce("usage_store", zero).alias("fact_rows_removed"),
            F.coalesce("rejection_store", zero).alias("rejection_rows_removed"),
        )
        report, folder = store.keep(report, "report")
        if not any(days.values()):
            return Change(report, seen, seen)
        parts = [store.write(name, store.read(name, seen, days[name]).join(known, "source_id", "left_semi")) for name in days]
        if store.commit(seen, parts, days):
            return Change(report, seen, store.snapshot())
        store.discard(*parts, folder)
