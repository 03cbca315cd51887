"""Reports over a landing (files waiting to be loaded) and the loads themselves.

The read-only reports answer what a load of the landing *would* do without
writing anything; :func:`ingest_landed_files` and :func:`ingest_one_source`
perform the load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.jsontext import field, is_missing
from meterwise.functions.text import js_trim
from meterwise.functions.timeparse import parse_event_time
from meterwise.operators.ingest import (
    FACT_COLUMNS,
    LOAD_ORDER,
    element_classes,
    file_status,
    run_load,
    staged_status,
    summaries,
)
from meterwise.operators.normalize import is_string, string_value, normalize, parse_duration, with_rejection_hash
from meterwise.plans.inputs import table
from meterwise.session import configure, ensure_checkpoint_dir, work_root
from meterwise.sources import landing
from meterwise.sources.store import published, published_hashes_on_days
from meterwise.tables import Store


def _inputs(spark: SparkSession, base: str):
    files = table(spark, base, "landed_files")
    return files, table(spark, base, "usage_store"), table(spark, base, "source_ledger")


# ---------------------------------------------------------------- file level


def source_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """SHA-256 of each landed file's exact bytes, its size and landing time."""
    return landing.fingerprint(table(spark, base, "landed_files"))


def classify_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Usable JSON array, or the source-level failure, per landed file."""
    return landing.classify(table(spark, base, "landed_files"))


def explode_landed_rows(spark: SparkSession, base: str) -> DataFrame:
    """One canonical-JSON row per array element of every usable file."""
    return landing.explode_rows(table(spark, base, "landed_files"))


def sources_to_load(spark: SparkSession, base: str) -> DataFrame:
    """New contents of the landing: first file of each byte content not in the ledger."""
    files, _, ledger = _inputs(spark, base)
    prints = landing.fingerprint(files)
    return (
        prints.join(ledger.select("content_sha256"), "content_sha256", "left_anti")
        .groupBy("content_sha256")
        .agg(
            F.min_by("path", F.struct(*LOAD_ORDER)).alias("path"),
            F.count(F.lit(1)).cast("bigint").alias("copies"),
        )
    )


def skipped_sources(spark: SparkSession, base: str) -> DataFrame:
    """Landed files whose bytes were already loaded, with the earlier load."""
    files, _, ledger = _inputs(spark, base)
    prints = landing.fingerprint(files)
    return prints.join(ledger, "content_sha256").select(
        "path",
        F.col("content_sha256").alias("source_id"),
        F.col("source_uri").alias("loaded_uri"),
        F.col("created_at").alias("loaded_at"),
        F.lit(0).cast("bigint").alias("processed"),
    )


def ledger_rows_to_append(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows a load would append: one per newly loaded content."""
    files, _, ledger = _inputs(spark, base)
    return file_status(files, ledger).where(F.col("status") == "succeeded").select(
        F.col("source_id").alias("content_sha256"),
        F.col("path").alias("source_uri"),
        "byte_size",
    )


# ---------------------------------------------------------------- element level


def normalized_rows(files: DataFrame, accepted_only: bool = False) -> DataFrame:
    return normalize(landing.elements(files), accepted_only=accepted_only)


def normalize_landed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every element of every usable file as a fact or a rejection with its reason."""
    rows = normalized_rows(table(spark, base, "landed_files"))
    return rows.select("path", "source_index", "reason", *FACT_COLUMNS)


def canonical_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Metadata of accepted elements as canonical JSON without promoted keys."""
    rows = normalized_rows(table(spark, base, "landed_files"), accepted_only=True)
    return rows.select("path", "source_index", "metadata")


def compute_ingest_hash(spark: SparkSession, base: str) -> DataFrame:
    """Delivery dedup hash of every accepted element."""
    rows = normalized_rows(table(spark, base, "landed_files"), accepted_only=True)
    return rows.select("path", "source_index", "ingest_hash")


def parse_occurred_at(spark: SparkSession, base: str) -> DataFrame:
    """``occurred_at`` of each object element: UTC instant, or why it has none."""
    els = landing.elements(table(spark, base, "landed_files"))
    e = F.col("element")
    objects = els.where(F.try_variant_get(e, "$", "map<string,variant>").isNotNull())
    value = field(e, "occurred_at")
    trimmed = js_trim(string_value(value))
    has_zone, valid, instant = parse_event_time(trimmed)
    outcome = (
        F.when(is_missing(value), "missing")
        .when(~is_string(value), "invalid")
        .when(~has_zone, "ambiguous")
        .when(~valid, "invalid")
        .otherwise("ok")
    )
    return objects.select(
        "path", "source_index", outcome.alias("outcome"), F.when(outcome == "ok", instant).alias("occurred_at")
    )


def parse_duration_ms(spark: SparkSession, base: str) -> DataFrame:
    """``metadata.duration_ms`` of each element with object metadata, parsed."""
    els = landing.elements(table(spark, base, "landed_files"))
    e = F.col("element")
    meta = field(e, "metadata")
    usable = els.where(
        F.try_variant_get(e, "$", "map<string,variant>").isNotNull()
        & F.try_variant_get(meta, "$", "map<string,variant>").isNotNull()
    )
    missing, ok, duration = parse_duration(field(meta, "duration_ms"))
    outcome = F.when(missing, "missing").when(ok, "ok").otherwise("invalid")
    return usable.select(
        "path", "source_index", outcome.alias("outcome"), F.when(ok, duration).cast("int").alias("duration_ms")
    )


def landed_rejections_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Rejected elements per file and reason, over all usable files."""
    rows = normalized_rows(table(spark, base, "landed_files"))
    return (
        rows.where(F.col("reason").isNotNull())
        .groupBy("path", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rejected"))
    )


def _loadable_accepted(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accepted elements of files a load would process (new bytes, first copy)."""
    statuses = file_status(files, ledger).where(F.col("status") == "succeeded")
    loading = landing.one_row_per_element(statuses, "path", "modification_time", "source_id")
    return normalize(loading, accepted_only=True).drop("element")


def first_wins_dedup(spark: SparkSession, base: str) -> DataFrame:
    """First occurrence of each ingest hash across the landing, in load order."""
    files, _, ledger = _inputs(spark, base)
    accepted = _loadable_accepted(files, ledger)
    return accepted.groupBy("ingest_hash").agg(
        F.min_by(F.struct("path", "source_index"), F.struct(*LOAD_ORDER, "source_index")).alias("first"),
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
    ).select("ingest_hash", "first.path", "first.source_index", "occurrences")


def _new_facts(files: DataFrame, store: DataFrame, ledger: DataFrame) -> DataFrame:
    accepted = _loadable_accepted(files, ledger)
    firsts = accepted.groupBy("ingest_hash").agg(
        F.min_by(
            F.struct("modification_time", "path", "source_id", "source_index", *FACT_COLUMNS),
            F.struct(*LOAD_ORDER, "source_index"),
        ).alias("f")
    ).select("ingest_hash", "f.*")
    # Read twice below (the days to look up, then the anti-join): evaluate once.
    ensure_checkpoint_dir(files.sparkSession)
    firsts = firsts.checkpoint()
    stored = published_hashes_on_days(store, ledger, firsts)
    return firsts.join(stored, "ingest_hash", "left_anti")


def new_facts_for_store(spark: SparkSession, base: str) -> DataFrame:
    """Facts a load would append: first occurrences no published fact holds."""
    files, store, ledger = _inputs(spark, base)
    return _new_facts(files, store, ledger).select("ingest_hash", "source_id", "source_index", *FACT_COLUMNS)


def new_customers_from_landing(spark: SparkSession, base: str) -> DataFrame:
    """Tenant ids the landing introduces, with their first new fact."""
    files, store, ledger = _inputs(spark, base)
    facts = _new_facts(files, store, ledger)
    known = published(store, ledger).select("customer_id")
    return (
        facts.join(known, "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(
            F.min_by(F.struct("path", "source_index"), F.struct(*LOAD_ORDER, "source_index")).alias("first"),
            F.count(F.lit(1)).cast("bigint").alias("new_facts"),
        )
        .select(
            "customer_id",
            F.col("first.path").alias("first_path"),
            F.col("first.source_index").alias("first_index"),
            "new_facts",
        )
    )


def redelivered_elements(spark: SparkSession, base: str) -> DataFrame:
    """Per loaded file: accepted elements repeating the store or an earlier element."""
    files, store, ledger = _inputs(spark, base)
    statuses = staged_status(files, ledger)
    classes = element_classes(statuses, store, ledger)
    accepted = F.col("reason").isNull()
    counts = classes.groupBy("path").agg(
        F.count_if(accepted).cast("bigint").alias("accepted_elements"),
        F.count_if(accepted & F.col("in_store")).cast("bigint").alias("repeat_of_store"),
        F.count_if(accepted & ~F.col("in_store") & ~F.col("first_in_run")).cast("bigint").alias(
            "repeat_in_landing"
        ),
    )
    zero = F.lit(0).cast("bigint")
    return (
        statuses.where(F.col("status") == "succeeded")
        .select("path")
        .join(counts, "path", "left")
        .select(
            "path",
            *[F.coalesce(c, zero).alias(c) for c in ("accepted_elements", "repeat_of_store", "repeat_in_landing")],
        )
    )


def landed_rejection_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rejection rows a load would store, minus hashes already stored."""
    files, _, ledger = _inputs(spark, base)
    stored = table(spark, base, "rejection_store").select("rejection_hash")
    statuses = file_status(files, ledger).where(F.col("status") == "succeeded")
    loading = landing.one_row_per_element(statuses, "source_id")
    rejected = with_rejection_hash(normalize(loading).where(F.col("reason").isNotNull()))
    return (
        rejected.join(stored, "rejection_hash", "left_anti")
        .dropDuplicates(["rejection_hash"])
        .select("rejection_hash", "source_id", "source_index", "raw", "reason")
    )


# ---------------------------------------------------------------- loads


def landing_summaries(files: DataFrame, store: DataFrame, ledger: DataFrame) -> DataFrame:
    """What a load would report per file, computed without writing."""
    statuses = staged_status(files, ledger)
    return summaries(statuses, element_classes(statuses, store, ledger))


def _fresh_output(spark: SparkSession) -> str:
    return f"{work_root(spark)}/meterwise-loads/{uuid.uuid4().hex}"


def ingest_landed_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load every landed file of ``base`` into the store of ``base``.

    New rows are appended under ``out`` (default: a fresh folder in the
    session's checkpoint folder); the tables in ``base`` are only read.
    Returns one summary row per file.
    """
    configure(spark)
    out = out or _fresh_output(spark)
    store = Store.from_folder(base, f"{out}/store")
    files = table(spark, base, "landed_files")
    return run_load(spark, files, store, f"{out}/staging").summaries


def ingest_one_source(spark: SparkSession, base: str, path: str | None = None, out: str | None = None) -> DataFrame:
    """Load one landed file (default: the first in landing order) and summarize it."""
    configure(spark)
    out = out or _fresh_output(spark)
    files = table(spark, base, "landed_files")
    if path is None:
        first = files.select(*LOAD_ORDER).orderBy(*LOAD_ORDER).limit(1).select("path")
        chosen = files.join(first, "path", "left_semi")
    else:
        chosen = files.where(F.col("path") == path)
    store = Store.from_folder(base, f"{out}/store")
    return run_load(spark, chosen, store, f"{out}/staging").summaries


def ingest_counter_check(spark: SparkSession, base: str) -> DataFrame:
    """Per succeeded file: elements equal accepted + duplicate + rejected."""
    files, store, ledger = _inputs(spark, base)
    statuses = staged_status(files, ledger)
    summary = summaries(statuses, element_classes(statuses, store, ledger))
    sizes = statuses.select("path", F.size("rows").cast("bigint").alias("elements"))
    counted = F.col("accepted") + F.col("duplicate") + F.col("rejected")
    return (
        summary.where(F.col("status") == "succeeded")
        .join(sizes, "path")
        .select("path", "elements", counted.alias("counted"), (F.col("elements") == counted).alias("balanced"))
    )


def ingest_health_report(spark: SparkSession, base: str) -> DataFrame:
    """Per landing day: files, failures, skips, elements and rejection rate."""
    files, store, ledger = _inputs(spark, base)
    summary = landing_summaries(files, store, ledger)
    days = files.select("path", F.to_date("modification_time").alias("landing_date"))
    return health_rows(summary.join(days, "path"), "landing_date")


def health_rows(summary: DataFrame, key: str) -> DataFrame:
    succeeded = F.col("status") == "succeeded"
    elements = F.col("accepted") + F.col("duplicate") + F.col("rejected")
    agg = summary.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed_files"),
        F.count_if(F.col("status") == "skipped").cast("bigint").alias("skipped_files"),
        F.sum(F.when(succeeded, elements).otherwise(0)).cast("bigint").alias("elements"),
        F.sum(F.when(succeeded, F.col("rejected")).otherwise(0)).cast("bigint").alias("rejected"),
    )
    return agg.withColumn(
        "rejection_rate",
        F.when(F.col("elements") > 0, F.col("rejected").cast("double") / F.col("elements")),
    )


def ingest_landing_folder(spark: SparkSession, store_base: str, landing_folder: str, out: str) -> DataFrame:
    """Load every JSON file of ``landing_folder`` into the store of ``store_base`` once."""
    configure(spark)
    store = Store.from_folder(store_base, f"{out}/store")
    files = landing.read_landing_folder(spark, landing_folder)
    return run_load(spark, files, store, f"{out}/staging").summaries
