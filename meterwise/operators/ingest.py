"""Loading landed files into the store.

Per file, in landing order (``modification_time``, then ``path``):

* ``failed`` when the bytes are not a usable JSON array (``invalid_utf8``,
  ``invalid_json``, ``root_not_array``); nothing is written;
* ``skipped`` when the same bytes were published before (ledger) or an
  earlier file of this landing carries them; nothing is written;
* ``succeeded`` otherwise: each element is *rejected* (first failing rule),
  *duplicate* (its ingest hash is on a published fact or on an earlier
  element of the landing) or *accepted*.

Publishing is all-or-nothing per file without transactions: facts and
rejections are written first, the ledger rows last. Readers see a load's rows
only once its ledger rows exist, so what a load that stopped half-way has left
stays invisible for good, also after another load has published the same
sources; and loading the same landing again finds every source in the ledger and
writes nothing.

Dedup keys are SHA-256 hashes, so the shuffles on them are uniform whatever
the tenant skew; the ordering windows are partitioned by content hash (copies
of one file) or by ingest hash (copies of one event), both small groups.

A stream runs a load for every few files, and each table that is broadcast passes
through the driver each time. So a load joins everything by a shuffle.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.operators.normalize import normalize, with_rejection_hash
from meterwise.sources import landing
from meterwise.session import ensure_checkpoint_dir
from meterwise.sources.store import published_hashes_on_days
from meterwise.tables import Store

FACT_COLUMNS = (
    "customer_id",
    "event_type",
    "endpoint",
    "user_email",
    "plan",
    "occurred_at",
    "duration_ms",
    "status",
    "metadata",
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("source_duplicate", T.BooleanType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("duplicate", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("rejected_by_reason", T.MapType(T.StringType(), T.LongType())),
    ]
)

LOAD_ORDER = ("modification_time", "path")


def file_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed file: ``path, modification_time, byte_size, source_id, outcome, rows, status``.

    ``status`` is ``failed``, ``skipped`` or ``succeeded``; ``in_ledger`` and
    ``first_of_bytes`` say why a usable file was skipped.
    """
    prints = landing.fingerprint(files).withColumnRenamed("content_sha256", "source_id")
    return with_status(landing.parsed_files(files), prints, ledger)


def with_status(parsed: DataFrame, prints: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``in_ledger``, ``first_of_bytes`` and ``status`` to files with a ``path`` and an ``outcome``.

    ``prints`` names each file's content: ``path``, ``modification_time``, ``source_id``.
    """
    known = ledger.select(F.col("content_sha256").alias("source_id"), F.lit(True).alias("in_ledger"))
    firsts = prints.groupBy("source_id").agg(F.min(F.struct(*LOAD_ORDER))["path"].alias("first_path"))
    # Decided on fingerprints, so that parsed files needn't travel to be compared.
    flags = (
        prints.join(firsts.hint("merge"), "source_id")
        .join(known.dropDuplicates(["source_id"]).hint("merge"), "source_id", "left")
        .select(
            "path",
            F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
            (F.col("path") == F.col("first_path")).alias("first_of_bytes"),
        )
    )
    # Parsed files are dealt by path already; flags dealt alike come to them.
    flagged = parsed.join(landing.spread(flags).hint("shuffle_hash"), "path")
    status = (
        F.when(F.col("outcome") != "ok", "failed")
        .when(F.col("in_ledger") | ~F.col("first_of_bytes"), "skipped")
        .otherwise("succeeded")
    )
    return flagged.withColumn("status", status)


def staged_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """:func:`file_status` evaluated once (files are parsed once per load)."""
    ensure_checkpoint_dir(files.sparkSession)
    return file_status(files, ledger).checkpoint()


def element_classes(statuses: DataFrame, store: DataFrame, ledger: DataFrame) -> DataFrame:
    """Normalized elements of succeeded files with their class.

    ``klass`` is ``rejected``, ``duplicate`` or ``accepted``; ``in_store``
    marks accepted elements whose hash is on a published fact, ``first_in_run``
    the first accepted element of each hash in load order.
    """
    loading = statuses.where(F.col("status") == "succeeded").select(
        "path",
        "modification_time",
        "source_id",
        F.posexplode("rows").alias("source_index", "element"),
    )
    return classify_elements(loading.withColumn("source_index", F.col("source_index").cast("int")), store, ledger)


def classify_elements(loading: DataFrame, store: DataFrame, ledger: DataFrame) -> DataFrame:
    """:func:`element_classes` of elements with ``path, modification_time, source_id, source_index, element``."""
    rows = with_rejection_hash(normalize(loading))
    # Normalized rows feed both the dedup lookup and the classification; the
    # checkpoint (in the shared checkpoint folder) evaluates them once.
    ensure_checkpoint_dir(loading.sparkSession)
    return classify_rows(rows.drop("element").checkpoint(), store, ledger)


def classify_rows(rows: DataFrame, store: DataFrame, ledger: DataFrame) -> DataFrame:
    """:func:`element_classes` of elements that are normalized and written already."""
    # Rejected rows have no hash; together they would be one group of the window below.
    accepted = rows.where(F.col("reason").isNull())
    stored = published_hashes_on_days(store, ledger, accepted).withColumn("in_store", F.lit(True))
    order = Window.partitionBy("ingest_hash").orderBy(*LOAD_ORDER, "source_index")
    classified = (
        accepted.join(stored.hint("merge"), "ingest_hash", "left")
        .withColumn("in_store", F.coalesce("in_store", F.lit(False)))
        .withColumn("first_in_run", F.row_number().over(order) == 1)
    )
    never = {"in_store": F.lit(False), "first_in_run": F.lit(False)}
    classified = classified.unionByName(rows.where(F.col("reason").isNotNull()).withColumns(never))
    klass = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("in_store") | ~F.col("first_in_run"), "duplicate")
        .otherwise("accepted")
    )
    return classified.withColumn("klass", klass)


def summaries(statuses: DataFrame, classes: DataFrame) -> DataFrame:
    """One summary row per landed file (columns of :data:`SUMMARY_SCHEMA`)."""
    counts = classes.groupBy("path").agg(
        F.count_if(F.col("klass") == "accepted").cast("bigint").alias("accepted"),
        F.count_if(F.col("klass") == "duplicate").cast("bigint").alias("duplicate"),
        F.count_if(F.col("klass") == "rejected").cast("bigint").alias("rejected"),
    )
    reasons = (
        classes.where(F.col("klass") == "rejected")
        .groupBy("path", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .groupBy("path")
        .agg(F.map_from_entries(F.collect_list(F.struct("reason", "n"))).alias("rejected_by_reason"))
    )
    empty = F.create_map().cast("map<string,bigint>")
    zero = F.lit(0).cast("bigint")
    succeeded = F.col("status") == "succeeded"
    out = (
        statuses.select("path", "status", "outcome", "source_id")
        .join(counts.hint("merge"), "path", "left")
        .join(reasons.hint("merge"), "path", "left")
        .select(
            "path",
            "status",
            F.when(F.col("status") == "failed", F.col("outcome")).alias("error"),
            F.when(F.col("status") != "failed", F.col("source_id")).alias("source_id"),
            (F.col("status") == "skipped").alias("source_duplicate"),
            F.when(succeeded, F.coalesce("accepted", zero)).otherwise(zero).alias("accepted"),
            F.when(succeeded, F.coalesce("duplicate", zero)).otherwise(zero).alias("duplicate"),
            F.when(succeeded, F.coalesce("rejected", zero)).otherwise(zero).alias("rejected"),
            F.when(succeeded, F.coalesce("rejected_by_reason", empty)).otherwise(empty).alias(
                "rejected_by_reason"
            ),
        )
    )
    return out


def rows_to_store(files: DataFrame, elements: DataFrame, stored_rejections: DataFrame, load_time: datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New facts, new rejections and ledger rows of a load, from its files' statuses and its elements' classes."""
    facts = elements.where(F.col("klass") == "accepted").select(
        "ingest_hash",
        "source_id",
        "source_index",
        *FACT_COLUMNS,
        F.lit(load_time).cast("timestamp").alias("ingested_at"),
    )
    rejections = (
        elements.where(F.col("klass") == "rejected")
        .join(stored_rejections.select("rejection_hash").hint("merge"), "rejection_hash", "left_anti")
        .dropDuplicates(["rejection_hash"])
        .select(
            "rejection_hash",
            "source_id",
            "source_index",
            "raw",
            "reason",
            F.lit(load_time).cast("timestamp").alias("rejected_at"),
        )
    )
    # Stamped when it is evaluated, which is after the facts are written.
    ledger_rows = files.where(F.col("status") == "succeeded").select(
        F.col("source_id").alias("content_sha256"),
        F.col("path").alias("source_uri"),
        "byte_size",
        F.current_timestamp().alias("created_at"),
    )
    return facts, rejections, ledger_rows


@dataclass
class LoadResult:
    """Where a load wrote its rows, and its per-file summaries."""

    load_id: str
    summaries: DataFrame
    staged_path: str


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run_load(
    spark: SparkSession,
    files: DataFrame,
    store: Store,
    work: str,
    load_id: str | None = None,
    load_time: datetime | None = None,
) -> LoadResult:
    """Load ``files`` into ``store`` and return the per-file summaries.

    ``store`` must name an append folder for each table
    (:meth:`Store.from_folder` with ``appended``). The load writes under
    ``<append folder>/load_id=<id>`` with overwrite, so re-running a load id
    after a failure replaces its own partial output instead of adding to it.
    Classified elements are staged once under ``work`` so the plan is
    evaluated once and later writes cannot change what earlier ones saw; the
    summaries (with each file's ``modification_time``) are kept under
    ``work/summaries/load_id=<id>``.
    """
    load_id = load_id or "load-" + datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]
    load_time = load_time or datetime.now(timezone.utc)
    facts_store = store.read(spark, "usage_store", exclude_load=load_id)
    ledger = store.read(spark, "source_ledger", exclude_load=load_id)
    stored_rejections = store.read(spark, "rejection_store", exclude_load=load_id)

    staged_root = f"{work.rstrip('/')}/load_id={load_id}"
    statuses = staged_status(files, ledger)
    _write(statuses.drop("rows"), f"{staged_root}/files")
    classes = element_classes(statuses, facts_store, ledger)
    _write(classes, f"{staged_root}/elements")

    staged_files = spark.read.parquet(f"{staged_root}/files")
    staged = spark.read.parquet(f"{staged_root}/elements")
    result = summaries(staged_files, staged).join(
        staged_files.select("path", "modification_time").hint("merge"), "path"
    )
    summaries_path = f"{work.rstrip('/')}/summaries/load_id={load_id}"
    _write(result, summaries_path)

    part = f"load_id={load_id}"
    new_facts, new_rejections, ledger_rows = rows_to_store(staged_files, staged, stored_rejections, load_time)
    # Facts and rejections first; the ledger rows publish them.
    _write(new_facts, f"{store.append_folder('usage_store')}/{part}")
    _write(new_rejections, f"{store.append_folder('rejection_store')}/{part}")
    _write(ledger_rows, f"{store.append_folder('source_ledger')}/{part}")
    return LoadResult(load_id, read_summaries(spark, summaries_path), staged_root)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Stored summaries in the published column order (one or many loads)."""
    return spark.read.parquet(path).select(*[f.name for f in SUMMARY_SCHEMA])
