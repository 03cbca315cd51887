"""The fact store as billing reads it.

Billing counts only *published* facts: rows whose source has a ledger row. A
load writes its facts first and its ledger row last, so a load that never
finished stays invisible. Delivery copies (rows with the same ``ingest_hash``)
are identical, so every query counts each hash once.

Predicates are applied to the raw rows *before* the copies are collapsed:
copies are identical, so this gives the same answer, and it lets the filter
reach the Parquet scan and shrinks the shuffle on ``ingest_hash``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def published(store: DataFrame, ledger: DataFrame, where: Column | None = None) -> DataFrame:
    """Store rows whose source is in the ledger (copies not yet collapsed).

    The ledger has one row per source, so Spark broadcasts it only when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    rows = store if where is None else store.where(where)
    sources = ledger.select(F.col("content_sha256").alias("source_id"))
    return rows.join(sources, "source_id", "left_semi")


def published_facts(
    store: DataFrame,
    ledger: DataFrame,
    where: Column | None = None,
    columns: tuple[str, ...] | list[str] | None = None,
) -> DataFrame:
    """Published facts, one row per ``ingest_hash``.

    With ``columns``, only ``ingest_hash`` and those columns are kept and the
    copies are collapsed with a plain ``distinct``: copies are identical rows,
    so this is the same answer, it is hash-based with map-side combining, and
    only the named columns are read. Without ``columns`` every column is kept.
    """
    rows = published(store, ledger, where)
    if columns is None:
        return rows.dropDuplicates(["ingest_hash"])
    keep = ["ingest_hash"] + [c for c in columns if c != "ingest_hash"]
    return rows.select(*keep).distinct()


def tenant_filter(tenant: str | None) -> Column:
    """Row policy: a tenant sees only its own rows; no tenant sees nothing."""
    if tenant is None:
        return F.lit(False)
    return F.col("customer_id") == F.lit(tenant)


def window_filter(start, end, column: str = "occurred_at") -> Column:
    """Half-open UTC window ``start <= ts < end``."""
    ts = F.col(column)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def known_tenant(store: DataFrame, ledger: DataFrame, tenant: str | None) -> DataFrame:
    """One row ``customer_id`` if the tenant has any published fact, else none."""
    return (
        published(store, ledger, tenant_filter(tenant))
        .select("customer_id")
        .limit(1)
    )


def published_hashes_on_days(store: DataFrame, ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """The ``ingest_hash`` values of ``facts`` that published facts hold already (distinct).

    The hash covers ``occurred_at``, so a fact can only repeat a stored fact
    of the same day. Restricting the store to the days the new facts touch
    keeps the dedup lookup proportional to those days instead of the whole
    history; the set of days is bounded by the calendar, so it is part of the filter.
    Of a store divided by ``day``, only the files of those days are read.

    A stream looks up every few files, so nothing is broadcast here; only the few
    facts that are stored already meet the ledger.
    """
    days = [row[0] for row in facts.select(F.to_date("occurred_at")).distinct().collect()]
    day = F.col("day") if "day" in store.columns else F.to_date("occurred_at")
    stored = store.where(day.isin(days)).select("ingest_hash", "source_id")
    stored = stored.join(facts.select("ingest_hash").hint("merge"), "ingest_hash", "left_semi")
    sources = ledger.select(F.col("content_sha256").alias("source_id"))
    return stored.join(sources.hint("merge"), "source_id", "left_semi").select("ingest_hash").distinct()
