"""Aggregates and orderings used by every billing answer."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from meterwise.vocab import MAX_SAFE_INTEGER


def safe_integer(col: Column, name: str) -> Column:
    """Raise instead of handing a JSON consumer an integer it would round."""
    return F.when(
        F.abs(col) > F.lit(MAX_SAFE_INTEGER),
        F.raise_error(F.lit(f"{name} exceeds the safe integer range")),
    ).otherwise(col)


def event_count() -> Column:
    return F.count(F.lit(1)).alias("event_count")


def total_duration(col: str = "duration_ms") -> Column:
    """Sum of reported durations; 0 when none reported (bigint), an error beyond the safe integers."""
    total = F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0).cast("bigint"))
    return safe_integer(total, "total_duration_ms").alias("total_duration_ms")


def timed_count(col: str = "duration_ms") -> Column:
    return F.count(F.col(col)).alias("timed_event_count")


def rounded_mean(total: str, n: str) -> Column:
    """Mean of non-negative integers rounded half away from zero, exactly.

    ``(2*total + n) div (2*n)`` in integer arithmetic; NULL when ``n`` is 0.
    """
    return F.expr(
        f"CASE WHEN `{n}` > 0 THEN (2 * CAST(`{total}` AS DECIMAL(38,0)) + `{n}`) div (2 * `{n}`) END"
    ).cast("bigint")


def ranking_order(*keys: str) -> list[Column]:
    """Busiest first: event_count desc, total desc, then keys by code point, NULL last."""
    return [F.col("event_count").desc(), F.col("total_duration_ms").desc()] + [
        F.col(k).asc_nulls_last() for k in keys
    ]


def rank_within(partition: list[str], *keys: str) -> Column:
    """1-based rank inside ``partition`` by :func:`ranking_order`."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.row_number().over(w.orderBy(*ranking_order(*keys))).cast("int")


def month_of(col: str = "occurred_at") -> Column:
    """'YYYY-MM' of a UTC instant."""
    return F.date_format(F.col(col), "yyyy-MM")
