"""The billing questions: totals, breakdowns, endpoint detail, showback, ranking.

Each question exists for one tenant (the API answer, scoped by the tenant row
policy) and for all tenants at once (an invoice run as one job rather than one
job per tenant). All of them aggregate with partial (map-side) aggregation, so
a tenant holding a large share of the rows never lands in one task whole: the
shuffle carries one partial row per task and group, not the rows themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.functions.metrics import (
    event_count,
    rank_within,
    ranking_order,
    rounded_mean,
    safe_integer,
    timed_count,
    total_duration,
)
from meterwise.plans.defaults import DEFAULT_TENANT, DEFAULT_WINDOW
from meterwise.plans.inputs import store_and_ledger
from meterwise.sources.store import (
    known_tenant,
    published_facts,
    tenant_filter,
    window_filter,
)
from meterwise.vocab import DEFAULT_TOP_LIMIT, MAX_TOP_LIMIT, SUMMARY_DIMENSIONS

BUCKET_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("value", T.StringType()),
            T.StructField("event_count", T.LongType()),
            T.StructField("total_duration_ms", T.LongType()),
        ]
    )
)
STATUS_SPLIT_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("status", T.StringType()),
            T.StructField("event_count", T.LongType()),
            T.StructField("total_duration_ms", T.LongType()),
        ]
    )
)


def canonical_dimensions(dims: Iterable[str] | None) -> list[str]:
    """Requested dimensions once each, in canonical order; unknown names refused."""
    if dims is None:
        return []
    wanted = set(dims)
    unknown = wanted - set(SUMMARY_DIMENSIONS)
    if unknown:
        raise ValueError(f"unknown breakdown dimension(s): {sorted(unknown)}")
    return [d for d in SUMMARY_DIMENSIONS if d in wanted]


# Columns the billing answers read (scoped reads keep every column).
BILLING_COLUMNS = (
    "customer_id", "event_type", "endpoint", "user_email", "plan", "occurred_at", "duration_ms", "status",
)


def _tenant_window_facts(store, ledger, tenant, start, end, columns=BILLING_COLUMNS) -> DataFrame:
    return published_facts(store, ledger, tenant_filter(tenant) & window_filter(start, end), columns)


# ---------------------------------------------------------------- totals


def usage_totals(store: DataFrame, ledger: DataFrame, tenant: str | None, start, end) -> DataFrame:
    """One row for a known tenant (zeros for an empty window); none otherwise.

    The window's facts and a single marker row for "tenant has published
    facts at any time" are unioned and grouped by tenant: an unknown tenant
    has neither and yields no group, a known one with an empty window only
    the marker, counted as zero.
    """
    in_window = _tenant_window_facts(store, ledger, tenant, start, end).select(
        "customer_id", F.lit(1).alias("n"), "duration_ms"
    )
    marker = known_tenant(store, ledger, tenant).select(
        "customer_id", F.lit(0).alias("n"), F.lit(None).cast("int").alias("duration_ms")
    )
    return (
        in_window.unionByName(marker)
        .groupBy("customer_id")
        .agg(
            F.sum("n").cast("bigint").alias("event_count"),
            F.coalesce(F.sum(F.col("duration_ms").cast("bigint")), F.lit(0).cast("bigint")).alias(
                "total_duration_ms"
            ),
        )
        .select(
            "customer_id",
            F.lit(start).cast("timestamp").alias("window_from"),
            F.lit(end).cast("timestamp").alias("window_to"),
            "event_count",
            "total_duration_ms",
        )
    )


def tenant_usage_totals(
    spark: SparkSession, base: str, tenant: str | None = DEFAULT_TENANT, start=None, end=None
) -> DataFrame:
    """Event count and duration sum of one tenant over ``[start, end)``."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    store, ledger = store_and_ledger(spark, base)
    return usage_totals(store, ledger, tenant, start, end)


# ---------------------------------------------------------------- breakdowns


def _dimension_pairs(dims: Sequence[str], with_totals: bool = True) -> Column:
    pairs = []
    if with_totals:
        pairs.append(
            F.struct(F.lit("totals").alias("dimension"), F.lit(None).cast("string").alias("bucket"))
        )
    pairs += [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("bucket")) for d in dims]
    return F.array(*pairs)


def breakdown_rows(facts: DataFrame, dims: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long form ``keys + (dimension, bucket, event_count, total_duration_ms)``.

    One pass: each fact is expanded into its totals row plus one row per
    dimension, and the partial aggregation collapses them before the shuffle.
    NULL is a bucket of its own.
    """
    exploded = facts.select(*keys, F.inline(_dimension_pairs(dims)), "duration_ms")
    return exploded.groupBy(*keys, "dimension", "bucket").agg(event_count(), total_duration())


def ranked_breakdown(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return rows.withColumn("rank", rank_within([*keys, "dimension"], "bucket"))


def usage_breakdown(
    store: DataFrame,
    ledger: DataFrame,
    tenant: str | None,
    start,
    end,
    dims: Iterable[str] | None = SUMMARY_DIMENSIONS,
) -> DataFrame:
    """Totals row plus ranked buckets per requested dimension for one tenant."""
    dims = canonical_dimensions(dims)
    rows = breakdown_rows(_tenant_window_facts(store, ledger, tenant, start, end), dims)
    # A known tenant always has its totals row, with zeros for an empty window.
    zero = known_tenant(store, ledger, tenant).select(
        F.lit("totals").alias("dimension"),
        F.lit(None).cast("string").alias("bucket"),
        F.lit(0).cast("bigint").alias("event_count"),
        F.lit(0).cast("bigint").alias("total_duration_ms"),
    )
    rows = (
        rows.unionByName(zero)
        .groupBy("dimension", "bucket")
        .agg(
            F.sum("event_count").cast("bigint").alias("event_count"),
            F.sum("total_duration_ms").cast("bigint").alias("total_duration_ms"),
        )
    )
    return ranked_breakdown(rows).select(
        "dimension", "bucket", "event_count", "total_duration_ms", "rank"
    )


def tenant_usage_breakdown(
    spark: SparkSession,
    base: str,
    tenant: str | None = DEFAULT_TENANT,
    start=None,
    end=None,
    dims: Iterable[str] | None = SUMMARY_DIMENSIONS,
) -> DataFrame:
    """Long-form totals and ranked breakdown buckets for one tenant and window."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    store, ledger = store_and_ledger(spark, base)
    return usage_breakdown(store, ledger, tenant, start, end, dims)


def breakdown_all(store: DataFrame, ledger: DataFrame, start, end) -> DataFrame:
    facts = published_facts(
        store, ledger, window_filter(start, end), ("customer_id", "duration_ms", *SUMMARY_DIMENSIONS)
    )
    rows = breakdown_rows(facts, SUMMARY_DIMENSIONS, ["customer_id"])
    return ranked_breakdown(rows, ["customer_id"]).select(
        "customer_id", "dimension", "bucket", "event_count", "total_duration_ms", "rank"
    )


def breakdown_all_tenants(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Every tenant's totals and four breakdowns for one window, in one job."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    store, ledger = store_and_ledger(spark, base)
    return breakdown_all(store, ledger, start, end)


def summary_nested(long_form: DataFrame, dims: Sequence[str], start, end) -> DataFrame:
    """Published answer shape from the long form (which carries ``customer_id``).

    Requested dimensions become ranked bucket arrays (empty when the window
    has no facts); dimensions not requested stay NULL.
    """
    aggs = [
        F.max(F.when(F.col("dimension") == "totals", F.col("event_count"))).alias("event_count"),
        F.max(F.when(F.col("dimension") == "totals", F.col("total_duration_ms"))).alias(
            "total_duration_ms"
        ),
    ]
    for d in SUMMARY_DIMENSIONS:
        if d in dims:
            ranked = F.sort_array(
                F.collect_list(
                    F.when(
                        F.col("dimension") == d,
                        F.struct(
                            F.col("rank"),
                            F.col("bucket").alias("value"),
                            F.col("event_count"),
                            F.col("total_duration_ms"),
                        ),
                    )
                )
            )
            arr = F.transform(
                ranked,
                lambda x: F.struct(
                    x["value"].alias("value"),
                    x["event_count"].alias("event_count"),
                    x["total_duration_ms"].alias("total_duration_ms"),
                ),
            )
        else:
            arr = F.lit(None).cast(BUCKET_TYPE)
        aggs.append(arr.cast(BUCKET_TYPE).alias(f"by_{d}"))
    # The published shape goes to JSON consumers: refuse totals they would round.
    return long_form.groupBy("customer_id").agg(*aggs).select(
        "customer_id",
        F.lit(start).cast("timestamp").alias("window_from"),
        F.lit(end).cast("timestamp").alias("window_to"),
        safe_integer(F.col("event_count"), "event_count").alias("event_count"),
        safe_integer(F.col("total_duration_ms"), "total_duration_ms").alias("total_duration_ms"),
        *[f"by_{d}" for d in SUMMARY_DIMENSIONS],
    )


def tenant_usage_summary_nested(
    spark: SparkSession,
    base: str,
    tenant: str | None = DEFAULT_TENANT,
    start=None,
    end=None,
    dims: Iterable[str] | None = SUMMARY_DIMENSIONS,
) -> DataFrame:
    """One row: totals and a ranked bucket list per requested dimension."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    dims = canonical_dimensions(dims)
    store, ledger = store_and_ledger(spark, base)
    long_form = usage_breakdown(store, ledger, tenant, start, end, dims).withColumn(
        "customer_id", F.lit(tenant).cast("string")
    )
    return summary_nested(long_form, dims, start, end)


# ---------------------------------------------------------------- endpoints


def endpoint_status_rows(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, endpoint, status): counts, duration sum, timed count, max."""
    return facts.groupBy(*keys, "endpoint", "status").agg(
        event_count(),
        total_duration(),
        timed_count(),
        F.max("duration_ms").cast("bigint").alias("max_duration_ms"),
    )


def endpoint_detail_rows(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Endpoint detail rolled up from the (endpoint, status) aggregate.

    Count, sum, timed count and max all roll up, and the mean is derived from
    sum and timed count, so one aggregation pass feeds both levels; no join
    between per-endpoint and per-status results is needed.
    """
    pairs = endpoint_status_rows(facts, keys)
    split_entry = F.struct(
        (-F.col("event_count")).alias("k1"),
        (-F.col("total_duration_ms")).alias("k2"),
        F.col("status").isNull().alias("k3"),
        F.col("status").alias("k4"),
        F.col("event_count").alias("event_count"),
        F.col("total_duration_ms").alias("total_duration_ms"),
    )
    per_endpoint = pairs.groupBy(*keys, "endpoint").agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.sum("total_duration_ms").cast("bigint").alias("total_duration_ms"),
        F.sum("timed_event_count").cast("bigint").alias("timed_event_count"),
        F.max("max_duration_ms").cast("bigint").alias("max_duration_ms"),
        F.sort_array(F.collect_list(split_entry)).alias("split"),
    )
    by_status = F.transform(
        F.col("split"),
        lambda x: F.struct(
            x["k4"].alias("status"),
            x["event_count"].alias("event_count"),
            x["total_duration_ms"].alias("total_duration_ms"),
        ),
    ).cast(STATUS_SPLIT_TYPE)
    return per_endpoint.select(
        *keys,
        "endpoint",
        rank_within(list(keys), "endpoint").alias("rank"),
        "event_count",
        "total_duration_ms",
        "timed_event_count",
        rounded_mean("total_duration_ms", "timed_event_count").alias("avg_duration_ms"),
        "max_duration_ms",
        by_status.alias("by_status"),
    )


def tenant_endpoint_detail(
    spark: SparkSession, base: str, tenant: str | None = DEFAULT_TENANT, start=None, end=None
) -> DataFrame:
    """Per endpoint of one tenant: counts, durations, mean, max and status split."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    store, ledger = store_and_ledger(spark, base)
    # Ranked within the tenant: the window holds one row per endpoint of it.
    rows = endpoint_detail_rows(_tenant_window_facts(store, ledger, tenant, start, end), ["customer_id"])
    return rows.drop("customer_id")


def endpoint_status_split(
    spark: SparkSession, base: str, tenant: str | None = DEFAULT_TENANT, start=None, end=None
) -> DataFrame:
    """Flat per (endpoint, status) counts and durations for one tenant."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    store, ledger = store_and_ledger(spark, base)
    return endpoint_status_rows(_tenant_window_facts(store, ledger, tenant, start, end))


def endpoint_detail_all_tenants(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Endpoint detail of every tenant with facts in the window."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    store, ledger = store_and_ledger(spark, base)
    facts = published_facts(
        store, ledger, window_filter(start, end), ("customer_id", "endpoint", "status", "duration_ms")
    )
    return endpoint_detail_rows(facts, ["customer_id"])


# ---------------------------------------------------------------- showback


def by_user_rows(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    rows = facts.groupBy(*keys, "user_email").agg(event_count(), total_duration())
    return rows.withColumn("rank", rank_within(list(keys), "user_email"))


def tenant_usage_by_user(
    spark: SparkSession, base: str, tenant: str | None = DEFAULT_TENANT, start=None, end=None
) -> DataFrame:
    """Showback: one tenant's usage per user email, ranked."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    store, ledger = store_and_ledger(spark, base)
    rows = by_user_rows(_tenant_window_facts(store, ledger, tenant, start, end), ["customer_id"])
    return rows.select("user_email", "rank", "event_count", "total_duration_ms")


def usage_by_user_all_tenants(spark: SparkSession, base: str) -> DataFrame:
    """Showback for every tenant and UTC month, by user email."""
    store, ledger = store_and_ledger(spark, base)
    facts = published_facts(
        store, ledger, columns=("customer_id", "occurred_at", "user_email", "duration_ms")
    ).withColumn("month", F.date_format("occurred_at", "yyyy-MM"))
    rows = by_user_rows(facts, ["customer_id", "month"])
    return rows.select(
        "customer_id", "month", "user_email", "event_count", "total_duration_ms", "rank"
    )


# ---------------------------------------------------------------- ranking


def top_customer_rows(facts: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` busiest tenants. Sorting keeps only the top rows per task."""
    if not 1 <= limit <= MAX_TOP_LIMIT:
        raise ValueError(f"limit must be within 1..{MAX_TOP_LIMIT}")
    per_tenant = facts.groupBy("customer_id").agg(event_count(), total_duration())
    top = per_tenant.orderBy(*ranking_order("customer_id")).limit(limit)
    return top.select(
        rank_within([], "customer_id").alias("rank"),
        "customer_id",
        "event_count",
        "total_duration_ms",
    )


def top_customers(
    spark: SparkSession, base: str, start=None, end=None, limit: int = DEFAULT_TOP_LIMIT
) -> DataFrame:
    """Cross-tenant ranking for the admin reader (no tenant scoping)."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    store, ledger = store_and_ledger(spark, base)
    facts = published_facts(store, ledger, window_filter(start, end), ("customer_id", "duration_ms"))
    return top_customer_rows(facts, limit)


# ---------------------------------------------------------------- scoped read


def scoped_facts(store: DataFrame, ledger: DataFrame, tenant: str | None, start, end) -> DataFrame:
    facts = _tenant_window_facts(store, ledger, tenant, start, end, columns=None)
    return facts.select(
        "ingest_hash",
        "customer_id",
        "event_type",
        "endpoint",
        "user_email",
        "plan",
        "occurred_at",
        "duration_ms",
        "status",
        "metadata",
        "ingested_at",
    )


def tenant_scoped_facts(
    spark: SparkSession, base: str, tenant: str | None = DEFAULT_TENANT, start=None, end=None
) -> DataFrame:
    """The facts one tenant may read in a window; nothing when no tenant is set."""
    start, end = start or DEFAULT_WINDOW[0], end or DEFAULT_WINDOW[1]
    store, ledger = store_and_ledger(spark, base)
    return scoped_facts(store, ledger, tenant, start, end)


# ---------------------------------------------------------------- DuckDB check SQL
# DuckDB statements over the tables registered as views under their own names,
# used by the tests to check the plans above with the report defaults.

PUBLISHED_FACTS_CTE = """
published AS (
  SELECT DISTINCT ON (ingest_hash) *
  FROM usage_store
  WHERE source_id IN (SELECT content_sha256 FROM source_ledger)
)"""

TENANT_USAGE_TOTALS_SQL = f"""
WITH {PUBLISHED_FACTS_CTE}
SELECT 'cust_0000042' AS customer_id,
       TIMESTAMP '2026-07-01 00:00:00' AS window_from,
       TIMESTAMP '2026-08-01 00:00:00' AS window_to,
       CAST(count(*) FILTER (WHERE occurred_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
                              AND occurred_at < TIMESTAMPTZ '2026-08-01 00:00:00+00') AS BIGINT) AS event_count,
       CAST(coalesce(sum(duration_ms) FILTER (WHERE occurred_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
                              AND occurred_at < TIMESTAMPTZ '2026-08-01 00:00:00+00'), 0) AS BIGINT) AS total_duration_ms
FROM published
WHERE customer_id = 'cust_0000042'
HAVING count(*) > 0
"""

_JULY_TENANT = """
  WHERE customer_id = 'cust_0000042'
    AND occurred_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND occurred_at < TIMESTAMPTZ '2026-08-01 00:00:00+00'"""

_JULY = """
  WHERE occurred_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND occurred_at < TIMESTAMPTZ '2026-08-01 00:00:00+00'"""

TENANT_USAGE_BREAKDOWN_SQL = f"""
WITH {PUBLISHED_FACTS_CTE},
slice AS (SELECT * FROM published {_JULY_TENANT}),
known AS (SELECT 1 FROM published WHERE customer_id = 'cust_0000042' LIMIT 1),
buckets AS (
  SELECT 'totals' AS dimension, CAST(NULL AS VARCHAR) AS bucket,
         CAST(count(*) AS BIGINT) AS event_count,
         CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
  FROM slice WHERE EXISTS (SELECT * FROM known)
  UNION ALL
  SELECT 'event_type', event_type, count(*), coalesce(sum(duration_ms), 0) FROM slice GROUP BY event_type
  UNION ALL
  SELECT 'status', status, count(*), coalesce(sum(duration_ms), 0) FROM slice GROUP BY status
  UNION ALL
  SELECT 'plan', plan, count(*), coalesce(sum(duration_ms), 0) FROM slice GROUP BY plan
  UNION ALL
  SELECT 'endpoint', endpoint, count(*), coalesce(sum(duration_ms), 0) FROM slice GROUP BY endpoint
)
SELECT dimension, bucket, event_count, total_duration_ms,
       CAST(row_number() OVER (PARTITION BY dimension
            ORDER BY event_count DESC, total_duration_ms DESC, bucket ASC NULLS LAST) AS INTEGER) AS rank
FROM buckets
"""

BREAKDOWN_ALL_TENANTS_SQL = f"""
WITH {PUBLISHED_FACTS_CTE},
slice AS (SELECT * FROM published {_JULY}),
buckets AS (
  SELECT customer_id, 'totals' AS dimension, CAST(NULL AS VARCHAR) AS bucket,
         CAST(count(*) AS BIGINT) AS event_count,
         CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
  FROM slice GROUP BY customer_id
  UNION ALL
  SELECT customer_id, 'event_type', event_type, count(*), coalesce(sum(duration_ms), 0) FROM slice GROUP BY customer_id, event_type
  UNION ALL
  SELECT customer_id, 'status', status, count(*), coalesce(sum(duration_ms), 0) FROM slice GROUP BY customer_id, status
  UNION ALL
  SELECT customer_id, 'plan', plan, count(*), coalesce(sum(duration_ms), 0) FROM slice GROUP BY customer_id, plan
  UNION ALL
  SELECT customer_id, 'endpoint', endpoint, count(*), coalesce(sum(duration_ms), 0) FROM slice GROUP BY customer_id, endpoint
)
SELECT customer_id, dimension, bucket, event_count, total_duration_ms,
       CAST(row_number() OVER (PARTITION BY customer_id, dimension
            ORDER BY event_count DESC, total_duration_ms DESC, bucket ASC NULLS LAST) AS INTEGER) AS rank
FROM buckets
"""

_ENDPOINT_DETAIL_BODY = """
per_endpoint AS (
  SELECT {keys} endpoint,
         CAST(count(*) AS BIGINT) AS event_count,
         CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms,
         CAST(count(duration_ms) AS BIGINT) AS timed_event_count,
         CAST(round(avg(CAST(duration_ms AS DECIMAL(38, 6)))) AS BIGINT) AS avg_duration_ms,
         CAST(max(duration_ms) AS BIGINT) AS max_duration_ms
  FROM slice GROUP BY {keys} endpoint
),
per_status AS (
  SELECT {keys} endpoint, status,
         CAST(count(*) AS BIGINT) AS event_count,
         CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
  FROM slice GROUP BY {keys} endpoint, status
),
splits AS (
  SELECT {keys_s} s.endpoint,
         list({{'status': s.status, 'event_count': s.event_count,
                'total_duration_ms': s.total_duration_ms}}
              ORDER BY s.event_count DESC, s.total_duration_ms DESC, s.status ASC NULLS LAST) AS by_status
  FROM per_status s GROUP BY {keys_s} s.endpoint
)
SELECT {keys_e} e.endpoint,
       CAST(row_number() OVER ({partition} ORDER BY e.event_count DESC, e.total_duration_ms DESC,
                               e.endpoint ASC NULLS LAST) AS INTEGER) AS rank,
       e.event_count, e.total_duration_ms, e.timed_event_count, e.avg_duration_ms, e.max_duration_ms,
       p.by_status AS by_status
FROM per_endpoint e
JOIN splits p ON p.endpoint IS NOT DISTINCT FROM e.endpoint {join_keys}
"""

TENANT_ENDPOINT_DETAIL_SQL = (
    f"WITH {PUBLISHED_FACTS_CTE},\nslice AS (SELECT * FROM published {_JULY_TENANT}),\n"
    + _ENDPOINT_DETAIL_BODY.format(
        keys="", keys_s="", keys_e="", partition="", join_keys=""
    )
)

ENDPOINT_DETAIL_ALL_TENANTS_SQL = (
    f"WITH {PUBLISHED_FACTS_CTE},\nslice AS (SELECT * FROM published {_JULY}),\n"
    + _ENDPOINT_DETAIL_BODY.format(
        keys="customer_id,",
        keys_s="s.customer_id,",
        keys_e="e.customer_id,",
        partition="PARTITION BY e.customer_id",
        join_keys="AND p.customer_id = e.customer_id",
    )
)

ENDPOINT_STATUS_SPLIT_SQL = f"""
WITH {PUBLISHED_FACTS_CTE},
slice AS (SELECT * FROM published {_JULY_TENANT})
SELECT endpoint, status,
       CAST(count(*) AS BIGINT) AS event_count,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms,
       CAST(count(duration_ms) AS BIGINT) AS timed_event_count,
       CAST(max(duration_ms) AS BIGINT) AS max_duration_ms
FROM slice GROUP BY endpoint, status
"""

TENANT_USAGE_BY_USER_SQL = f"""
WITH {PUBLISHED_FACTS_CTE},
slice AS (SELECT * FROM published {_JULY_TENANT}),
g AS (SELECT user_email, CAST(count(*) AS BIGINT) AS event_count,
             CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
      FROM slice GROUP BY user_email)
SELECT user_email,
       CAST(row_number() OVER (ORDER BY event_count DESC, total_duration_ms DESC,
                               user_email ASC NULLS LAST) AS INTEGER) AS rank,
       event_count, total_duration_ms
FROM g
"""

USAGE_BY_USER_ALL_TENANTS_SQL = f"""
WITH {PUBLISHED_FACTS_CTE},
g AS (SELECT customer_id, strftime(occurred_at AT TIME ZONE 'UTC', '%Y-%m') AS month, user_email,
             CAST(count(*) AS BIGINT) AS event_count,
             CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
      FROM published GROUP BY ALL)
SELECT customer_id, month, user_email, event_count, total_duration_ms,
       CAST(row_number() OVER (PARTITION BY customer_id, month ORDER BY event_count DESC,
            total_duration_ms DESC, user_email ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

TOP_CUSTOMERS_SQL = f"""
WITH {PUBLISHED_FACTS_CTE},
g AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS event_count,
             CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
      FROM published {_JULY} GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, total_duration_ms DESC,
                               customer_id ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, event_count, total_duration_ms
FROM g
ORDER BY rank
LIMIT 10
"""

TENANT_SCOPED_FACTS_SQL = f"""
WITH {PUBLISHED_FACTS_CTE}
SELECT ingest_hash, customer_id, event_type, endpoint, user_email, plan, occurred_at,
       duration_ms, status, metadata, ingested_at
FROM published {_JULY_TENANT}
"""
