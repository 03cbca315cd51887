"""Raw usage element -> normalized fact, or rejection with its first failing rule.

One projection, no UDF: each rule is a boolean Column and the reason is the
first rule that fails, in the fixed order of the rejection vocabulary:

1. the element must be a JSON object (``invalid_record``);
2. ``customer_id`` then ``event_type``: absent, null or blank after trimming
   -> ``missing_*``; not a string or holding U+0000 -> ``invalid_*``;
3. ``occurred_at``: absent/null -> ``missing``; not a string -> ``invalid``;
   trimmed text not ending in ``Z`` or ``±HH:MM`` -> ``ambiguous``; not a
   real calendar date-time -> ``invalid``;
4. ``endpoint``, ``user_email``, ``plan`` (optional): not a string, blank, or
   holding U+0000 -> ``invalid_*``;
5. ``metadata``: not an object, or U+0000 in any nested key or string ->
   ``invalid_metadata``;
6. ``metadata.duration_ms``: an integral JSON number or ``<digits>ms`` within
   0..2147483647, else ``invalid_duration_ms``;
7. ``metadata.status`` as an optional string -> ``invalid_status``.

Accepted elements keep trimmed values with their case, ``occurred_at`` as a
UTC instant truncated to milliseconds, and metadata without the promoted keys
``duration_ms`` and ``status`` as canonical JSON (``{}`` when absent).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.hashing import ingest_hash, rejection_hash
from meterwise.functions.jsontext import (
    canonical_json,
    canonical_text,
    field,
    has_nul_escape,
    is_missing,
    replace_nul,
)
from meterwise.functions.text import is_usable, js_trim
from meterwise.functions.timeparse import parse_event_time
from meterwise.vocab import MAX_DURATION_MS

MAP_OF_VARIANT = "map<string,variant>"
PROMOTED_KEYS = ("duration_ms", "status")
INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def string_value(value: Column) -> Column:
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def parse_duration(value: Column) -> tuple[Column, Column, Column]:
    """(missing, ok, duration_ms) for ``metadata.duration_ms``.

    A JSON number counts when its value is integral and within range (so
    ``214.0`` is 214); text counts only as ASCII digits followed by ``ms``
    and nothing else.
    """
    vtype = F.schema_of_variant(value)
    is_number = vtype.isin(*INTEGRAL_TYPES) | vtype.startswith("DECIMAL")
    number = F.when(is_number, F.try_variant_get(value, "$", "double"))
    number_ok = (
        is_number
        & number.between(0, MAX_DURATION_MS)
        & ((number % 1) == 0)
    )
    text = string_value(value)
    digits = F.regexp_extract(text, r"\A([0-9]+)ms\z", 1)
    digits_value = F.nullif(digits, F.lit("")).try_cast("decimal(38,0)")
    text_ok = F.coalesce(digits_value <= F.lit(MAX_DURATION_MS), F.lit(False))
    missing = is_missing(value)
    ok = ~missing & F.coalesce(number_ok | text_ok, F.lit(False))
    duration = (
        F.when(missing, F.lit(None).cast("int"))
        .when(F.coalesce(number_ok, F.lit(False)), number.cast("int"))
        .when(text_ok, digits_value.cast("int"))
    )
    return missing, ok, duration


STRING_FIELDS = ("customer_id", "event_type", "occurred_at", "endpoint", "user_email", "plan", "status")


def _extract(rows: DataFrame, element: str) -> DataFrame:
    """First pass: pull each member out of the element once."""
    e = F.col(element)
    meta = field(e, "metadata")
    return rows.select(
        "*",
        F.try_variant_get(e, "$", MAP_OF_VARIANT).isNotNull().alias("_is_record"),
        field(e, "customer_id").alias("_v_customer_id"),
        field(e, "event_type").alias("_v_event_type"),
        field(e, "occurred_at").alias("_v_occurred_at"),
        field(e, "endpoint").alias("_v_endpoint"),
        field(e, "user_email").alias("_v_user_email"),
        field(e, "plan").alias("_v_plan"),
        meta.alias("_v_metadata"),
        F.try_variant_get(meta, "$", MAP_OF_VARIANT).alias("_metadata_map_all"),
        field(meta, "duration_ms").alias("_v_duration_ms"),
        field(meta, "status").alias("_v_status"),
    )


def _strings(rows: DataFrame) -> DataFrame:
    """Second pass: per string member, whether it is absent or usable text, and its trimmed text."""
    cols = []
    for name in STRING_FIELDS:
        v = F.col(f"_v_{name}")
        cols += [
            is_missing(v).alias(f"_m_{name}"),
            F.coalesce(is_usable(string_value(v)), F.lit(False)).alias(f"_ok_{name}"),
            js_trim(string_value(v)).alias(f"_t_{name}"),
        ]
    return rows.select("*", *cols)


def _required(name: str, missing: str, invalid: str) -> Column:
    return (
        F.when(F.col(f"_ok_{name}"), F.lit(None).cast("string"))
        .when(F.col(f"_m_{name}"), F.lit(missing))
        .when(F.col(f"_t_{name}") == "", F.lit(missing))
        .otherwise(F.lit(invalid))
    )


def _optional(name: str, invalid: str) -> tuple[Column, Column]:
    reason = F.when(~(F.col(f"_ok_{name}") | F.col(f"_m_{name}")), F.lit(invalid))
    return reason, F.col(f"_t_{name}")


def normalize(rows: DataFrame, element: str = "element", accepted_only: bool = False) -> DataFrame:
    """Add ``reason`` and the normalized fact columns to rows holding a VARIANT.

    Output keeps the input columns and adds: ``reason``, ``customer_id``,
    ``event_type``, ``endpoint``, ``user_email``, ``plan``, ``occurred_at``,
    ``duration_ms``, ``status``, ``metadata`` (canonical JSON text),
    ``ingest_hash`` (accepted rows) and ``raw`` (canonical JSON of the
    element with U+0000 replaced by U+FFFD, rejected rows). With
    ``accepted_only``, rejected rows are left out before any output is made.

    The work is split into projections (members, then strings, then
    rules, then outputs) so each expression is generated once.
    """
    e = F.col(element)
    c = F.col
    v = _strings(_extract(rows, element))

    has_zone, valid_time, instant = parse_event_time(c("_t_occurred_at"))
    duration_missing, duration_ok, duration = parse_duration(c("_v_duration_ms"))
    parsed = v.select(
        "*",
        has_zone.alias("_has_zone"),
        valid_time.alias("_valid_time"),
        instant.alias("_instant"),
        duration_missing.alias("_d_missing"),
        duration_ok.alias("_d_ok"),
        duration.alias("_d_value"),
    )

    time_reason = (
        F.when(c("_valid_time"), F.lit(None).cast("string"))
        .when(c("_m_occurred_at"), F.lit("missing_occurred_at"))
        .when(~c("_has_zone"), F.lit("ambiguous_occurred_at"))
        .otherwise(F.lit("invalid_occurred_at"))
    )
    ep_reason, endpoint = _optional("endpoint", "invalid_endpoint")
    email_reason, email = _optional("user_email", "invalid_user_email")
    plan_reason, plan = _optional("plan", "invalid_plan")
    status_reason, status = _optional("status", "invalid_status")
    meta = c("_v_metadata")
    meta_map = c("_metadata_map_all")
    meta_reason = (
        F.when(is_missing(meta), F.lit(None).cast("string"))
        .when(meta_map.isNull(), F.lit("invalid_metadata"))
        .when(has_nul_escape(F.to_json(meta)), F.lit("invalid_metadata"))
    )
    duration_reason = F.when(~c("_d_missing") & ~c("_d_ok"), F.lit("invalid_duration_ms"))

    reason = F.when(~c("_is_record"), F.lit("invalid_record")).otherwise(
        F.coalesce(
            _required("customer_id", "missing_customer_id", "invalid_customer_id"),
            _required("event_type", "missing_event_type", "invalid_event_type"),
            time_reason,
            ep_reason,
            email_reason,
            plan_reason,
            meta_reason,
            duration_reason,
            status_reason,
        )
    )
    kept = F.map_filter(
        F.coalesce(meta_map, F.try_variant_get(F.parse_json(F.lit("{}")), "$", MAP_OF_VARIANT)),
        lambda k, _: ~k.isin(*PROMOTED_KEYS),
    )
    staged = parsed.select(
        *rows.columns,
        reason.alias("reason"),
        c("_t_customer_id").alias("_customer_id"),
        c("_t_event_type").alias("_event_type"),
        endpoint.alias("_endpoint"),
        email.alias("_user_email"),
        plan.alias("_plan"),
        c("_instant").alias("_occurred_at"),
        c("_d_value").alias("_duration_ms"),
        status.alias("_status"),
        kept.alias("_metadata_map"),
    )
    accepted = F.col("reason").isNull()
    if accepted_only:
        # Stated as a constant, so that no output asks for the reason again.
        staged = staged.where(accepted).withColumn("reason", F.lit(None).cast("string"))

    def keep(name: str) -> Column:
        return F.when(accepted, F.col(f"_{name}")).alias(name)

    return staged.select(
        *rows.columns,
        "reason",
        keep("customer_id"),
        keep("event_type"),
        keep("endpoint"),
        keep("user_email"),
        keep("plan"),
        keep("occurred_at"),
        keep("duration_ms"),
        keep("status"),
        F.when(accepted, canonical_text(F.to_json(F.col("_metadata_map")))).alias("metadata"),
        F.when(
            accepted,
            ingest_hash(
                F.col("_customer_id"),
                F.col("_duration_ms"),
                F.col("_endpoint"),
                F.col("_event_type"),
                F.col("_metadata_map"),
                F.col("_occurred_at"),
                F.col("_plan"),
                F.col("_status"),
                F.col("_user_email"),
            ),
        ).alias("ingest_hash"),
        F.when(~accepted, replace_nul(canonical_json(e))).alias("raw"),
    )


def with_rejection_hash(rows: DataFrame) -> DataFrame:
    """Add ``rejection_hash`` to rejected rows (``raw, reason, source_id, source_index``)."""
    return rows.withColumn(
        "rejection_hash",
        F.when(
            F.col("reason").isNotNull(),
            rejection_hash(F.col("raw"), F.col("reason"), F.col("source_id"), F.col("source_index")),
        ),
    )
