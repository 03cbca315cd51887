"""The two content hashes: delivery dedup key of a fact, identity of a rejection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwise.functions.jsontext import canonical_text
from meterwise.functions.timeparse import iso_millis


def ingest_hash(
    customer_id: Column,
    duration_ms: Column,
    endpoint: Column,
    event_type: Column,
    metadata_map: Column,
    occurred_at: Column,
    plan: Column,
    status: Column,
    user_email: Column,
) -> Column:
    """SHA-256 hex of the canonical JSON of the nine normalized fields.

    NULLs are written as ``null``; ``occurred_at`` as millisecond ISO text in
    UTC; ``metadata_map`` is the promoted-keys-free metadata as
    ``map<string,variant>`` (keys already sorted). Two deliveries of the same
    event hash alike whatever their key order, padding, zone offset or
    duration spelling.
    """
    doc = F.to_json(
        F.struct(
            customer_id.alias("customer_id"),
            duration_ms.alias("duration_ms"),
            endpoint.alias("endpoint"),
            event_type.alias("event_type"),
            metadata_map.alias("metadata"),
            iso_millis(occurred_at).alias("occurred_at"),
            plan.alias("plan"),
            status.alias("status"),
            user_email.alias("user_email"),
        ),
        {"ignoreNullFields": "false"},
    )
    return F.sha2(canonical_text(doc), 256)


def rejection_hash(raw_json: Column, reason: Column, source_id: Column, source_index: Column) -> Column:
    """SHA-256 hex of ``{"raw":…,"reason":…,"source_content_sha256":…,"source_index":…}``.

    ``raw_json`` is already canonical; reason and source hash are plain ASCII.
    """
    doc = F.concat(
        F.lit('{"raw":'),
        raw_json,
        F.lit(',"reason":"'),
        reason,
        F.lit('","source_content_sha256":"'),
        source_id,
        F.lit('","source_index":'),
        source_index.cast("string"),
        F.lit("}"),
    )
    return F.sha2(doc, 256)
