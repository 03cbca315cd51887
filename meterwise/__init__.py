"""meterwise: usage metering and billing on Apache Spark.

Raw JSON usage files are fingerprinted, parsed, normalized into facts or
rejections with a named reason, deduplicated by content hash and published
source by source. Billing questions (totals, breakdowns, endpoint detail,
showback, rankings) are answered over half-open UTC windows with plain
DataFrame operations, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session", "tables", "vocab"]
