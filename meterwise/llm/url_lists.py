"""Check captures against the URL lists as they were on the day of the fetch.

Lists change: a domain is added one day and taken off another. Every dated entry
becomes an interval of validity that ends at the next entry for the same list and
domain, and a capture is judged by the intervals that hold on its day (UTC). An
entry for a domain covers its subdomains.

Many captures share a host and a day, so the as-of join runs over the distinct
days per domain: no group is larger than the calendar, however often a host was
fetched. Only the last join touches each capture, on host and day.

Captures without a usable url or time match nothing. Of entries for one list, domain
and day, a removal wins. Entries without a domain, list or date are ignored.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The host of ``url`` in lower case, without user, port or a closing dot; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.\-]*://(?:[^/?#\\@]*@)?(\[[^\]]*\]|[^/?#\\:]+)", 1)
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def domains(name: Column) -> Column:
    """A host and all domains above it; an address has none above."""
    parts = F.split(name, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    return F.when(name.rlike(r"^\[|^[0-9.]+$"), F.array(name)).otherwise(above)


def intervals(entries: DataFrame) -> DataFrame:
    """``entries`` (list, domain, day, listed) as ``valid_from`` and ``valid_to`` (null: still valid) per list and domain."""
    days = entries.select("list", F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), F.col("day").cast("date").alias("day"), "listed")
    days = days.dropna(subset=["list", "domain", "day"]).groupBy("list", "domain", "day").agg(F.min("listed").alias("listed"))
    following = F.lead("day").over(Window.partitionBy("list", "domain").orderBy("day"))
    return days.withColumn("valid_to", following).where("listed").select("list", "domain", F.col("day").alias("valid_from"), "valid_to")


def listed_days(days: DataFrame, valid: DataFrame) -> DataFrame:
    """As-of join: the lists that hold each ``domain`` on each ``day`` of ``days``."""
    lists = valid.select("list", "domain").distinct()
    asked = days.join(lists, "domain").select("list", "domain", "day", F.lit(1).alias("asked"), F.lit(None).cast("struct<since:date,until:date>").alias("interval"))
    begun = valid.select("list", "domain", F.col("valid_from").alias("day"), F.lit(0).alias("asked"), F.struct(F.col("valid_from").alias("since"), F.col("valid_to").alias("until")).alias("interval"))
    latest = F.last("interval", ignorenulls=True).over(Window.partitionBy("list", "domain").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = asked.unionByName(begun).withColumn("interval", latest).where("asked = 1 and interval is not null and (interval.until is null or day < interval.until)")
    return held.select("domain", "day", "list")


def match_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any others) with ``lists``, the names of all lists that held them when fetched."""
    rows = captures.drop("lists").withColumns({"_host": host(F.col("url")), "_day": F.to_date("fetched_at")})
    pairs = rows.select("_host", "_day").dropna().distinct().withColumn("domain", F.explode(F.array_distinct(domains(F.col("_host")))))
    held = listed_days(pairs.select("domain", F.col("_day").alias("day")).distinct(), intervals(entries))
    found = pairs.join(held.withColumnRenamed("day", "_day"), ["domain", "_day"]).groupBy("_host", "_day").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    joined = rows.join(found, ["_host", "_day"], "left").drop("_host", "_day")
    return joined.withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
