"""Find benchmark passages in a corpus through a positional inverted index.

A passage is ``WINDOW`` consecutive words of a benchmark item, or a whole item of
fewer words. The index holds a posting (term, document, position) for each place
in the corpus where one of the wanted terms stands:

1. Count how often each benchmark term occurs in the corpus. A passage with a term
   that never occurs is ruled out.
2. Store the postings of the ``LISTS`` rarest terms of each remaining passage.
3. Shift the rarest term's postings to where the passage would start, and keep the
   places at which the next terms stand at their own offsets too.
4. Compare the words at the places that are left.

Words are runs of digits, letters a-z and characters beyond ASCII, after A-Z are
lower-cased. The search itself compares words in lower case throughout, which only
adds candidates; the last step is exact.

Null texts have no words. Documents are told apart by id and text together, so
null and repeated ids are fine. A benchmark item without an id is matched but not
listed. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging
from meterwise.tables import read_table

WINDOW = 10
LISTS = 3
#: Terms or passages up to this number are broadcast, about 100 MB; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_GAP_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RESULTS = ("n_words", "n_hit", "n_items", "items", "contaminated")


def _split(text: Column) -> Column:
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(_GAPS))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, _GAP_PATTERN))


def _exact(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _term(text: Column) -> Column:
    """Text or words as the index knows them: in lower case, whatever follows a letter.

    The end of a word turns a capital sigma into a letter of its own; here both are one. The
    index thus finds too much rather than too little, and found passages are compared exactly.
    """
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _bounded(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def passages(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct passages of ``benchmark`` (item_id, text): ``passage``, its ``words`` and its ``items``."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), _split(_exact(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    parts = words.select("item", "words", F.explode(starts).alias("start")).select("item", F.slice("words", F.col("start"), window).alias("words"))
    return parts.groupBy("words").agg(F.collect_set("item").alias("items")).select(F.sha2(F.array_join("words", " "), 256).alias("passage"), "words", "items")


def positions(documents: DataFrame, terms: DataFrame, number: int) -> DataFrame:
    """The index: ``term``, ``row_id``, ``row_hash`` and ``position`` of each place where one of ``terms`` stands."""
    words = documents.select("row_id", "row_hash", F.posexplode(_split(_term(F.col("text")))).alias("position", "term"))
    return words.join(_bounded(terms, number), "term")


def _rarest(found: DataFrame, documents: DataFrame, lists: int) -> DataFrame:
    """Each passage with its ``lists`` rarest places as ``keys`` (n, term, offset), rarest first."""
    places = found.select("passage", F.posexplode(F.transform("words", _term)).alias("offset", "term"))
    terms = places.select("term").distinct()
    number = terms.count()
    words = documents.select(F.explode(_split(_term(F.col("text")))).alias("term")).join(_bounded(terms, number), "term", "left_semi")
    counts = words.groupBy("term").count()
    keyed = places.join(counts, "term", "left").groupBy("passage").agg(F.min(F.col("count").isNotNull()).alias("possible"), F.sort_array(F.collect_list(F.struct("count", "term", "offset"))).alias("keys"))
    return keyed.where("possible").select("passage", F.slice("keys", 1, lists).alias("keys"))


def phrase_places(index: DataFrame, keys: DataFrame, lists: int, number: int) -> DataFrame:
    """Places (passage, row_id, row_hash, start) where all of a passage's key terms stand at their offsets."""
    first = keys.select("passage", "keys", F.col("keys")[0]["term"].alias("term"), F.col("keys")[0]["offset"].alias("offset"))
    places = index.join(_bounded(first, number), "term").select("passage", "keys", "row_id", "row_hash", (F.col("position") - F.col("offset")).alias("start")).where("start >= 0")
    for k in range(1, lists):
        more = places.where(F.size("keys") > k).select("*", F.col("keys")[k]["term"].alias("term"), (F.col("start") + F.col("keys")[k]["offset"]).alias("position"))
        places = more.join(index, ["row_id", "row_hash", "position", "term"], "left_semi").select(places.columns).unionByName(places.where(F.size("keys") <= k))
    return places.drop("keys")


def proximity_places(index: DataFrame, terms: list[str], within: int) -> DataFrame:
    """Places of the first of ``terms`` (give the rarest first) that have all the others at most ``within`` words away."""
    cell = F.floor(F.col("position") / within)
    first = index.where(F.col("term") == terms[0]).select("row_id", "row_hash", F.col("position").alias("start"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    others = index.where(F.col("term").isin(terms[1:])).select("row_id", "row_hash", "position", "term", cell.alias("cell"))
    near = first.join(others, ["row_id", "row_hash", "cell"]).where(F.abs(F.col("start") - F.col("position")) <= within)
    return near.groupBy("row_id", "row_hash", "start").agg(F.count_distinct("term").alias("n")).where(F.col("n") == len(set(terms[1:]))).drop("n")


def mark_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, lists: int = LISTS) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words inside passages), ``items`` found, ``n_items`` and ``contaminated``."""
    stage = Staging(documents.sparkSession, "benchmark")
    clear = documents.drop(*RESULTS)
    key = {"row_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "row_hash": F.xxhash64("doc_id", "text")}
    texts = clear.select(*(c.alias(n) for n, c in key.items()), "text")
    found = stage.keep(passages(benchmark, window), "passages")
    keys = stage.keep(_rarest(found, texts, lists), "keys")
    number = keys.count()
    terms = keys.select(F.explode("keys.term").alias("term")).distinct()
    index = stage.keep(positions(texts, terms, number * lists), "index")
    # Of a large benchmark, only the passages that can occur are worth sending.
    possible = found.join(_bounded(keys.select("passage"), number), "passage", "left_semi")
    places = phrase_places(index, keys, lists, number).join(_bounded(possible, number), "passage")
    places = places.groupBy("row_id", "row_hash").agg(F.collect_set(F.struct("start", "words", "items")).alias("_places"))
    places = stage.keep(places.select(F.col("row_id").alias("_row_id"), F.col("row_hash").alias("_row_hash"), "_places"), "places")
    stage.drop("index")

    rows = clear.select("*", *(c.alias(f"_{n}") for n, c in key.items())).join(places, ["_row_id", "_row_hash"], "left")
    # Used twice below, so that Spark splits each text once and not once per place.
    rows = rows.withColumn("_words", _split(F.when(F.col("_places").isNull(), F.col("text")).otherwise(_exact(F.col("text")))))
    same = F.filter("_places", lambda p: F.slice("_words", p["start"] + 1, F.size(p["words"])) == p["words"])
    rows = rows.select(*clear.columns, F.size("_words").cast("long").alias("n_words"), same.alias("_hits"))
    covered = F.flatten(F.transform("_hits", lambda p: F.sequence(p["start"], p["start"] + F.size(p["words"]) - 1)))
    rows = rows.withColumns(
        {
            "n_hit": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"),
            "items": F.coalesce(F.array_sort(F.array_distinct(F.flatten("_hits.items"))), F.array().cast("array<string>")),
        }
    )
    return rows.select(*clear.columns, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", (F.col("n_hit") > 0).alias("contaminated"))


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it is benchmark text and from which items."""
    marked = mark_contaminated(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
