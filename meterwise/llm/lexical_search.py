"""Rank documents for text items by term weights, with bit-sliced Bloom signatures as the index.

Documents are indexed in shards. Within a shard, bit ``i`` of all documents' Bloom
signatures lies in one slice, a bitmap over documents. The slices of a term, combined by
AND, name every document that may hold it, and a few that don't. A term that occurs
twice or four times in a document is entered under further keys, so that slices also
bound how often it occurs.

A search reads each shard once:

1. Weighted sums of slices give each document an upper bound on its score.
2. A document whose bound lies below the scores that the task has already found for an
   item is excluded for it. All others are scored exactly from their own terms.

Every task returns its best documents per item, and the best of these are the answer.
Items are searched in blocks of a bounded number of terms, each with one pass over the
index.

A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z equal a-z.
Terms are compared by 64-bit fingerprints. Null and empty texts have no terms and never
match. Documents are ranked row by row, so repeated ids stay apart; a document without an
id comes after all others of its score. Repeated items count once; of several texts under
one item id, the least one counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging
from meterwise.llm.textscan import mix, scan_words, text_slices
from meterwise.tables import read_table

BEST = 10
#: Occurrences in a document from which a term is entered under a further key.
LEVELS = (1, 2, 4)
#: Bits of a signature for each key in it, and bits that a key sets.
BITS, HASHES = 16, 3
MOST_BITS = 1 << 22
#: Documents of a shard, and keys that its documents may have room for.
SHARD_DOCUMENTS, SHARD_KEYS = 1024, 1 << 18
#: Distinct terms of the items that are searched at a time.
BLOCK_TERMS = 1 << 16

_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_NO_ID = np.iinfo(np.int64).max
_INDEX = "n_documents long, n_terms long, documents array<long>, lengths array<long>, ends array<long>, terms array<long>, counts array<int>, bits long, slices binary"


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``terms`` and ``counts`` of the distinct terms text by text, where each text's begin, and all its terms' number."""
    words = scan_words(texts, fold_case=True, breaks=_BREAKS)
    lengths = np.diff(words.first)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    terms = words.hashes[np.lexsort((words.hashes, owner))]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return terms[at], np.diff(np.r_[at, len(terms)]), np.searchsorted(owner[at], np.arange(len(lengths) + 1)), lengths


def _places(terms: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The slices of each term's key at a level."""
    key = mix(terms + np.uint64(level + 1))
    low, high = key & np.uint64(0xFFFFFFFF), (key >> np.uint64(32)) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) % np.uint64(bits) for i in range(HASHES)]).astype(np.int64)


def _shard(documents, lengths, begins, ends, terms, counts) -> tuple:
    """One row of the index for the texts whose distinct terms lie between ``begins`` and ``ends``."""
    sizes = ends - begins
    upto = np.cumsum(sizes)
    place = np.repeat(begins - upto + sizes, sizes) + np.arange(upto[-1])
    terms, counts, owner = terms[place], counts[place], np.repeat(np.arange(len(sizes)), sizes)
    keys = np.zeros(len(sizes), np.int64)
    for least in LEVELS:
        keys += np.bincount(owner[counts >= least], minlength=len(sizes))
    bits = int(min(MOST_BITS, BITS * keys.max()))
    rows = np.zeros((bits, len(sizes)), bool)
    for level, least in enumerate(LEVELS):
        often = counts >= least
        rows[_places(terms[often], level, bits), owner[often]] = True
    return len(sizes), int(lengths.sum()), documents, lengths, upto, terms.view(np.int64), counts.astype(np.int32), bits, np.packbits(rows, axis=1).tobytes()


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 2 << 20):
        terms, counts, first, lengths = term_counts(batch.column("text"))
        ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        sizes = np.diff(first)
        # Documents of like size share a shard, so that one signature length suits them all.
        order = np.argsort(sizes, kind="stable")
        order, shards, begin = order[sizes[order] > 0], [], 0
        for end in range(1, len(order) + 1):
            if end == len(order) or end - begin == SHARD_DOCUMENTS or (end - begin + 1) * sizes[order[end]] > SHARD_KEYS:
                part = order[begin:end]
                shards.append(_shard(ids[part], lengths[part], first[part], first[part + 1], terms, counts))
                begin = end
        for shard in shards:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in shard], names=["n_documents", "n_terms", "documents", "lengths", "ends", "terms", "counts", "bits", "slices"])


def build_index(documents: DataFrame, stage: Staging) -> DataFrame:
    """The signature index of ``documents`` (doc_id, text), a shard per row."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # A shard takes up to a few MB, and Spark reads the rows of a row group some thousands at a time.
    return stage.keep(rows.mapInArrow(_index, _INDEX), "index", **{"parquet.block.size": str(8 << 20)})


class Items(NamedTuple):
    """A block of items: item i asks for ``terms[slot]``, ``repeats`` times each, for entries ``item == i``."""

    names: list
    terms: np.ndarray
    item: np.ndarray
    slot: np.ndarray
    repeats: np.ndarray


class Corpus(NamedTuple):
    """Documents with terms, all their terms, and each asked term's weight."""

    documents: int
    terms: int
    weights: np.ndarray


def _shard_arrays(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i] for name in batch.schema.names}
        yield {k: v.values.to_numpy(zero_copy_only=False) if isinstance(v, pa.ListScalar) else v.as_py() for k, v in row.items()}


def _document_counts(terms: np.ndarray):
    """In how many documents of the index each of ``terms`` (sorted) occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms), np.int64)
        for batch in batches:
            held = batch.column("terms").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            at = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
            found += np.bincount(at[terms[at] == held], minlength=len(terms))
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found[slots])], names=["slot", "n"])

    return count


def _sum_by_item(item: np.ndarray, values: np.ndarray, items: int) -> np.ndarray:
    """Sums of the rows of ``values`` per item; ``item`` is sorted."""
    out = np.zeros((items, *values.shape[1:]), values.dtype)
    if len(item):
        starts = np.flatnonzero(np.r_[True, item[1:] != item[:-1]])
        out[item[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def score_bounds(shard: dict, items: Items, corpus: Corpus, dampers: np.ndarray) -> np.ndarray:
    """An upper bound on each document's score for each item, from the shard's slices alone."""
    documents = len(shard["lengths"])
    slices = np.frombuffer(shard["slices"], np.uint8).reshape(shard["bits"], -1)
    most = np.maximum.reduceat(shard["counts"], np.r_[0, shard["ends"][:-1]]).astype(np.float32)
    total, before = np.zeros((len(items.names), documents), np.float32), np.zeros(documents, np.float32)
    weight = (corpus.weights[items.slot] * items.repeats).astype(np.float32)
    for level, upto in enumerate([*(n - 1 for n in LEVELS[1:]), np.inf]):
        often = np.minimum(most, upto)
        factor = (1e9 * often / (1000 * often + 8 * dampers)).astype(np.float32)
        held = np.bitwise_and.reduce(slices[_places(items.terms, level, shard["bits"])], axis=0)
        entries = np.flatnonzero(held.any(axis=1)[items.slot])
        for at in range(0, len(entries), 4096):
            part = entries[at : at + 4096]
            present = np.unpackbits(held[items.slot[part]], axis=1, count=documents)
            total += (factor - before) * _sum_by_item(items.item[part], present * weight[part, None], len(items.names))
        before = factor
    # Room for the rounding of 32-bit sums.
    return total * np.float32(1.001) + 1


def exact_scores(shard: dict, document: int, items: Items, corpus: Corpus, damper: int) -> np.ndarray:
    """The document's score for every item, from its own terms."""
    begin, end = shard["ends"][document - 1] if document else 0, shard["ends"][document]
    terms, counts = shard["terms"][begin:end].view(np.uint64), shard["counts"][begin:end].astype(np.int64)
    at = np.minimum(np.searchsorted(items.terms, terms), len(items.terms) - 1)
    known = items.terms[at] == terms
    gain = np.zeros(len(items.terms), np.int64)
    gain[at[known]] = corpus.weights[at[known]] * (1_000_000_000 * counts[known] // (1000 * counts[known] + 8 * damper))
    entries = np.flatnonzero(gain[items.slot])
    return _sum_by_item(items.item[entries], gain[items.slot[entries]] * items.repeats[entries], len(items.names))


def _search(items: Items, corpus: Corpus, best: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, doc = (np.empty(0, np.int64) for _ in range(3))
        floor = np.ones(len(items.names), np.int64)
        for batch in batches:
            for shard in _shard_arrays(batch):
                dampers = 25 + 75 * shard["lengths"] * corpus.documents // corpus.terms
                open_pairs = score_bounds(shard, items, corpus, dampers) >= floor[:, None]
                candidates = np.flatnonzero(open_pairs.any(axis=0))
                if not len(candidates):
                    continue
                exact = np.stack([exact_scores(shard, d, items, corpus, int(dampers[d])) for d in candidates.tolist()], axis=1)
                row, column = np.nonzero(exact >= floor[:, None])
                item, score, doc = np.r_[item, row], np.r_[score, exact[row, column]], np.r_[doc, shard["documents"][candidates[column]]]
                order = np.lexsort((doc, -score, item))
                order = order[np.arange(len(order)) - np.searchsorted(item[order], item[order]) < best]
                item, score, doc = item[order], score[order], doc[order]
                full = np.bincount(item, minlength=len(floor)) == best
                floor[full] = score[np.searchsorted(item, np.flatnonzero(full), "right") - 1]
        names = pa.array([items.names[i] for i in item.tolist()], pa.string())
        yield pa.RecordBatch.from_arrays([names, pa.array(doc, mask=doc == _NO_ID), pa.array(score)], names=["item_id", "doc_id", "score"])

    return search


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        terms, counts, first, _ = term_counts(batch.column("text"))
        ends = pa.array(first.astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (terms.view(np.int64), counts.astype(np.int64))]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), *lists], names=["item_id", "terms", "counts"])


def _block(rows: list) -> Items:
    terms = np.concatenate([np.array(r.terms, np.int64) for r in rows]).view(np.uint64)
    distinct, slot = np.unique(terms, return_inverse=True)
    item = np.repeat(np.arange(len(rows)), [len(r.terms) for r in rows])
    return Items([r.item_id for r in rows], distinct, item, slot, np.concatenate([np.array(r.counts, np.int64) for r in rows]))


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` highest-scoring documents of each item, as far as they score above 0.

    A document's score sums, over the item's terms, a weight that falls with the number of
    documents holding the term, times a factor that rises with its occurrences and falls with the
    document's length. All scores are whole numbers; equal ones come by smaller ``doc_id``.
    """
    stage = Staging(documents.sparkSession, "search")
    index = build_index(documents, stage)
    totals = index.agg(F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    texts = items.groupBy(F.col("item_id").cast("string").alias("item_id")).agg(F.min("text").alias("text"))
    asked = stage.keep(texts.mapInArrow(_item_terms, "item_id string, terms array<long>, counts array<long>").where("size(terms) > 0"), "items")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)

    schema = "item_id string, doc_id long, score long"
    found = asked.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        if not rows:
            continue
        block = _block(rows)
        held = np.zeros(len(block.terms), np.int64)
        for slot, n in index.select("terms").mapInArrow(_document_counts(block.terms), "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
            held[slot] = n
        # A term that no document holds can add nothing.
        weights = np.array([n and math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        found = found.unionByName(index.mapInArrow(_search(block, Corpus(*totals, weights), best), schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
