"""Mine hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

Every anchor is scored against all rows, in blocks: a task takes one block of rows and
one block of anchors, and sends on only what can still count for its block.

1. The first few rows of an anchor's own label are its positives.
2. Of the rows of other labels, a block sends for each positive the first few whose
   score lies in the positive's window, from ``LEAST_PERCENT`` hundredths of its score
   up to the score itself.

Both times a pair travels as one packed key (anchor, descending score, kind, id). A
secondary sort brings an anchor's pairs to one task in that order, and an iterator
reads them once: a positive opens a window, each negative goes to the windows that are
open. It holds a few open windows, however many pairs an anchor has.

Scores are exact integers: a component x counts as floor(256 x), and the score is the
inner product. Products beyond 2^56 count as 2^56. Of vectors of unequal length, the
shorter one is filled up with zeros. Rows with a null in any column, or with a component
that is null or not finite, take no part. Of several rows with one id, the one with the
least label (then the least vector) counts.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80
#: Rows and anchors of a block, and scores that are held at a time.
BLOCK, SLAB = 65_536, 1 << 22

_MOST = 1 << 56
_KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("vec", ">u8")])
_PACKED = struct.Struct(">QQBQ")
_SIGN = 1 << 63


def pack_keys(anchor: np.ndarray, score: np.ndarray, negative: int, vec: np.ndarray) -> pa.Array:
    """Keys whose bytes sort by anchor, falling score, positives first, and id."""
    keys = np.empty(len(anchor), _KEY)
    for name, values in (("anchor", anchor), ("score", ~score), ("vec", vec)):
        keys[name] = values.astype(np.int64).view(np.uint64) ^ np.uint64(_SIGN)
    keys["negative"] = negative
    ends = np.arange(len(keys) + 1, dtype=np.int32) * _KEY.itemsize
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(keys.tobytes())])


def unpack_key(key: bytes) -> tuple[int, int, int, int]:
    """``anchor, score, negative, vec`` of a packed key."""
    anchor, score, negative, vec = _PACKED.unpack(key)
    return anchor - _SIGN, ~(score - _SIGN), negative, vec - _SIGN


def _vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(SCALE * lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors, in the narrowest type that holds every partial sum."""
    most = np.sqrt((a**2).sum(axis=1).max(initial=0)) * np.sqrt((b**2).sum(axis=1).max(initial=0))
    if most < 1 << 53:
        kind = np.float32 if most < 1 << 24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -_MOST, _MOST).astype(np.int64)


def _first(anchor: np.ndarray, score: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Order by anchor, falling score and place."""
    return np.lexsort((place, -score, anchor))


def _nearest_of_label(score, differs, itself, count):
    """Per anchor, the first ``count`` other rows of its label in this block: (anchor, row) numbers."""
    allowed = ~differs & ~itself
    score = np.where(allowed, score, np.iinfo(np.int64).min)
    least = np.partition(score, -count, axis=1)[:, -count] if score.shape[1] > count else np.full(len(score), np.iinfo(np.int64).min)
    anchor, row = np.nonzero(allowed & (score >= least[:, None]))
    order = _first(anchor, score[anchor, row], row)
    anchor, row = anchor[order], row[order]
    rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[rank < count], row[rank < count]


def _nearest_in_windows(score, differs, windows, count, least_percent):
    """Per anchor, the first ``count`` rows of other labels in each window of this block: (anchor, row) numbers."""
    high = np.array([max(w, default=-1) for w in windows])
    low = np.array([min((s for s in w if s >= 0), default=0) for w in windows])
    inside = differs & (score <= high[:, None]) & (100 * score >= least_percent * low[:, None])
    anchor, row = np.nonzero(inside)
    found = score[anchor, row]
    order = _first(anchor, found, row)
    anchor, row, found = anchor[order], row[order], found[order]
    ends = np.searchsorted(anchor, np.arange(len(windows) + 1))
    wanted = np.zeros(len(anchor), bool)
    for i in np.flatnonzero(np.diff(ends)):
        falling = -found[ends[i] : ends[i + 1]]
        for top in windows[i]:
            at = int(np.searchsorted(falling, -top))
            wanted[ends[i] + at : min(ends[i] + at + count, ends[i + 1])] = True
    return anchor[wanted], row[wanted]


def _score_block(choose, negative: int):
    """Score a block of rows against a block of anchors; ``choose`` names the pairs that go on."""

    def score_block(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        keys = []
        if rows.num_rows and anchors.num_rows:
            rows = rows.sort_by("vec_id")
            width = max(pc.max(pc.list_value_length(t.column("embedding"))).as_py() for t in (rows, anchors))
            these, ids, labels = _vectors(rows.column("embedding"), width), rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            step = max(1, SLAB // len(ids))
            for at in range(0, anchors.num_rows, step):
                part = anchors.slice(at, step)
                own = part.column("vec_id").to_numpy()
                score = products(_vectors(part.column("embedding"), width), these)
                anchor, row = choose(score, part.column("label").to_numpy()[:, None] != labels, own[:, None] == ids, part)
                keys.append(pack_keys(own[anchor], score[anchor, row], negative, ids[row]))
        return pa.table({"key": pa.chunked_array(keys, pa.binary())})

    return score_block


def _sorted_pairs(keys, partitions: int):
    """Packed keys, each anchor's in one task and in order."""
    return keys.map(lambda key: (key, None)).repartitionAndSortWithinPartitions(partitions, lambda key: zlib.crc32(key[:8]))


def first_positives(pairs: Iterator[tuple[bytes, None]], count: int) -> Iterator[tuple[int, list[int], list[int]]]:
    """Per anchor its first ``count`` pairs, as (anchor, ids, scores)."""
    anchor, ids, scores = None, [], []
    for key, _ in pairs:
        this, score, _, vec = unpack_key(key)
        if this != anchor:
            if ids:
                yield anchor, ids, scores
            anchor, ids, scores = this, [], []
        if len(ids) < count:
            ids.append(vec)
            scores.append(score)
    if ids:
        yield anchor, ids, scores


def negatives_in_windows(pairs: Iterator[tuple[bytes, None]], count: int, least_percent: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(anchor, positive, rank, negative, positive's score, negative's score) from pairs in key order."""
    anchor, windows = None, []
    for key, _ in pairs:
        this, score, negative, vec = unpack_key(key)
        if this != anchor:
            anchor, windows = this, []
        if not negative:
            windows.append((vec, score, 1))
            continue
        still_open = []
        for positive, top, rank in windows:
            if least_percent * top <= 100 * score:
                yield anchor, positive, rank, vec, top, score
                if rank < count:
                    still_open.append((positive, top, rank + 1))
        windows = still_open


def _dealt(vectors: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int):
    """Both tables grouped so that each block of rows meets each block of anchors."""

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    rows = vectors.select("vec_id", "label", "embedding", own(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    asked = anchors.select("*", own(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
    return rows.groupBy("row_block", "anchor_block").cogroup(asked.groupBy("row_block", "anchor_block"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors of ``vectors``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on them. An
    anchor's positives are its ``positives`` highest-scoring other rows of its label. For each of them,
    the ``negatives`` highest-scoring rows of other labels follow that score at most as high as the
    positive and at least ``least_percent`` hundredths of it. Equal scores come by smaller id.
    """
    spark = vectors.sparkSession
    stage = Staging(spark, "negatives")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding").where("vec_id is not null and label is not null").where(finite)
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    usable = stage.keep(one.select("vec_id", "row.*"), "vectors")
    anchors = usable.where(is_anchor)

    slots = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(slots, -(-usable.count() // BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // BLOCK))

    near = _score_block(lambda score, differs, itself, _: _nearest_of_label(score, differs, itself, positives), 0)
    pairs = _dealt(usable, anchors, row_blocks, anchor_blocks).applyInArrow(near, "key binary")
    first = _sorted_pairs(pairs.rdd.map(lambda r: bytes(r[0])), partitions).mapPartitions(lambda part: first_positives(part, positives))
    chosen = stage.keep(spark.createDataFrame(first, "vec_id long, positives array<long>, scores array<long>", verifySchema=False), "positives")

    def in_windows(score, differs, _, part):
        return _nearest_in_windows(score, differs, part.column("scores").to_pylist(), negatives, least_percent)

    asked = stage.keep(anchors.join(chosen.select("vec_id", "scores"), "vec_id"), "anchors")
    pairs = _dealt(usable, asked, row_blocks, anchor_blocks).applyInArrow(_score_block(in_windows, 1), "key binary")

    def opening(row) -> list[bytes]:
        return pack_keys(np.full(len(row.positives), row.vec_id), np.array(row.scores), 0, np.array(row.positives)).to_pylist()

    keys = pairs.rdd.map(lambda r: bytes(r[0])).union(chosen.rdd.flatMap(opening))
    mined = _sorted_pairs(keys, partitions).mapPartitions(lambda part: negatives_in_windows(part, negatives, least_percent))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame(mined, schema, verifySchema=False)
