"""Pack documents into as few training sequences of a fixed length as possible.

Each document's token ids end with one closing id. Only documents longer than a
sequence are cut. The pieces are dealt out at random to groups that fit a task, and
each group is packed there:

* A first packing puts every piece, longest first, where it leaves the least room.
* A local search then empties the least filled bin into the others: it moves one
  piece, or exchanges one or two of its pieces for a smaller one, always so that the
  sum of squared fills grows. It ends once no bin fewer is possible or nothing fits.

Bins that are still underfull are opened again and packed across groups, until their
pieces fit one group.

A null or empty text is one closing id. Rows are packed one by one, so repeated
and null ids are fine.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging
from meterwise.llm.textscan import text_slices
from meterwise.llm.token_ids import encoder, word_tokenizer_path
from meterwise.tables import read_table

LENGTH = 4096
CLOSING_ID = 1
GROUP_PIECES = 20_000


def _pieces(path: str, length: int, closing: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids, first = encoder(path).encode(batch.column("text"))
            rows: list[tuple] = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                whole = np.append(ids[a:b], np.uint32(closing)).astype("<u4")
                for piece, start in enumerate(range(0, len(whole), length)):
                    part = whole[start : start + length].tobytes()
                    rows.append((doc, piece, start, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return cut


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest pieces first, each where it leaves the least room."""
    bins: list[list[int]] = []
    rooms: dict[int, list[int]] = {}
    has_room = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = has_room >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                has_room ^= 1 << room
            bins[at].append(i)
        else:
            room, at = capacity, len(bins)
            bins.append([i])
        if room > size:
            rooms.setdefault(room - size, []).append(at)
            has_room |= 1 << (room - size)
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Fewer bins by moves and exchanges out of the least filled one, while any of them fits."""
    least = -(-int(lengths.sum()) // capacity)
    fill = np.array([int(lengths[b].sum()) for b in bins])
    bins = [list(b) for b in bins]
    under = np.flatnonzero(fill < capacity)
    piece = np.array([i for b in under for i in bins[b]], np.int64)
    home = np.array([b for b in under for _ in bins[b]], np.int64)
    left = len(bins)
    while left > least:
        open_bins = under[fill[under] > 0]
        donor = open_bins[np.argmin(fill[open_bins])]
        mine = np.flatnonzero(home == donor)
        room = capacity - fill
        others = open_bins[open_bins != donor]
        theirs = home != donor
        best = (0, None, None, None)
        # What leaves the donor, against nothing (a move) or against one smaller piece.
        for out in [*((i,) for i in mine), *combinations(mine[np.argsort(-lengths[piece[mine]])][:12], 2)]:
            size = int(lengths[piece[list(out)]].sum())
            if len(out) == 1 and len(others):
                fits = others[room[others] >= size]
                if len(fits) and size > best[0]:
                    best = (size, out, None, fits[np.argmin(room[fits])])
            gain = size - lengths[piece]
            fits = np.flatnonzero(theirs & (gain > 0) & (gain <= room[home]))
            if len(fits) and (most := int(gain[fits].max())) > best[0]:
                back = fits[np.argmax(gain[fits])]
                best = (most, out, back, home[back])
        gain, out, back, to = best
        if not gain:
            break
        for i in out:
            home[i] = to
        if back is not None:
            home[back] = donor
        fill[to] += gain
        fill[donor] -= gain
        left -= fill[donor] == 0
    for b in under:
        bins[b] = []
    for i, b in zip(piece.tolist(), home.tolist(), strict=True):
        bins[b].append(i)
    return [b for b in bins if b]


def _pack(capacity: int):
    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        group = table.column("pack_group")[0].as_py()
        number, offset, fill = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for i, pieces in enumerate(empty_bins(best_fit(lengths, capacity), lengths, capacity)):
            sizes = lengths[pieces]
            number[pieces], offset[pieces], fill[pieces] = (group << 24) + i, np.cumsum(sizes) - sizes, sizes.sum()
        rest = table.drop_columns(["pack_group"])
        return rest.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset)).append_column("fill", pa.array(fill))

    return pack


def pack_pieces(pieces: DataFrame, stage: Staging, capacity: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is what each needs, ``capacity`` at most."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, fill long"
    columns = [*pieces.columns, "sequence_id", "offset"]

    rest, number, turn, done = pieces, pieces.count(), 0, []
    while True:
        groups = max(1, -(-number // group_pieces))
        group = F.lit(turn << 24) + F.pmod(F.xxhash64("doc_id", "piece", "length", F.lit(turn)), F.lit(groups))
        packed = stage.keep(rest.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(_pack(capacity), schema), f"packed-{turn}")
        underfull = packed.where(F.col("fill") < capacity)
        left = underfull.count() if groups > 1 else 0
        # Another turn pays while it brings bins together that lay in different groups.
        if groups == 1 or left > 0.9 * number:
            return reduce(DataFrame.unionByName, [*done, packed.select(columns)])
        done.append(packed.where(F.col("fill") == capacity).select(columns))
        rest, number, turn = underfull.select(pieces.columns), left, turn + 1


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH, closing: int = CLOSING_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``; ``ids`` if asked for."""
    stage = Staging(documents.sparkSession, "packing")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = rows.mapInArrow(_pieces(tokenizer, length, closing, with_ids), schema)
    return pack_pieces(stage.keep(pieces if with_ids else pieces.drop("ids"), "pieces"), stage, length)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids`` (little-endian, 32 bits each)."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))).alias("parts"))
    return parts.select("sequence_id", F.unhex(F.array_join("parts.ids", "")).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer_path())
