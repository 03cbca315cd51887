"""Remove passages that occur more than once anywhere in a corpus.

A passage counts as repeated if ``width`` consecutive words of one document occur
a second time, in another document or in the same one. All occurrences go.

Every word position starts a suffix. The suffixes are split over memory-sized
groups by an inner prefix, and each group builds the top of its suffix tree down
to depth ``width``: the nodes that still hold two or more suffixes there are the
repeats. To send a text's words to few groups instead of once per suffix,
neighbouring suffixes go together: of the ``PREFIX`` consecutive words found
within a window, the one with the least fingerprint names the group, and equal
windows have the same one. A document travels in about three overlapping copies.

Runs that one task meets twice are known repeats; one copy of them travels on.
A phrase in a large part of all documents can still name a group that no task can
hold. The groups are therefore measured first. Those over ``MOST_GROUPS`` times the
usual size are split by the fingerprint of each whole window, which Spark counts
without ever bringing a group together.

Null texts have no words. Rows are told apart by document id and text together,
so repeated or null ids are fine, and copies of a row repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging
from meterwise.llm.textscan import Words, mix, scan_words, spread, text_slices, window_hashes
from meterwise.tables import read_table

WIDTH = 35
PREFIX = 8
GROUP_BYTES = 16 << 20
MOST_GROUPS = 2

_RUNS = "bucket int, row_id binary, row_hash binary, start binary, windows binary, state binary, size long, words binary"
_RANGES = "row_id long, row_hash long, start int, stop int"

#: States of a run: to be compared; a known repeat; a further copy of one, sent without its words.
_OPEN, _KNOWN, _COPY = 0, 1, 2
_PLACE_BITS = np.uint64(26)


def least_of(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the least among each ``span`` neighbours; the first one where two are equal."""
    out = np.empty(max(0, len(values) - span + 1), np.int64)
    step = 1 << 25
    for at in range(0, len(out), step):
        part = values[at : at + step + span - 1]
        keys = (part >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while width < span:
            more = min(width, span - width)
            keys = np.minimum(keys[:-more], keys[more:])
            width += more
        out[at : at + len(keys)] = (keys & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64) + at
    return out


def _shared(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of those are not their key's first."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    return twice | later, later


def _suffixes(words: Words, groups: int, width: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each suffix of ``width`` words or more: where it starts, its text, the place of the gram that names its group, and the group."""
    starts, owner = spread(words.first, width)
    if not len(starts):
        return starts, owner, starts, starts.astype(np.int32)
    grams = window_hashes(words.hashes, prefix)
    anchor = least_of(grams, width - prefix + 1)[starts]
    return starts, owner, anchor, (mix(grams[anchor]) % np.uint64(groups)).astype(np.int32)


def _run_heads(owner: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])


def _measure(groups: int, width: int, prefix: int):
    """Bytes of text that the runs of each group have."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(groups, np.int64)
        for batch in text_slices(batches, "text", 4 << 20):
            words = scan_words(batch.column("text"))
            starts, owner, anchor, bucket = _suffixes(words, groups, width, prefix)
            if len(starts):
                at = _run_heads(owner, anchor)
                last = starts[np.r_[at[1:], len(starts)] - 1] + width - 1
                np.add.at(sizes, bucket[at], words.ends[last] - words.starts[starts[at]])
        found = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"bucket": found.astype(np.int32), "size": sizes[found]})

    return measure


def _deal_windows(groups: int, width: int, prefix: int, large: np.ndarray):
    """The single windows of the groups in ``large``, by their fingerprints."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            words = scan_words(batch.column("text"))
            starts, owner, _, bucket = _suffixes(words, groups, width, prefix)
            picked = np.isin(bucket, large)
            starts, owner = starts[picked], owner[picked]
            if len(starts):
                yield pa.RecordBatch.from_pydict(
                    {
                        "window": window_hashes(words.hashes, width)[starts].view(np.int64),
                        "row_id": batch.column("row_id").to_numpy(zero_copy_only=False)[owner],
                        "row_hash": batch.column("row_hash").to_numpy(zero_copy_only=False)[owner],
                        "start": (starts - words.first[owner]).astype(np.int32),
                    }
                )

    return deal


def _deal_runs(groups: int, width: int, prefix: int, large: np.ndarray):
    """Runs of neighbouring suffixes of each text, packed for the groups they go to; without the groups in ``large``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            words = scan_words(batch.column("text"))
            starts, owner, anchor, bucket = _suffixes(words, groups, width, prefix)
            if not len(starts):
                continue
            at = _run_heads(owner, anchor)
            count = np.diff(np.r_[at, len(starts)])
            here = ~np.isin(bucket[at], large)
            at, count = at[here], count[here]
            if not len(at):
                continue
            first, doc, length = starts[at], owner[at], count + width - 1
            low, high = words.starts[first], words.ends[first + length - 1]
            whole = np.empty(len(at), np.uint64)
            for size in np.unique(length):
                same = np.flatnonzero(length == size)
                whole[same] = window_hashes(words.hashes, int(size))[first[same]]
            twice, later = _shared(mix(whole + length.astype(np.uint64)))
            state = np.where(later, _COPY, np.where(twice, _KNOWN, _OPEN)).astype(np.int8)
            bucket = bucket[at]
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True])
            columns = [
                batch.column("row_id").to_numpy(zero_copy_only=False)[doc][order],
                batch.column("row_hash").to_numpy(zero_copy_only=False)[doc][order],
                (first - words.first[doc]).astype(np.int32)[order],
                count.astype(np.int32)[order],
                state[order],
            ]
            body, low, high, sent = words.data.tobytes(), low[order].tolist(), high[order].tolist(), ~later[order]
            texts = [b" ".join([body[low[i] : high[i]] for i in np.flatnonzero(sent[a:b]) + a]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[order][cuts[:-1]]),
                    *(pa.array([c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()) for c in columns),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([pa.compress(t, "zstd", asbytes=True) if t else b"" for t in texts], pa.binary()),
                ],
                names=["bucket", "row_id", "row_hash", "start", "windows", "state", "size", "words"],
            )

    return deal


def deep_suffixes(hashes: np.ndarray, suffixes: np.ndarray, depths: tuple[int, ...]) -> np.ndarray:
    """Suffixes that share their tree node at the last of ``depths`` with another one.

    Goes down the tree level by level. A suffix alone in its node is a leaf and is
    followed no further.
    """
    for depth in depths:
        if not len(suffixes):
            break
        suffixes = suffixes[_shared(window_hashes(hashes, depth)[suffixes])[0]]
    return suffixes


def _repeats(width: int, prefix: int):
    """Word ranges covered by repeats, from all runs of one group."""

    def repeats(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        row_id, row_hash, state = joined("row_id", np.int64), joined("row_hash", np.int64), joined("state", np.int8)
        start, windows = joined("start", np.int32).astype(np.int64), joined("windows", np.int32).astype(np.int64)
        packed = zip(table.column("size").to_pylist(), table.column("words").to_pylist(), strict=True)
        texts = pa.array([pa.decompress(w, n, "zstd", asbytes=True) if n else b"" for n, w in packed], pa.large_binary())
        hashes = scan_words(texts.view(pa.large_string())).hashes
        # The runs sent with words follow one another; a run of n suffixes has n + width - 1 words.
        runs = np.flatnonzero(state != _COPY)
        counts = windows[runs]
        base = np.cumsum(counts + width - 1) - (counts + width - 1)
        run = np.repeat(np.arange(len(runs)), counts)
        within = np.arange(len(run)) - (np.cumsum(counts) - counts)[run]
        suffixes = base[run] + within
        deep = np.isin(suffixes, deep_suffixes(hashes, suffixes, (prefix, min(2 * prefix, width), width)), assume_unique=True)
        deep &= state[runs][run] == _OPEN
        run, within = run[deep], within[deep]
        new = np.r_[True, (run[1:] != run[:-1]) | (within[1:] != within[:-1] + 1)][: len(run)]
        heads = np.flatnonzero(new)
        tails = np.r_[heads[1:], len(run)][: len(heads)] - 1
        owner, known = runs[run[heads]], np.flatnonzero(state != _OPEN)
        return pa.table(
            {
                "row_id": np.r_[row_id[owner], row_id[known]],
                "row_hash": np.r_[row_hash[owner], row_hash[known]],
                "start": np.r_[start[owner] + within[heads], start[known]].astype(np.int32),
                "stop": np.r_[start[owner] + within[tails] + width, start[known] + windows[known] + width - 1].astype(np.int32),
            }
        )

    return repeats


def repeated_ranges(documents: DataFrame, stage: Staging, width: int = WIDTH, prefix: int = PREFIX, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Ranges [start, stop) of words covered by repeats; ``documents`` has row_id, row_hash and text."""
    prefix = min(prefix, width)
    documents = documents.select("row_id", "row_hash", "text")
    total = documents.select(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-3 * total // group_bytes))
    sizes = documents.select("text").mapInArrow(_measure(groups, width, prefix), "bucket int, size long").groupBy("bucket").agg(F.sum("size").alias("size"))
    large = np.array([r.bucket for r in sizes.where(F.col("size") > MOST_GROUPS * group_bytes).collect()], np.int32)
    runs = documents.mapInArrow(_deal_runs(groups, width, prefix, large), _RUNS)
    ranges = runs.groupBy("bucket").applyInArrow(_repeats(width, prefix), _RANGES)
    if not len(large):
        return ranges
    windows = stage.keep(documents.mapInArrow(_deal_windows(groups, width, prefix, large), "window long, row_id long, row_hash long, start int"), "windows")
    twice = windows.groupBy("window").count().where("count > 1")
    found = windows.join(twice, "window", "left_semi").select("row_id", "row_hash", "start", (F.col("start") + width).alias("stop"))
    return ranges.unionByName(found)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 4 << 20):
        kept, total, removed = [], [], []
        for text, starts, stops in zip(batch.column("text").cast(pa.large_string()).to_pylist(), batch.column("starts").to_pylist(), batch.column("stops").to_pylist(), strict=True):
            words = (text or "").encode().split()
            total.append(len(words))
            if starts:
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, starts, 1)
                np.add.at(gone, stops, -1)
                stay = np.cumsum(gone)[:-1] == 0
                words = [words[i] for i in np.flatnonzero(stay)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        rest = batch.drop_columns(["starts", "stops"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            names=[*rest.schema.names, "kept_text", "n_words", "n_removed"],
        )


def remove_repeats(documents: DataFrame, width: int = WIDTH, **settings: int) -> DataFrame:
    """``documents`` with ``kept_text`` (the words outside repeats, joined by a space), ``n_words`` and ``n_removed``.

    Takes any table with ``doc_id`` and ``text``; its other columns stay as they are,
    unless one has the name of a result column, which then replaces it.
    """
    stage = Staging(documents.sparkSession, "repeats")
    documents = documents.drop("kept_text", "n_words", "n_removed")
    key = {"row_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "row_hash": F.xxhash64("doc_id", "text")}
    ranges = stage.keep(repeated_ranges(documents.select(*(c.alias(n) for n, c in key.items()), "text"), stage, width, **settings), "ranges")
    # Repeated rows share their ranges.
    found = ranges.groupBy("row_id", "row_hash").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    found = found.select("row_id", "row_hash", F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops"))
    # Named apart from any column the caller has.
    found = found.select(F.col("row_id").alias("_row_id"), F.col("row_hash").alias("_row_hash"), "starts", "stops")
    rows = documents.select(F.struct(*documents.columns).alias("row"), "text", *(c.alias(f"_{n}") for n, c in key.items()))
    joined = rows.join(found, ["_row_id", "_row_hash"], "left").select("row", "text", "starts", "stops")
    schema = f"row {joined.schema['row'].dataType.simpleString()}, text string, kept_text string, n_words long, n_removed long"
    return joined.mapInArrow(_cut, schema).select("row.*", "kept_text", "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of 35 or more words found elsewhere, and what is left."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
