"""Link documents whose sets of word shingles have a high Jaccard similarity.

The overlap of all pairs is the product of the document by shingle incidence
matrix with itself. It is formed in blocks, and only where a pair can reach the
threshold:

1. Documents with equal sets form one class, and one of them, its lead, goes on for it.
2. A column with a single entry adds to no overlap. A document with more such columns
   than 1 - p of its shingles can't reach the threshold with anyone, and is done. Half
   of the columns, by fingerprint, are enough to tell for nearly all documents.
3. Two linked sets share at least ``p`` of the larger one's shingles. With all columns of
   the matrix in one order, the rarest first, they have an entry in common among the first
   1 - p of each, and one more. Documents that share such an entry form a candidate group.
   A passage that is on many pages is thus no reason to compare them, unless they hold little else.
4. Each group's rows are multiplied with one another, a slab of columns at a time.
   A group too large for one task is first compared with one of its documents, block by
   block. What links to that one is connected already, so only the rest is then
   multiplied with the whole group. Near copies of one page thus cost as much as they are many.
5. A task returns a spanning forest of the links it finds, not all pairs.

Null and empty texts have no shingles and no links. Rows with the same ``doc_id``
count as one document; rows without an id get no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.components import connected_components
from meterwise.llm.staging import Staging
from meterwise.llm.textscan import mix, scan_words, text_slices, window_hashes
from meterwise.tables import read_table

WORDS = 3
PERCENT = 90
#: Shingles that a row block holds; a document counts as LEAST_WEIGHT at least.
BLOCK_WEIGHT, LEAST_WEIGHT = 2_000_000, 1_000
#: Entries up to which a column's pairs are counted one by one; fuller columns are multiplied as a dense slab.
FEW_ENTRIES = 128
#: Sets whose shingles a task remembers having sent.
REMEMBERED = 1 << 20

#: The columns below this fingerprint are looked at to find documents without partners.
LOOKED_AT = np.uint64(1 << 63)

_SETS = "doc_id long, n_shingles long, looked_at long, set_high long, set_low long"
_COLUMNS = "shingle long, set_high long"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted fingerprints of each text's distinct shingles; a shorter text is one shingle."""
    scanned = scan_words(texts, fold_case=True)
    shingles = window_hashes(scanned.hashes, words)
    for a, b in zip(scanned.first[:-1], scanned.first[1:], strict=True):
        if b - a >= words:
            yield np.unique(shingles[a : b - words + 1])
        else:
            yield window_hashes(scanned.hashes[a:b], int(b - a)) if b > a else np.empty(0, np.uint64)


def _set_prints(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two fingerprints that together name a set."""
    mixed = mix(shingles)
    return mixed.sum(dtype=np.uint64), mix(mixed + np.uint64(1)).sum(dtype=np.uint64)


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [(len(s), np.searchsorted(s, LOOKED_AT), *_set_prints(s)) for s in shingle_sets(batch.column("text"), words)]
            columns = (pa.array(np.array(x, np.uint64).view(np.int64)) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "looked_at", "set_high", "set_low"])

    return sets


def _columns(words: int, below: np.uint64 | None = None):
    """A row per set and shingle, of all or of those ``below`` a fingerprint; of equal sets, a task sends one."""

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in text_slices(batches, "text"):
            found, nodes = [], []
            for shingles in shingle_sets(batch.column("text"), words):
                node = int(_set_prints(shingles)[0])
                if not len(shingles) or node in sent:
                    continue
                if len(sent) == REMEMBERED:
                    sent.clear()
                sent.add(node)
                found.append(shingles if below is None else shingles[: np.searchsorted(shingles, below)])
                nodes.append(np.full(len(found[-1]), node, np.uint64))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (found, nodes)], names=["shingle", "set_high"])

    return columns


def overlap_links(rows: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of shingle sets reach the threshold, from the product of their incidence matrix."""
    sizes = np.array([len(r) for r in rows])
    columns, column, uses = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), sizes)
    shared = uses > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    # An overlap of c makes the pair's union a + b - c, so 100 c >= percent (a + b - c).
    need = -(-percent * (sizes[:, None] + sizes[None, :]) // (100 + percent))
    count = len(rows)
    starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]]) if len(column) else column
    uses = np.diff(np.r_[starts, len(column)])
    overlap = np.zeros(count * count, np.int32)
    # Most columns have few entries; their pairs are counted one by one.
    for size in np.unique(uses[uses <= FEW_ENTRIES]):
        first, step = starts[uses == size], max(1, (1 << 22) // int(size) ** 2)
        for at in range(0, len(first), step):
            part = row[first[at : at + step, None] + np.arange(size)]
            overlap += np.bincount((part[:, :, None] * count + part[:, None, :]).ravel(), minlength=count * count).astype(np.int32)
    overlap = overlap.reshape(count, count)
    full = np.repeat(uses > FEW_ENTRIES, uses)
    row, column = row[full], np.unique(column[full], return_inverse=True)[1]
    slab = max(256, (4 << 20) // count)
    for low in range(0, int(column.max(initial=-1)) + 1, slab):
        a, b = np.searchsorted(column, [low, low + slab])
        part = np.zeros((count, slab), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        # A slab has far fewer columns than the 2^24 up to which 32-bit floats count exactly.
        overlap += (part @ part.T).astype(np.int32)
    return overlap >= need


def _forest(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A tree per connected group of rows: each row and the group's first row."""
    root = np.full(len(links), -1)
    for i in range(len(links)):
        front = np.array([i]) if root[i] < 0 else np.empty(0, int)
        while len(front):
            root[front] = i
            front = np.flatnonzero(links[front].any(axis=0) & (root < 0))
    rest = np.flatnonzero(root != np.arange(len(links)))
    return rest, root[rest]


def _multiply(words: int, percent: int):
    def multiply(table: pa.Table) -> pa.Table:
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in table.column("text").chunks])
        ids = table.column("doc_id").to_numpy()
        links = overlap_links(list(shingle_sets(texts, words)), percent)
        a, b = _forest(links)
        return pa.table({"a": ids[a], "b": ids[b]})

    return multiply


def _compare_with_first(words: int, percent: int):
    """Link the documents of a task with the one that names their group."""

    def compare(table: pa.Table) -> pa.Table:
        first = table.column("component")[0].as_py()
        ids = table.column("doc_id").to_numpy()
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in table.column("text").chunks])
        sets = list(shingle_sets(texts, words))
        linked = np.zeros(len(ids), bool)
        for own in (sets[i] for i in np.flatnonzero(ids == first)):
            shared = np.array([len(np.intersect1d(own, other, assume_unique=True)) for other in sets])
            linked |= (100 + percent) * shared >= percent * (len(own) + np.array([len(x) for x in sets]))
        return pa.table({"a": ids[linked], "b": np.full(int(linked.sum()), first)})

    return compare


def _shared(shingles: DataFrame) -> DataFrame:
    """The rows of ``shingles`` whose shingle is in other rows too, with their number as ``uses``."""
    return shingles.withColumn("uses", F.count("*").over(Window.partitionBy("shingle"))).where("uses > 1")


def _rarest(shingles: DataFrame, able: DataFrame, percent: int) -> DataFrame:
    """``mark`` and ``doc_id``: the rarest shingles of each set in ``able``, of which linked sets share one."""
    # A shingle of one set alone is among its rarest, but leads to no other.
    shared = _shared(shingles)
    # Several tasks may have sent the same set, so equal rows take one place.
    place = F.dense_rank().over(Window.partitionBy("set_high").orderBy(F.desc("uses"), "shingle"))
    placed = shared.join(able.select("set_high", "lead", "n"), "set_high").withColumn("place", place)
    return placed.where(100 * F.col("place") >= percent * F.col("n")).select(F.col("shingle").alias("mark"), F.col("lead").alias("doc_id")).distinct()


def _links(documents: DataFrame, groups: DataFrame, stage: Staging, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is linked within each of ``groups`` (doc_id, component, weight)."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("component").agg(F.ceil(F.sum("weight") / BLOCK_WEIGHT).cast("int").alias(name))

    def each(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    def own(number: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), number)

    pairs = "a long, b long"
    placed = groups.join(blocks(groups, "blocks"), "component").withColumn("block", own("blocks"))
    small = placed.where("blocks = 1").select("doc_id", "component")
    found = documents.join(small, "doc_id").groupBy("component").applyInArrow(_multiply(words, percent), pairs)

    large = placed.where("blocks > 1")
    firsts = large.where("doc_id = component").select("doc_id", "component", each("blocks").alias("block"))
    dealt = large.where("doc_id <> component").select("doc_id", "component", "block").unionByName(firsts)
    near = stage.keep(documents.join(dealt, "doc_id").groupBy("component", "block").applyInArrow(_compare_with_first(words, percent), pairs), "near-first")
    rest = large.join(near.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    turns = blocks(rest, "turns")
    left = rest.join(turns, "component").select("doc_id", "component", own("turns").alias("turn"), each("blocks").alias("block"))
    whole = large.join(turns, "component").select("doc_id", "component", each("turns").alias("turn"), "block")
    tasks = documents.join(left.unionByName(whole).distinct(), "doc_id").groupBy("component", "turn", "block")
    return found.unionByName(near).unionByName(tasks.applyInArrow(_multiply(words, percent), pairs))


def shingle_classes(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, for each row.

    Two documents link if their sets of shingles of ``words`` words have a Jaccard
    similarity of ``percent`` hundredths or more. A-Z equal a-z.
    """
    stage = Staging(documents.sparkSession, "shingles")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    own = stage.keep(documents.mapInArrow(_sets(words), _SETS), "sets")
    classes = stage.keep(own.where("n_shingles > 0").groupBy("set_high", "set_low").agg(F.min("doc_id").alias("lead"), F.max("n_shingles").alias("n"), F.max("looked_at").alias("looked_at")), "classes")

    shingles = documents.select("text").mapInArrow(_columns(words, LOOKED_AT), _COLUMNS)
    # A set that several tasks have sent counts as several, so that more go on than need to.
    counts = _shared(shingles).groupBy("set_high").agg(F.count("*").alias("shared"))
    alone = F.col("looked_at") - F.coalesce("shared", F.lit(0))
    able = classes.join(counts, "set_high", "left").where(F.col("lead").isNotNull() & (100 * alone <= (100 - percent) * F.col("n")))
    able = stage.keep(able, "able")

    leads = able.groupBy(F.col("lead").alias("doc_id")).agg(F.max(F.greatest("n", F.lit(LEAST_WEIGHT))).alias("weight"))
    # The leads grow with the corpus, so they are never sent to every task.
    texts = stage.keep(documents.join(leads.select("doc_id").hint("merge"), "doc_id", "left_semi"), "texts")
    marks = stage.keep(_rarest(texts.select("text").mapInArrow(_columns(words), _COLUMNS), able, percent), "marks")
    met = marks.groupBy("mark").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    meets = marks.join(stage.keep(met.select("mark", "first"), "met"), "mark").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(meets, stage, "meets").withColumnRenamed("node", "doc_id")
    groups = stage.keep(groups.join(leads, "doc_id"), "groups")
    links = _links(texts, groups, stage, words, percent)

    # Rows that share an id are one document, whatever their texts.
    same = own.where("n_shingles > 0").join(classes, ["set_high", "set_low"]).where("doc_id <> lead")
    links = links.unionByName(same.select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))
    found = connected_components(links, stage, "links")
    stage.drop("able", "texts", "marks", "met", "groups", "near-first")
    return own.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def documents_by_shingle_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of distinct three-word shingles and the group of near copies it belongs to."""
    return shingle_classes(read_table(spark, folder, "documents"))
