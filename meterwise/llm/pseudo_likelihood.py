"""Score documents by how well each word follows from the words on both its sides.

A small network reads the two words before and the two after a masked word and
predicts it. The sum of the log-probabilities of all words is the document's
pseudo-likelihood; per word it tells fluent text from word salad.

Every distinct word is counted in a table that grows with the corpus. The most
frequent words have a number of their own; the others share the last eighth of the
numbers. The numbers form classes. The network predicts the class and then, again from
the words around, the number within the class. A word that shares its number counts
for its part of all that have it, by the table; one unknown to the table for one
occurrence.

Every task trains the same starting network on all of its documents; the results
are averaged in groups of ``AVERAGED`` until one network is left, and the next round
starts from it. Documents are scored one by one: null and empty texts have no words
and a score of 0, and repeated or null ids don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging
from meterwise.llm.textscan import scan_words, text_slices
from meterwise.tables import read_table

#: Classes, and numbers in each: a power of two up to MOST_SIDE, as the corpus has words.
LEAST_SIDE, MOST_SIDE = 8, 128
SIZE, HIDDEN, SIDE = 8, 24, 2
ROUNDS, RATE, BATCH = 2, 0.1, 16384
#: Rows whose probabilities stay in a processor's cache.
CACHED = 256
#: Rows scored together: enough that most classes have many of them.
SCORED = 1 << 16
#: Sums of weights between this one and its inverse leave 32-bit floats room for products.
MOST_TOTAL = 1e26
#: Two to this power is e.
BITS = np.float32(np.log2(np.e))
AVERAGED = 64

_INPUT = 2 * SIDE * SIZE


class Vocabulary(NamedTuple):
    """Frequent words (sorted fingerprints) with their numbers, and the occurrences behind every number."""

    side: int
    frequent: np.ndarray
    numbers: np.ndarray
    mass: np.ndarray

    @property
    def own(self) -> int:
        """Numbers below this one stand for a single word."""
        return self.side**2 * 7 // 8

    def number(self, hashes: np.ndarray) -> np.ndarray:
        found = (hashes & np.uint64(self.side**2 // 8 - 1)).astype(np.int64) + self.own
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == hashes, self.numbers[at], found)
        return found


def vocabulary(words: DataFrame) -> Vocabulary:
    """Numbers for the words of a table (word, n), most frequent first."""
    distinct, side = words.count(), LEAST_SIDE
    while side < MOST_SIDE and side**2 * 7 // 8 < distinct:
        side *= 2
    shared = side**2 // 8
    mass = np.ones(side**2)
    own = len(mass) - shared
    # Each word that shares a number counts once more, so that a rare one isn't taken for impossible.
    for rest, n in words.groupBy(F.pmod("word", F.lit(shared))).agg(F.sum(F.col("n") + 1)).collect():
        mass[own + rest] += n
    top = words.orderBy(F.desc("n"), "word").limit(own).collect()
    frequent = np.array([r.word for r in top], np.int64).view(np.uint64)
    counts = np.array([r.n for r in top], np.float64)
    mass[: len(top)] = counts
    np.subtract.at(mass, own + (frequent & np.uint64(shared - 1)).astype(np.int64), counts + 1)
    order = np.argsort(frequent)
    return Vocabulary(side, frequent[order], order, mass)


def parts(weights: np.ndarray, side: int) -> dict[str, np.ndarray]:
    """Views of the weight vector by name; the last row of ``words`` stands for places beyond a text."""
    shapes = {
        "words": (side**2 + 1, SIZE),
        "inner": (_INPUT, HIDDEN),
        "inner_bias": (HIDDEN,),
        "outer": (HIDDEN, side),
        "outer_bias": (side,),
        "within": (side, HIDDEN, side),
        "within_bias": (side, side),
    }
    found, at = {}, 0
    for name, shape in shapes.items():
        found[name] = weights[at : at + int(np.prod(shape))].reshape(shape)
        at += int(np.prod(shape))
    return found


def new_weights(known: Vocabulary, seed: int = 1) -> np.ndarray:
    """A network that knows how frequent each number is, and nothing of the words around."""
    side = known.side
    size = (side**2 + 1) * SIZE + (_INPUT + 1) * HIDDEN + (HIDDEN + 1) * (side + side**2)
    weights = np.zeros(size, np.float32)
    named, pick = parts(weights, side), np.random.default_rng(seed)
    for name, scale in (("words", 0.3), ("inner", _INPUT**-0.5)):
        named[name][:] = pick.normal(0, scale, named[name].shape)
    mass = known.mass.reshape(side, side)
    named["outer_bias"][:] = np.log(mass.sum(axis=1) / mass.sum())
    named["within_bias"][:] = np.log(mass / mass.sum(axis=1, keepdims=True))
    return weights


def windows(texts: pa.Array, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word fingerprints and numbers, the numbers around each word, and where each text begins."""
    scanned = scan_words(texts, fold_case=True)
    numbers = known.number(scanned.hashes)
    lengths = np.diff(scanned.first)
    # SIDE empty places between texts keep their words apart.
    place = np.arange(len(numbers)) + SIDE * (1 + np.repeat(np.arange(len(lengths)), lengths))
    spaced = np.full(len(numbers) + SIDE * (len(lengths) + 1), known.side**2)
    spaced[place] = numbers
    around = np.stack([spaced[place + k] for k in range(-SIDE, SIDE + 1) if k], axis=1) if len(numbers) else np.empty((0, 2 * SIDE), np.int64)
    return scanned.hashes, numbers, around, scanned.first


def encode(net: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and hidden values."""
    given = net["words"].take(around, axis=0).reshape(len(around), _INPUT)
    hidden = given @ net["inner"]
    hidden += net["inner_bias"]
    return given, np.tanh(hidden, out=hidden)


def weigh(hidden: np.ndarray, outer: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all choices, and their sum in each row: a probability is a weight divided by the sum."""
    # A further column makes the bias a part of the product. Powers of two are cheaper than those of e.
    wider = np.full((len(hidden), hidden.shape[1] + 1), BITS)
    np.multiply(hidden, BITS, out=wider[:, :-1])
    layer, ones = np.concatenate((outer, bias[None])), np.ones(len(bias), np.float32)
    weights = wider @ layer
    with np.errstate(over="ignore"):
        total = np.exp2(weights, out=weights) @ ones
    if not (total.max() < MOST_TOTAL and total.min() > 1 / MOST_TOTAL):
        np.matmul(wider, layer, out=weights)
        weights -= weights.max(axis=1, keepdims=True)
        total = np.exp2(weights, out=weights) @ ones
    return weights, total


def by_class(classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings the rows of each class together, and each class that occurs with its part of that order."""
    counts = np.bincount(classes)
    ends = np.cumsum(counts)
    return np.argsort(classes.astype(np.uint8), kind="stable"), [(int(k), slice(ends[k] - counts[k], ends[k])) for k in np.flatnonzero(counts)]


def descend(hidden: np.ndarray, wanted: np.ndarray, layer: tuple[np.ndarray, np.ndarray], slope: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Adds to the slopes of a layer (weights, bias) that should choose ``wanted``; returns those of the hidden values."""
    back = np.empty_like(hidden)
    for at in range(0, len(hidden), CACHED):
        own, some = hidden[at : at + CACHED], back[at : at + CACHED]
        error, total = weigh(own, *layer)
        # The errors are ``total`` times too large; dividing the few hidden values is cheaper.
        error.reshape(-1)[np.arange(0, error.size, error.shape[1]) + wanted[at : at + CACHED]] -= total
        share = 1 / total
        slope[0][:] += (own * share[:, None]).T @ error
        slope[1][:] += share @ error
        np.matmul(error, layer[0].T, out=some)
        some *= share[:, None]
    return back


def learn(weights: np.ndarray, squares: np.ndarray, side: int, numbers: np.ndarray, around: np.ndarray, rate: float = RATE) -> None:
    """One step of gradient descent per batch, in place; ``squares`` sums the squared slopes, which shorten the steps."""
    net, slopes = parts(weights, side), np.empty_like(weights)
    slope = parts(slopes, side)
    cells = np.arange(net["words"].size).reshape(-1, SIZE)
    for at in range(0, len(numbers), BATCH):
        classes, places = np.divmod(numbers[at : at + BATCH], side)
        order, cuts = by_class(classes)
        near, classes, places = around[at : at + BATCH].take(order, axis=0), classes[order], places[order]
        slopes[:] = 0
        given, hidden = encode(net, near)
        back = descend(hidden, classes, (net["outer"], net["outer_bias"]), (slope["outer"], slope["outer_bias"]))
        for k, own in cuts:
            back[own] += descend(hidden[own], places[own], (net["within"][k], net["within_bias"][k]), (slope["within"][k], slope["within_bias"][k]))
        back *= 1 - hidden * hidden
        slope["inner"][:], slope["inner_bias"][:] = given.T @ back, back.sum(axis=0)
        np.add.at(slope["words"].reshape(-1), cells.take(near, axis=0).reshape(-1), (back @ net["inner"].T).reshape(-1))
        squares += slopes * slopes
        slopes *= np.float32(rate)
        slopes /= np.sqrt(squares)
        weights -= slopes


def log_choices(hidden: np.ndarray, wanted: np.ndarray, outer: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log-probability that a layer chooses ``wanted``, for each row."""
    found = np.empty(len(hidden))
    for at in range(0, len(hidden), CACHED):
        weights, total = weigh(hidden[at : at + CACHED], outer, bias)
        found[at : at + CACHED] = weights[np.arange(len(weights)), wanted[at : at + CACHED]] / total
    return np.log(np.maximum(found, 1e-30))


def log_chances(net: dict[str, np.ndarray], side: int, numbers: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log-probability of each number between the ones around it."""
    found = np.empty(len(numbers))
    for at in range(0, len(numbers), SCORED):
        classes, places = np.divmod(numbers[at : at + SCORED], side)
        order, cuts = by_class(classes)
        places, hidden = places[order], encode(net, around[at : at + SCORED].take(order, axis=0))[1]
        chance = log_choices(hidden, classes[order], net["outer"], net["outer_bias"])
        for k, own in cuts:
            chance[own] += log_choices(hidden[own], places[own], net["within"][k], net["within_bias"][k])
        found[at + order] = chance
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 16 << 20):
        words, counts = np.unique(scan_words(batch.column("text"), fold_case=True).hashes, return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts.astype(np.int64)})


def _trainer(weights: np.ndarray, known: Vocabulary):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, seen = weights.copy(), np.ones_like(weights), 0
        for batch in text_slices(batches, "text"):
            _, numbers, around, _ = windows(batch.column("text"), known)
            learn(own, squares, known.side, numbers, around)
            seen += len(numbers)
        if seen:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [seen], "weights": [own.tobytes()]})

    return train


def _average(table: pa.Table) -> pa.Table:
    total, summed = 0, 0.0
    for n, weights in zip(table.column("n").to_pylist(), table.column("weights"), strict=True):
        total, summed = total + n, summed + n * np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64)
    part = table.column("part")[0].as_py() // AVERAGED
    return pa.table({"part": [part], "n": [total], "weights": [(summed / total).astype(np.float32).tobytes()]})


def train(documents: DataFrame, stage: Staging, rounds: int = ROUNDS) -> tuple[np.ndarray, Vocabulary, DataFrame]:
    """Weights, vocabulary and the table of all words (word, n), learnt from every document."""
    texts, schema = documents.select("text"), "part long, n long, weights binary"
    words = stage.keep(texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    known = vocabulary(words)
    weights = new_weights(known)
    for turn in range(rounds):
        nets, level = stage.keep(texts.mapInArrow(_trainer(weights, known), schema), f"round-{turn}"), 0
        while True:
            nets = stage.keep(nets.groupBy(F.floor(F.col("part") / AVERAGED)).applyInArrow(_average, schema), f"round-{turn}-{level}")
            found = nets.limit(2).collect()
            if len(found) < 2:
                break
            level += 1
        if found:
            weights = np.frombuffer(found[0].weights, np.float32).copy()
    return weights, known, words


def _scorer(weights: np.ndarray, known: Vocabulary):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, row = parts(weights, known.side), TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, "text"):
            hashes, numbers, around, first = windows(batch.column("text"), known)
            chance = log_chances(net, known.side, numbers, around)
            shared = numbers >= known.own
            chance[shared] -= np.log(known.mass[numbers[shared]])
            upto, ends = np.r_[0, np.cumsum(chance)], np.r_[0, np.cumsum(shared)][first]
            yield pa.RecordBatch.from_pydict(
                {
                    "row": np.arange(row, row + batch.num_rows),
                    "doc_id": batch.column("doc_id"),
                    "n_words": np.diff(first),
                    "known": np.diff(upto[first]),
                    "shared": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[shared].view(np.int64))),
                }
            )
            row += batch.num_rows

    return score


def score(documents: DataFrame, weights: np.ndarray, known: Vocabulary, words: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``per_word`` (null without words) of each document."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = rows.mapInArrow(_scorer(weights, known), "row long, doc_id long, n_words long, known double, shared array<long>")
    scored = Staging(documents.sparkSession, "scores").keep(scored, "scored")
    # Words that share a number have their own counts in the table.
    counted = scored.select("row", F.explode("shared").alias("word")).join(words, "word", "left")
    counted = counted.groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(0)) + 1)).alias("counted"))
    scored = scored.drop("shared").join(counted, "row", "left").withColumn("log_likelihood", F.col("known") + F.coalesce("counted", F.lit(0.0)))
    # As before the join, the rows are in the order of the documents.
    return scored.orderBy("row").select("doc_id", "n_words", "log_likelihood", F.try_divide("log_likelihood", "n_words").alias("per_word"))


def documents_by_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    documents = read_table(spark, folder, "documents")
    return score(documents, *train(documents, Staging(spark, "likelihood")))
