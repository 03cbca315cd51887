"""Tell a text's language by Bloom filters that answer for all languages at once.

Learning counts the five-byte grams of all labelled texts. A gram belongs to a language if
it makes up at least ``LEAST_SHARE`` of that language's grams, so a language has at most
``1 / LEAST_SHARE`` of them, however large the corpus. All languages share one filter: a
slot holds a bit per language, and the slots of a gram, combined by AND, are the set of
languages that contain it.

A text's grams are looked up and counted per language. A filter also claims some grams
that it wasn't given; from the share of a language's bits that are set follows how many,
and the counts are corrected for them. The language with the most grams wins.

Texts are put in lower case, and each run of ASCII characters other than letters counts as
one space. A null text, and one without any letter, is ``und`` with score 0; so is every
text if nothing was learned. Of equal counts, the first language in alphabetical order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging
from meterwise.llm.textscan import mix, text_slices
from meterwise.tables import read_table

UNKNOWN = "und"
GRAM = 5
#: Of a language's grams, what share a gram must make up to belong to it.
LEAST_SHARE = 1 / 50_000
#: Slots of the filter for each gram that a language can have, and slots that a gram uses.
ROOM, HASHES = 32, 2
#: Distinct grams that a task gathers before it passes their counts on.
GATHERED = 4_000_000

_SPACE = 32
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all texts in a row, each as a number, and where each text's begin."""
    empty, pad, space = (pa.scalar(x, pa.large_string()) for x in ("", " " * (GRAM - 1), " "))
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), empty))
    padded = pc.binary_join_element_wise(empty, lowered, pad, space)
    bounds = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset : padded.offset + len(padded) + 1]
    data = _LETTERS[np.frombuffer(padded.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    # One space of each run, but all of the padding, so that no gram spans two texts.
    keep = data != _SPACE
    keep[1:] |= data[:-1] != _SPACE
    keep[bounds[:-1]] = True
    for i in range(1, GRAM):
        keep[bounds[1:] - i] = True
    first = np.r_[0, np.cumsum(keep)][bounds]
    data = data[keep].astype(np.uint64)
    count = max(0, len(data) - GRAM + 1)
    values = np.zeros(count, np.uint64)
    for i in range(GRAM):
        values = (values << np.uint64(8)) | data[i : i + count]
    inside = (data[:count] != _SPACE) | (data[1 : count + 1] != _SPACE)
    return values[inside], np.r_[0, np.cumsum(inside)][np.minimum(first, count)]


def _merge(codes: list[np.ndarray], values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    code, value, count = np.concatenate(codes), np.concatenate(values), np.concatenate(counts)
    order = np.lexsort((value, code))
    code, value, count = code[order], value[order], count[order]
    new = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (value[1:] != value[:-1])])
    return code[new], value[new], np.add.reduceat(count, new)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's grams, added up as far as a task can hold them."""
    languages: dict[str, int] = {}
    codes, values, counts = [], [], []

    def gathered() -> pa.RecordBatch:
        names = pa.array(list(languages), pa.string())
        code, value, count = _merge(codes, values, counts)
        return pa.RecordBatch.from_arrays([names.take(pa.array(code)), pa.array(value.view(np.int64)), pa.array(count)], names=["lang", "gram", "n"])

    for batch in text_slices(batches, "text"):
        found, first = grams(batch.column("text"))
        labels = batch.column("lang").to_pylist()
        for lang in dict.fromkeys(labels):
            own = np.concatenate([found[first[i] : first[i + 1]] for i, x in enumerate(labels) if x == lang])
            if len(own):
                value, count = np.unique(own, return_counts=True)
                codes.append(np.full(len(value), languages.setdefault(lang, len(languages))))
                values.append(value)
                counts.append(count)
        if sum(map(len, values)) > GATHERED:
            codes, values, counts = ([x] for x in _merge(codes, values, counts))
            if len(values[0]) > GATHERED // 2:
                yield gathered()
                codes, values, counts = [], [], []
    if values:
        yield gathered()


class Filters(NamedTuple):
    """``slots[i, g]`` has the bits of languages 8g to 8g + 7; ``false_share`` is what each language claims by chance."""

    languages: list[str]
    slots: np.ndarray
    false_share: np.ndarray


def _places(values: np.ndarray, slots: int) -> list[np.ndarray]:
    key = mix(values)
    return [((key >> np.uint64(32 * i)) & np.uint64(0xFFFFFFFF)) % np.uint64(slots) for i in range(HASHES)]


def build_filters(languages: list[str], language: np.ndarray, values: np.ndarray, slots: int) -> Filters:
    """Filters from pairs of a language's number and a gram."""
    table = np.zeros((slots, -(-len(languages) // 8)), np.uint8)
    for place in _places(values, slots):
        np.bitwise_or.at(table, (place, language // 8), (1 << (language % 8)).astype(np.uint8))
    filled = np.array([((table[:, i // 8] >> (i % 8)) & 1).mean() for i in range(len(languages))])
    return Filters(languages, table, filled**HASHES)


def learn(documents: DataFrame, least_share: float = LEAST_SHARE) -> Filters:
    """Filters for the languages of ``documents`` (text, lang); rows without a language are left out."""
    stage = Staging(documents.sparkSession, "languages")
    labelled = documents.select(F.col("lang").cast("string").alias("lang"), "text").where("lang is not null and text is not null")
    counted = labelled.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = stage.keep(counted, "grams")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    # Shares add up to 1, so a language has at most 1 / least_share rows here.
    frequent = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * least_share).select("lang", "gram").toArrow()
    if not frequent.num_rows:
        return Filters([], np.zeros((1, 0), np.uint8), np.empty(0))
    names = frequent.column("lang").to_numpy()
    languages, language = np.unique(names.astype(str), return_inverse=True)
    return build_filters(languages.tolist(), language, frequent.column("gram").to_numpy().view(np.uint64), int(ROOM / least_share))


def language_counts(texts: pa.Array, filters: Filters) -> tuple[np.ndarray, np.ndarray]:
    """Per text and language, the corrected count of grams that the language contains; and each text's grams."""
    found, first = grams(texts)
    sizes = np.diff(first)
    out = np.zeros((len(sizes), len(filters.languages)))
    full = np.flatnonzero(sizes)
    if len(full):
        places = _places(found, len(filters.slots))
        for group in range(filters.slots.shape[1]):
            column = np.ascontiguousarray(filters.slots[:, group])
            held = column[places[0]]
            for place in places[1:]:
                held &= column[place]
            for i in range(8 * group, min(8 * group + 8, len(filters.languages))):
                out[full, i] = np.add.reduceat((held >> (i % 8)) & 1, first[full], dtype=np.int64)
    chance = filters.false_share
    return (out - sizes[:, None] * chance) / (1 - chance), sizes


def _predict(filters: Filters):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False) & bool(filters.languages)
            names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                counts, sizes = language_counts(texts, filters)
                names[known] = np.array(filters.languages, object)[counts.argmax(axis=1)][known]
                score[known] = np.clip(counts.max(axis=1) / np.maximum(sizes, 1), 0, 1)[known]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "held_out", "lang_pred", "score"])

    return predict


def identify(documents: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for ``documents`` (doc_id, text, lang).

    Only rows for which ``held_out`` is false are learned from. ``score`` is the share of the text's
    grams that the language contains. A row for which ``held_out`` is null counts as not held out, but isn't learned from.
    """
    filters = learn(documents.where(~held_out))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return rows.mapInArrow(_predict(filters), "doc_id long, held_out boolean, lang_pred string, score double")


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    return identify(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
