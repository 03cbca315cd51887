"""Languages of held-out texts; what the filters promise. The languages are made up of random syllables for the test."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meterwise.llm.language_filters import build_filters, grams, identify, language_counts


def texts(lang, count, seed):
    pick = random.Random(lang)
    syllables = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyzäéñø", k=3)) for _ in range(60)]
    pick = random.Random(f"{lang} {seed}")
    return [" ".join("".join(pick.choices(syllables, k=pick.randrange(1, 4))) for _ in range(pick.randrange(3, 80))) for _ in range(count)]


def test_held_out_texts(spark):
    # Eleven languages, so that a slot has more than one byte; one of them has most of the texts.
    rows = [(lang, t) for k in range(11) for lang in [f"l{k:02}"] for t in texts(lang, 300 if k == 3 else 30, 1)]
    table = spark.createDataFrame([(i, t, lang, "ignored") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, score string")
    out = identify(table.repartition(3), F.col("doc_id") % 4 == 2).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    held = [r for r in out if r.held_out]
    assert len(held) == len(rows) // 4
    assert sum(r.lang_pred == rows[r.doc_id][0] for r in held) >= 0.98 * len(held)


def test_labels_of_held_out_rows_are_not_used(spark):
    rows = [(i, t, "aa" if i % 4 != 2 else "never") for i, t in enumerate(texts("x", 40, 2))]
    out = identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 == 2).collect()
    assert {r.lang_pred for r in out} == {"aa"}


def test_filters_hold_every_gram_and_counts_are_corrected():
    pick = np.random.default_rng(3)
    values = [pick.integers(0, 1 << 40, n, dtype=np.uint64) for n in (2000, 500, 900)]
    filters = build_filters(["a", "b", "c"], np.repeat([0, 1, 2], [2000, 500, 900]), np.concatenate(values), 8000)
    words = pa.array([" ".join(texts("y", 60, 3)), "ab"])
    counts, sizes = language_counts(words, filters)
    # None of the text's grams was entered, so that only the correction keeps the counts near 0.
    assert filters.false_share[0] > 0.1 and np.abs(counts[0]).max() < 0.03 * sizes[0]
    found, first = grams(words)
    own, _ = language_counts(words, build_filters(["a"], np.zeros(len(found), int), found, 1 << 20))
    assert np.allclose(own[:, 0], np.diff(first))


def test_grams_stay_inside_their_text():
    alone = [grams(pa.array([t]))[0].tolist() for t in ("Ab", "c, d", None, "", "12")]
    found, first = grams(pa.array(["Ab", "c, d", None, "", "12"]))
    assert [found[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == alone
    assert not alone[2] and alone[0][0] == int.from_bytes(b" ab  ", "big")


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    rows = [(1, "der die das", "de"), (1, "der die das", "de"), (None, "der die", "de"), (3, None, "de"), (4, "", "de"), (5, "12 — ?!", "de"), (6, "die", None), (7, "the of and " * 40_000, "en"), (8, "é", "en")]
    out = {(r.doc_id, r.held_out): (r.lang_pred, r.score) for r in identify(spark.createDataFrame(rows, schema), F.col("doc_id") == 6).collect()}
    assert len(out) == 8 and out[6, True][0] == "de" and out[None, False][0] == "de" and out[7, False][0] == "en"
    assert all(out[i, False] == ("und", 0.0) for i in (3, 4, 5)) and out[8, False][0] in ("de", "en")
    unlabelled = spark.createDataFrame([(1, "some text", None)], schema)
    assert [tuple(r) for r in identify(unlabelled, F.lit(False)).collect()] == [(1, False, "und", 0.0)]
    assert identify(unlabelled.limit(0), F.lit(False)).count() == 0
