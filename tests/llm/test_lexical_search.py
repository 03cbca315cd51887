"""Ranked documents against scores computed for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

import meterwise.llm.lexical_search as search
from meterwise.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def by_hand(documents, items, best=10):
    held = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in documents) if c]
    count, total = len(held), sum(n for _, _, n in held)
    found = []
    for item, text in items:
        scores = []
        for doc, own, n in held:
            damper, score = 25 + 75 * n * count // total, 0
            for term, repeats in terms(text).items():
                df = sum(term in c for _, c, _ in held)
                score += repeats * math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * own[term] // (1000 * own[term] + 8 * damper))
            scores.append((-score, doc is None, doc))
        found += [(item, rank + 1, doc, -s) for rank, (s, _, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:best])]
    return sorted(found, key=str)


def ranked(spark, documents, items, best=10):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    return sorted(map(tuple, best_documents(docs, spark.createDataFrame(items, "item_id string, text string"), best).collect()), key=str)


def sample():
    pick = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    documents = [(i, " ".join(pick.choices(words, weights, k=pick.choice([3, 40, 41, 300])))) for i in range(500)]
    items = [(f"item{i}", " ".join(pick.choices(words, k=pick.randrange(1, 30)))) for i in range(12)]
    return documents + [(900 + i, documents[7][1]) for i in range(30)], items + [("copy", documents[7][1])]


def test_equals_scores_of_every_document(spark, monkeypatch):
    documents, items = sample()
    want = by_hand(documents, items)
    assert ranked(spark, documents, items) == want
    monkeypatch.setattr(search, "BLOCK_TERMS", 20)
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 9)
    assert ranked(spark, documents, items) == want


def test_bounds_hold_and_exclude(spark):
    documents, items = sample()
    shards = list(search._index(iter([pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in documents], "text": [t for _, t in documents]})])))
    wanted = pa.RecordBatch.from_pydict({"item_id": [i for i, _ in items], "text": [t for _, t in items]})
    rows = spark.createDataFrame(pa.Table.from_batches(list(search._item_terms(iter([wanted]))))).collect()
    block = search._block(rows)
    corpus = search.Corpus(530, sum(s.column("n_terms")[0].as_py() for s in shards), np.full(len(block.terms), 700))
    near = total = 0
    for shard in (s for batch in shards for s in search._shard_arrays(batch)):
        dampers = 25 + 75 * shard["lengths"] * corpus.documents // corpus.terms
        bounds = search.score_bounds(shard, block, corpus, dampers)
        for d in range(len(dampers)):
            exact = search.exact_scores(shard, d, block, corpus, int(dampers[d]))
            assert (bounds[:, d] >= exact).all()
            near, total = near + int((bounds[:, d] <= 1.5 * exact + 2).sum()), total + len(exact)
    assert near > 0.8 * total


def test_odd_rows(spark):
    documents = [(1, "Ärger, Tür!"), (2, None), (3, ""), (None, "tür"), (4, "tür"), (4, "tür"), (5, "-- ?"), (6, "a1 B2 " * 30_000 + "end"), (7, "ÄRGER")]
    items = [("x", "TüR tür"), ("none", None), ("blank", " !"), ("end", "END a1"), ("far", "nowhere"), (None, "ärger")]
    assert ranked(spark, documents, items + [("x", "TüR tür"), ("x", "zzz")]) == by_hand(documents, items)
    assert ranked(spark, [], items) == [] and ranked(spark, documents, []) == []
