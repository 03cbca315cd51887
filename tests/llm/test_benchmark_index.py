"""Benchmark passages against a search of every document for every window."""

import random
import re

from meterwise.llm import benchmark_index
from meterwise.llm.benchmark_index import mark_contaminated, positions, proximity_places


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window):
    w, hit, ids = words(text), set(), set()
    for item, body in items:
        b = words(body)
        for i in range(max(1, len(b) - window + 1)) if b else ():
            part = b[i : i + window]
            at = {j for s in range(len(w) - len(part) + 1) if w[s : s + len(part)] == part for j in range(s, s + len(part))}
            hit |= at
            ids |= {str(item)} if at and item is not None else set()
    return len(w), len(hit), sorted(ids)


def check(spark, texts, items, window, ids=None):
    rows = spark.createDataFrame(list(zip(ids or range(len(texts)), texts, strict=True)), "doc_id long, text string")
    got = mark_contaminated(rows, spark.createDataFrame(items, "item_id long, text string"), window).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_hit, r.items) == by_hand(r.text, items, window), r
        assert r.n_items == len(r["items"]) and r.contaminated == (r.n_hit > 0)


def test_random_passages(spark):
    pick = random.Random(4)
    some = lambda n: [pick.choice(["the", "The", "of", "É", "é", "b2", *(f"w{i}" for i in range(30))]) for _ in range(n)]
    items = [(i, pick.choice([" ", "-"]).join(some(pick.choice([1, 2, 3, 4, 7, 12])))) for i in range(25)]
    texts = [" ".join(w for _ in range(6) for w in [*some(pick.randrange(9)), pick.choice(items)[1].upper()]) for _ in range(60)]
    check(spark, texts, items, 4)


def test_odd_rows(spark):
    items = [(1, "a b c"), (1, "d"), (None, "e f"), (2, None), (3, ""), (10, "a b c"), (4, "Kelvin K")]
    check(spark, [None, "", "!! a, B: c!", "e f", "d d", "a b c", "a b c", "kelvin k", "x" * 9000], items, 10, [1, 1, 1, None, None, 2, 2, 3, 4])
    table = spark.createDataFrame([(1, "a b c", 3)], "doc_id long, text string, n_hit int")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert mark_contaminated(table, nothing).select("doc_id", "n_words", "n_hit", "n_items").collect() == [(1, 3, 0, 0)]
    assert mark_contaminated(table.limit(0), nothing).count() == 0


def test_proximity(spark):
    table = spark.createDataFrame([(1, 0, "a x x b x c"), (2, 0, "a x x x b c"), (3, 0, "c b a")], "row_id long, row_hash long, text string")
    terms = spark.createDataFrame([("a",), ("b",), ("c",)], "term string")
    index = positions(table, terms, 3)
    assert sorted(proximity_places(index, ["b", "a", "c"], 3).collect()) == [(1, 0, 3), (3, 0, 1)]


def test_no_table_is_broadcast_beyond_its_stated_rows(spark, monkeypatch):
    bounded = benchmark_index._bounded

    def counted(table, rows):
        assert table.count() <= rows
        return bounded(table, rows)

    monkeypatch.setattr(benchmark_index, "_bounded", counted)
    check(spark, ["a b c d", "b c"], [(1, "b c"), *((i, f"absent{i} word") for i in range(2, 90))], 2)


def test_capital_sigma_at_a_words_end(spark):
    rest = " ".join(f"w{i}" for i in range(9))
    check(spark, [f"ΑΒΣ.ΔΕ {rest}", "so ΑΒΣ. ΔΕ", "αβς δε", "αβσ δε", "ΑΒΣ"], [(1, f"ΑΒΣ.ΔΕ {rest}"), (2, "ΑΒΣ"), (3, "αβς")], 10)
