"""Mined negatives against a plain search over all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

import meterwise.llm.hard_negatives as mining
from meterwise.llm.hard_negatives import hard_negatives, products, unpack_key

SCHEMA = "vec_id long, label int, embedding array<float>"


def by_hand(rows, every, positives=5, negatives=5, least=80):
    usable = {}
    for i, label, vector in sorted((r for r in rows if None not in r), reverse=True):
        if all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = []
    for anchor in (i for i in usable if i % every == 0):
        label, own = usable[anchor]
        scored = [(-sum(map(int.__mul__, own, v)), i, at == label) for i, (at, v) in usable.items() if i != anchor]
        for top, positive, _ in [x for x in sorted(scored) if x[2]][:positives]:
            inside = [(s, i) for s, i, same in sorted(scored) if not same and least * -top <= 100 * -s <= 100 * -top]
            found += [(anchor, positive, rank + 1, i, -top, -s) for rank, (s, i) in enumerate(inside[:negatives])]
    return sorted(found)


def mined(spark, rows, every=3, **options):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("a column of the table's own"))
    return sorted(map(tuple, hard_negatives(table.repartition(3), F.col("vec_id") % every == 0, **options).collect()))


def test_equals_a_search_over_all_pairs(spark, monkeypatch):
    pick = random.Random(5)
    common = [0.5, 0.25, 0.0]
    rows = [(i, pick.randrange(3), common if pick.random() < 0.4 else [pick.uniform(-0.2, 1) for _ in range(3)]) for i in range(-40, 80)]
    want = by_hand(rows, 3)
    assert len(want) > 300 and mined(spark, rows) == want
    monkeypatch.setattr(mining, "BLOCK", 7)
    monkeypatch.setattr(mining, "SLAB", 40)
    assert mined(spark, rows, every=10, positives=2, negatives=9, least_percent=50) == by_hand(rows, 10, 2, 9, 50)


def test_odd_rows(spark):
    rows = [
        (0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (2, 2, [1.0, 0.5]), (4, 2, [0.5]), (5, 2, [1.0, 0.4, 9.0]),
        (6, None, [1.0, 1.0]), (7, 2, None), (None, 2, [1.0, 0.5]), (8, 2, [1.0, None]), (10, 2, [1.0, float("nan")]),
        (11, 2, [1.0, float("inf")]), (2, 2, [1.0, 0.5]), (13, 1, []), (3, 9, [1.0, 1.0]), (16, 1, [-1.0, 0.0]), (17, 2, [-1.0, 0.0]),
    ]
    got = mined(spark, rows)
    assert (0, 1, 1, 2, 98304, 98304) in got and (0, 1, 2, 5, 98304, 91648) in got
    assert {r[3] for r in got if r[0] == 0} == {2, 5}
    assert not [r for r in got if r[4] < 0]
    assert mined(spark, rows[:1]) == [] and mined(spark, []) == []


def test_products_are_exact():
    for size in (1, 100, 3_000_000, 10**9):
        a = np.floor(np.random.default_rng(size).uniform(-size, size, (3, 5)))
        want = [[max(-(1 << 56), min(1 << 56, sum(int(x) * int(y) for x, y in zip(r, s, strict=True)))) for s in a] for r in a]
        assert products(a, a).tolist() == want


def test_keys_sort_by_falling_score():
    rows = sorted({(random.Random(i).randrange(-3, 3), random.Random(i).randrange(-9, 9), i % 5 - 2) for i in range(99)})
    keys = mining.pack_keys(*(np.array([r[k] for r in rows]) for k in (0, 1)), 1, np.array([r[2] for r in rows])).to_pylist()
    assert [unpack_key(k) for k in sorted(keys)] == [(a, s, 1, v) for a, s, v in sorted(rows, key=lambda r: (r[0], -r[1], r[2]))]
