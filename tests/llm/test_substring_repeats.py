"""Repeated passages against a search over every window."""

import random
import re
from collections import Counter

import pyarrow as pa

from meterwise.llm import substring_repeats
from meterwise.llm.substring_repeats import remove_repeats


def by_hand(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for j in range(i, i + width)}
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def check(spark, texts, ids=None, **settings):
    ids = ids or range(len(texts))
    rows = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(3)
    got = remove_repeats(rows, **settings).select("text", "kept_text", "n_words", "n_removed").collect()
    want = sorted(zip([t or "" for t in texts], by_hand(texts, settings.get("width", 35)), strict=True))
    assert sorted((r[0] or "", tuple(r[1:])) for r in got) == want


def test_random_passages(spark):
    pick = random.Random(5)
    passages = [[f"w{pick.randrange(40)}" for _ in range(pick.randrange(3, 30))] for _ in range(12)]
    texts = [pick.choice([" ", "\n", "\t "]).join(w for _ in range(pick.randrange(8)) for w in [f"u{pick.randrange(900)}", *pick.choice(passages)]) for _ in range(150)]
    check(spark, texts, width=10, group_bytes=3000)
    check(spark, texts, width=10, prefix=3)
    check(spark, texts, width=6, prefix=8)


def test_production_width_and_odd_rows(spark):
    passage = " ".join(f"é{i}" for i in range(35))
    texts = ["a " + passage + " b", passage, "c " + passage[:-1], None, "", " \n ", "x " * 40, "x " * 35, passage, "lone words"]
    check(spark, texts, ids=[1, 1, 2, None, None, 3, 3, 4, 1, 5])


def test_extra_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b a b a", 7, "s")], "doc_id long, text string, n_words int, starts string")
    got = remove_repeats(rows, width=2).collect()
    assert [r.asDict() for r in got] == [{"doc_id": 1, "text": "a b a b a", "starts": "s", "kept_text": "", "n_words": 5, "n_removed": 5}]
    assert remove_repeats(rows.limit(0)).count() == 0


def test_a_phrase_in_every_document_fills_no_group(spark, monkeypatch):
    # Every document has the phrase between words of its own; one in ten also repeats its neighbour's.
    phrase = " ".join(f"p{i}" for i in range(9))
    around = lambda i: (" ".join(f"{side}{i}-{k}" for k in range(12)) for side in "ab")
    texts = [f" {phrase} ".join(around(i - (i % 10 == 1))) for i in range(600)]
    group, repeats = substring_repeats.GROUP_BYTES // 1000, substring_repeats._repeats

    def bounded(*settings):
        found = repeats(*settings)

        def checked(table: pa.Table) -> pa.Table:
            assert sum(table.column("size").to_pylist()) <= 2 * group
            return found(table)

        return checked

    monkeypatch.setattr(substring_repeats, "_repeats", bounded)
    check(spark, texts, width=20, group_bytes=group)
