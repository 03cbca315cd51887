"""Text measures against plain Python, and the estimation of rule accuracies."""

import random
import re

from meterwise.llm.quality_votes import documents_by_quality, estimate, judge, with_counts
from meterwise.llm.staging import Staging


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    return (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_counts(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice(["a", "b", "é", "😀", "#", "<", " ", " ", "\n", "\t", "\r", "\x0b", "\x1c", "c d e "]) for _ in range(pick.randrange(90))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "a", "a b", "a a a", "a a a a", "x\nx\n x\nx", "|"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = with_counts(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: by_hand(t) for i, t in enumerate(texts)}


def test_estimation_finds_accuracies_and_verdicts():
    pick = random.Random(8)
    right = (0.95, 0.9, 0.85, 0.6)
    truth = [pick.random() < 0.75 for _ in range(20000)]
    votes = [tuple(0 if pick.random() < 0.2 else (1 if good else -1) * (1 if pick.random() < r else -1) for r in right) for good in truth]
    prior, weights = estimate([(v, votes.count(v)) for v in set(votes)])
    hits = sum((prior + sum(w[x] for w, x in zip(weights, v, strict=True)) > 0) == good for v, good in zip(votes, truth, strict=True))
    assert hits / len(truth) > 0.94
    assert weights[0][1] > weights[1][1] > weights[3][1] > 0
    assert estimate([])[1] == []


def test_words_of_prose(spark):
    text = "It's fine, (really) 3.5 «né» | a|b x## $5 50% ## \u4e2d\u6587\u3002"
    table = spark.createDataFrame([(1, text), (2, "-" * 300000 + "|"), (3, None)], "doc_id long, text string")
    assert [r[0] for r in with_counts(table).orderBy("doc_id").select("n_plain_words").collect()] == [6, 0, 0]


def test_labels_agree_with_the_verdicts(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumnRenamed("quality", "quality_label")
    rows = documents_by_quality(spark, sf001).where("not base_failed").join(labels, "doc_id").select("kept", "quality_label").collect()
    assert {r.quality_label for r in rows} == {0, 1}
    assert sum(r.kept == (r.quality_label == 1) for r in rows) >= 0.99 * len(rows)


def test_verdicts_and_odd_tables(spark):
    # Sentences and junk made up for this test.
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("aeioubcdlmnrst") for _ in range(pick.randrange(3, 9)))
    good = ["\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(8)) for _ in range(60)]
    junk = ["\n".join(" | ".join(word() for _ in range(9)) for _ in range(12)) for _ in range(15)]
    rows = [(i, t, 5) for i, t in enumerate(good + junk)] + [(None, None, 1), (0, "", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = judge(with_counts(table), Staging(spark, "test")).select("text", "base_failed", "kept").collect()
    assert len(got) == len(rows)
    assert all(r.kept == (r.text in good) and r.base_failed == (not r.text) for r in got)
    assert judge(with_counts(table.limit(0)), Staging(spark, "test")).count() == 0
