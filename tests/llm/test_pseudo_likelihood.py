"""Held-out text must score above the same words in random order."""

import random

import numpy as np

from meterwise.llm.pseudo_likelihood import SIZE, Vocabulary, descend, log_chances, new_weights, parts, score, train, weigh
from meterwise.llm.staging import Staging


def text(pick):
    # A small language made up for this test: four kinds of words in a fixed order.
    kinds = [[f"{k}{i}" for i in range(12 * 3**n)] for n, k in enumerate("abcd")]
    return [pick.choice(kinds[i % 4]) for i in range(pick.randrange(40, 200))]


def test_held_out_text_beats_shuffled_words(spark):
    pick = random.Random(12)
    corpus = spark.createDataFrame([(i, " ".join(text(pick))) for i in range(6000)], "doc_id long, text string").repartition(4)
    model = train(corpus, Staging(spark, "test"))
    rows = []
    for i in range(200):
        words = text(pick)
        rows.append((i, " ".join(words)))
        pick.shuffle(words)
        rows.append((i + 1000, " ".join(words)))
    got = {r.doc_id: r.per_word for r in score(spark.createDataFrame(rows, "doc_id long, text string"), *model).collect()}
    assert sum(got[i] > got[i + 1000] for i in range(200)) >= 195
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "a0 b0", 3)], "doc_id long, text string, n_words int")
    found = score(odd, *model).collect()
    assert [(r.doc_id, r.n_words, r.per_word is None) for r in found] == [(None, 0, True), (1, 0, True), (1, 2, False)]


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert score(nothing, *train(nothing, Staging(spark, "test"))).count() == 0


def test_a_wrong_word_of_equal_frequency_scores_lower(spark):
    # Made up for this test: four kinds of equally frequent words, always in the same order.
    pick = random.Random(3)
    sentence = lambda: [f"{'abcd'[i % 4]}{pick.randrange(40)}" for i in range(pick.randrange(40, 200))]
    corpus = spark.createDataFrame([(i, " ".join(sentence())) for i in range(4000)], "doc_id long, text string").repartition(4)
    model = train(corpus, Staging(spark, "test"))
    right = [sentence() for _ in range(100)]
    wrong = [pick.sample(words, len(words)) for words in right]
    rows = [(i, " ".join(words)) for i, words in enumerate(right + wrong)]
    got = {r.doc_id: r.per_word for r in score(spark.createDataFrame(rows, "doc_id long, text string"), *model).collect()}
    assert all(got[i] > got[i + 100] + 1 for i in range(100))


def test_rare_words_count_for_themselves(spark):
    # More words than there are numbers: one of six occurrences beats one that was never seen, in the same place.
    words = [f"w{i}" for i in range(20000)] + [f"r{i % 500}" for i in range(3000)] + [f"f{i % 15000}" for i in range(150000)]
    random.Random(4).shuffle(words)
    corpus = spark.createDataFrame([(i, " ".join(words[i : i + 100])) for i in range(0, len(words), 100)], "doc_id long, text string")
    model = train(corpus, Staging(spark, "test"))
    assert model[2].count() == 35500
    rows = [(k, f"f1 {w} f2") for k, w in enumerate([f"r{i}" for i in range(50)] + [f"new{i}" for i in range(50)])]
    got = {r.doc_id: r.log_likelihood for r in score(spark.createDataFrame(rows, "doc_id long, text string"), *model).collect()}
    assert sum(got[i] for i in range(50)) > sum(got[i + 50] for i in range(50)) + 50


def test_slopes_of_a_layer_equal_a_plain_loop():
    pick = np.random.default_rng(5)
    for scale in (1, 500):  # the larger scores' exponentials don't fit a float
        hidden, outer, bias = (pick.normal(0, scale, shape).astype(np.float32) for shape in ((30, 4), (4, 6), (6,)))
        wanted, slope = pick.integers(0, 6, 30), (np.zeros((4, 6), np.float32), np.zeros(6, np.float32))
        back = descend(hidden, wanted, (outer, bias), slope)
        weights, total = weigh(hidden, outer, bias)
        expected = np.zeros((4, 6)), np.zeros(6)
        for i, row in enumerate(hidden.astype(float)):
            scores = row @ outer + bias
            chances = np.exp(scores - scores.max()) / np.exp(scores - scores.max()).sum()
            assert np.allclose(weights[i] / total[i], chances, atol=1e-3)
            error = chances - (np.arange(6) == wanted[i])
            expected[0][:] += np.outer(row, error)
            expected[1][:] += error
            assert np.allclose(back[i], outer @ error, atol=1e-3 * scale)
        assert np.allclose(slope[0], expected[0], atol=1e-2 * scale) and np.allclose(slope[1], expected[1], atol=1e-2)


def test_chances_equal_a_plain_loop():
    # Rows of a class are scored together; each must get its own chance back, in its own place.
    pick, side = np.random.default_rng(6), 8
    weights = new_weights(Vocabulary(side, np.empty(0, np.uint64), np.empty(0, np.int64), np.arange(1.0, side**2 + 1)))
    weights += pick.normal(0, 0.3, len(weights)).astype(np.float32)
    net = parts(weights, side)
    # One class has more rows than are weighed at once, one has none.
    numbers = np.r_[np.full(700, 3), pick.integers(0, side**2 - side, 300)]
    pick.shuffle(numbers)
    around = pick.integers(0, side**2 + 1, (len(numbers), 4))
    got = log_chances(net, side, numbers, around)
    for i, (number, near) in enumerate(zip(numbers, around, strict=True)):
        hidden = np.tanh(net["words"][near].astype(float).reshape(4 * SIZE) @ net["inner"] + net["inner_bias"])
        k, place = divmod(number, side)
        first, second = hidden @ net["outer"] + net["outer_bias"], hidden @ net["within"][k] + net["within_bias"][k]
        assert abs(got[i] - (first[k] - np.log(np.exp(first).sum()) + second[place] - np.log(np.exp(second).sum()))) < 1e-3
