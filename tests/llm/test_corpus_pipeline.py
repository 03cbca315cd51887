"""Stages of the corpus pipeline on small made-up tables."""

import random

from corpus_pipeline import cut_repeated_passages, keep_one_of_near_copies, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], COLUMNS).repartition(3)


def words(name, count):
    return [f"{name}{i}" for i in range(count)]


def test_near_copies_link_from_four_fifths_of_five_word_shingles(spark):
    rows = []
    # Two texts of 1000 words with one run of n in common share n - 4 of their 996 shingles each.
    for pair, shared in enumerate((900, 890, 888, 880)):
        run = words(f"run{pair}-", shared)
        rows += [(10 * pair + k, " ".join(run + words(f"own{pair}-{k}-", 1000 - shared))) for k in (1, 2)]
    similar = [(n - 4) / (2 * 996 - (n - 4)) for n in (900, 890, 888, 880)]
    assert [s >= 0.8 for s in similar] == [True, True, False, False]
    kept = {r.doc_id for r in keep_one_of_near_copies(spark, table(spark, rows), "").collect()}
    assert kept == {1, 11, 21, 22, 31, 32}


def test_rows_without_id_and_repeated_rows_keep_one_copy(spark):
    a, b, c, d, e = (" ".join(words(name, 60)) for name in "abcde")
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (5, d), (7, e), (6, e), (None, e)]
    kept = keep_one_of_near_copies(spark, table(spark, rows), "")
    left = cut_repeated_passages(spark, kept, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, a), (0, b), (5, c), (5, d), (6, e)]


def prose(pick, count):
    word = lambda: "".join(pick.choice("aeioubcdlmnrst") for _ in range(pick.randrange(4, 9)))
    return "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(count // 12))


def test_all_stages_together(spark, tmp_path):
    # Sentences, junk and a benchmark item made up for this test.
    pick = random.Random(6)
    texts = [prose(pick, 96) for _ in range(40)]
    item = prose(pick, 12)
    texts += [texts[0], f"{prose(pick, 96)}\n{item}", None, ""] + [prose(pick, 96).replace(" ", " | ") for _ in range(8)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("some", "none"):
        spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    packed = run(spark, f"{tmp_path}/some").collect()
    assert sorted(r.doc_id for r in packed) == list(range(40))
    assert run(spark, f"{tmp_path}/none").count() == 0
