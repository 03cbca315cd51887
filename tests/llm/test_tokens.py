"""Token ids, packed sequences and record files against whole-text encoding."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterwise.llm.packing import best_fit, empty_bins, pack_documents, pack_pieces, sequences
from meterwise.llm.staging import Staging
from meterwise.llm.token_ids import WordEncoder, word_tokenizer_path
from meterwise.llm.token_records import frame, read_records, unframe, write_records

ENCODER = WordEncoder(word_tokenizer_path())


def whole(text, last):
    return [*ENCODER.tokenizer.encode(text or "", add_special_tokens=False).ids, last]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("aAbs'’tTé́ÉΣσ1٢ \n\t\r\x0b\x0c\x1c\x85　.,<|>中ﬁİ😀")), max_size=25), max_size=4))
def test_words_encode_like_whole_texts(texts):
    texts.append("it's <|endoftext|> x<|startoftext|>y")
    ids, first = ENCODER.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == [whole(t, 0)[:-1] for t in texts]


TEXTS = ["One two three.", None, "", "Größe " * 900, "a b " * 3000, " ", "x"]


def rows(spark, texts=TEXTS):
    return spark.createDataFrame([(7 * i % 5, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)


def test_packing_keeps_every_token(spark):
    packed = pack_documents(rows(spark), word_tokenizer_path(), 500, with_ids=True).cache()
    want = sorted((7 * i % 5, p, 500 * p, crc(w[500 * p :][:500])) for i, t in enumerate(TEXTS) for w in [whole(t, 1)] for p in range(-(-len(w) // 500)))
    assert sorted((r.doc_id, r.piece, r.start, r.ids_crc32) for r in packed.collect()) == want
    found = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(packed).collect()}
    assert len(found) == -(-sum(len(whole(t, 1)) for t in TEXTS) // 500)
    for r in packed.collect():
        assert crc(found[r.sequence_id][r.offset : r.offset + r.length]) == r.ids_crc32
    assert sum(map(len, found.values())) == sum(r.length for r in packed.collect())
    assert pack_documents(rows(spark).limit(0), word_tokenizer_path()).count() == 0


def test_local_search_empties_bins():
    pick = random.Random(1)
    for _ in range(40):
        lengths = np.array([pick.choice([pick.randrange(1, 101), pick.randrange(30, 45)]) for _ in range(pick.randrange(1, 200))])
        first = best_fit(lengths, 100)
        bins = empty_bins(first, lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert max(lengths[b].sum() for b in bins) <= 100 and len(bins) <= len(first)
    # Best fit needs three bins here; an exchange saves one.
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 20])
    assert len(empty_bins(best_fit(lengths, 100), lengths, 100)) == 2


def test_groups_are_packed_apart_and_joined(spark):
    pick = random.Random(3)
    sizes = [pick.randrange(1, 400) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(sizes)], "doc_id long, piece int, length long")
    out = pack_pieces(pieces, Staging(spark, "test"), 1000, 300).toPandas()
    assert sorted(out.doc_id) == list(range(3000))
    fill = out.groupby("sequence_id").length.sum()
    assert fill.max() <= 1000 and len(fill) <= 1.002 * sum(sizes) / 1000 + 1
    ends = out.sort_values(["sequence_id", "offset"])
    assert (ends.groupby("sequence_id").length.cumsum() - ends.length == ends.offset).all()


def test_record_files_round_trip(spark):
    stage = Staging(spark, "test")
    texts = [f"word{i} " * (i % 37) for i in range(200)] + [None, ""]
    table = spark.createDataFrame([(None if i == 50 else 3 * i % 202, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    manifest = write_records(table, stage, word_tokenizer_path())
    start, want = 0, []
    for doc, text in sorted(((-1 if i == 50 else 3 * i % 202), t) for i, t in enumerate(texts)):
        ids = whole(text, 2)
        want.append((None if doc < 0 else doc, start, len(ids), crc(ids)))
        start += len(ids)
    got = sorted((tuple(r)[:4] for r in read_records(manifest).collect()), key=lambda r: r[1])
    assert got == want
    mixed = [r[0] for r in read_records(manifest, seed=5).collect()]
    assert sorted(mixed, key=str) == sorted((w[0] for w in want), key=str) and mixed != [w[0] for w in want]
    assert read_records(write_records(table.limit(0), Staging(spark, "test"), word_tokenizer_path())).count() == 0


def test_damaged_records_are_noticed(tmp_path):
    data = bytearray(frame(b"one") + frame(b""))
    path = tmp_path / "records"
    for at, read in ((0, 0), (13, 0), (len(data) - 1, 19)):
        path.write_bytes(data)
        with path.open("rb") as source:
            assert (unframe(source, 0), unframe(source, 19)) == (b"one", b"")
        damaged = data.copy()
        damaged[at] ^= 1
        path.write_bytes(damaged)
        with path.open("rb") as source, pytest.raises(ValueError):
            unframe(source, read)


def test_tokenizer_folder_is_named_by_the_environment():
    assert word_tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
