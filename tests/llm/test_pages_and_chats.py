"""Archives, URL lists and chat snapshots against plain statements of what they do."""

import datetime as dt
import hashlib
import io
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from meterwise.llm.chat_snapshots import collapse_and_render
from meterwise.llm.shared_files import open_file
from meterwise.llm.staging import Staging
from meterwise.llm.url_lists import domains, host, match_lists
from meterwise.llm.warc_bundles import read_bundles, read_record, write_bundles


def test_archives_round_trip(spark):
    big, other = "é" * 500, "x" * 999
    pages = [(1, "http://a.example/1", big), (5, "http://a.example/é b", big), (3, None, big), (2, "u", other), (4, "u", other), (6, "v\r\nX: y", None), (7, "", ""), (None, "n", big), (9, "r", "WARC/1.1\r\n\r\n" * 99), (9, "r", "WARC/1.1\r\n\r\n" * 99)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, size int").repartition(3)
    index = write_bundles(table, Staging(spark, "test"))
    records = read_bundles(index).collect()
    assert len(records) == len(pages)
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        refers = 5 if html == big and page != 5 else None
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers, b"" if refers else data))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in records]
    assert sorted(got, key=str) == sorted(want, key=str)
    for row in index.where("page_id is not null").collect():
        assert read_record(row)[0] == row.page_id
    for file in {r.file for r in index.collect()}:
        with open_file(file) as source, zstandard.ZstdDecompressor().stream_reader(io.BytesIO(source.read()), read_across_frames=True) as plain:
            assert plain.read().startswith(b"WARC/1.1\r\n")
    assert read_bundles(write_bundles(table.limit(0), Staging(spark, "test"))).count() == 0


@pytest.mark.parametrize(
    ("url", "want"),
    [("http://A.b.Example:80/x", "a.b.example"), ("https://u:p@c.example.?q", "c.example"), ("ftp://10.0.0.1/", "10.0.0.1"), ("http://[::1]:8/", "[::1]"), ("no url", None), ("http:///x", None), (None, None)],
)
def test_hosts(spark, url, want):
    row = spark.createDataFrame([(url,)], "url string").select(host(F.col("url")).alias("h")).first()
    assert row.h == want


def test_lists_as_of_the_fetch(spark):
    pick = random.Random(6)
    names = ["a.example", "b.a.example", "c.b.a.example", "example", "d.test"]
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    entries = [(pick.choice("xy"), pick.choice(names).upper(), day(pick.randrange(40)), pick.random() < 0.6) for _ in range(60)] + [(None, "d.test", day(1), True), ("x", None, day(1), True)]
    captures = [(i, f"http://{pick.choice(names)}/{i}", dt.datetime(2024, 1, 1, pick.randrange(24)) + dt.timedelta(pick.randrange(45))) for i in range(300)] + [(-1, None, dt.datetime(2024, 1, 9)), (-2, "http://d.test/", None)]

    def held(url, at):
        found = set()
        for name in {e[0] for e in entries if e[0]}:
            for domain in names:
                past = [(e[2], not e[3]) for e in entries if e[0] == name and e[1] == domain.upper() and url and at and e[2] <= at.date()]
                if past and not max(past)[1] and f".{url.split('/')[2]}".endswith(f".{domain}"):
                    found.add(name)
        return sorted(found)

    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame(entries, "list string, domain string, day date, listed boolean")
    got = {r.page_id: r["lists"] for r in match_lists(table, lists).collect()}
    assert got == {i: held(url, at) for i, url, at in captures}
    assert match_lists(table.limit(0), lists).count() == 0
    assert match_lists(table, lists.limit(0)).where("size(lists) > 0").count() == 0
    assert spark.range(1).select(domains(F.lit("a.b.c"))).first()[0] == ["a.b.c", "b.c", "c"]


def test_snapshots_collapse(spark):
    # Chats made up for this test.
    pick = random.Random(9)
    chats = {}
    for i in range(0, 400, 4):
        turns = [(pick.choice(["user", "assistant", None]), pick.choice(["hi", "no", "", None])) for _ in range(pick.randrange(1, 7))]
        for k in range(pick.randrange(1, 4)):
            chats[i + k] = turns[: pick.randrange(1, len(turns) + 1)]
    keep = {c: t for c, t in chats.items() if not any(o != c and u[: len(t)] == t and (len(u) > len(t) or o < c) for o, u in chats.items())}
    rows = [(c, 10 * n, role, text) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:50], "conv_id long, turn long, role string, text string").repartition(3)
    got = collapse_and_render(table).collect()
    assert {(r.conv_id, r.n_turns, r.chat) for r in got} == {(c, len(t), "".join(f"<|{a or ''}|>\n{b or ''}<|end|>\n" for a, b in t)) for c, t in keep.items()}
    assert len(got) == len(keep)
    assert collapse_and_render(table.limit(0)).count() == 0


def test_turns_without_a_conversation_stay_apart(spark):
    # Chats made up for this test.
    rows = [(None, 1, "user", "hi"), (None, 2, "user", "bye"), (None, 1, None, None), (None, 1, "user", "so"), (1, 1, "user", "so"), (1, 2, "user", "bye")]
    got = collapse_and_render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    line = lambda role, text: f"<|{role}|>\n{text}<|end|>\n"
    want = [(None, 1, line("user", "hi")), (None, 1, line("user", "bye")), (None, 1, line("", "")), (1, 2, line("user", "so") + line("user", "bye"))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
