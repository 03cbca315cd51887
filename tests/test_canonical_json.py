import json
import math
import random
import struct

from pyspark.sql import functions as F

from meterwise.functions.jsontext import canonical_json, parse_document, replace_nul
from tests.rules_by_hand import canonical

ALPHABET = (
    [chr(c) for c in range(0x20, 0x7F)]
    + [chr(c) for c in (0x01, 0x08, 0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x0E, 0x1B, 0x1F, 0x7F)]
    + ["\u00e9", "\u00a0", "\u2028", "\u4e2d", "\u0416", "\ufeff", "\uffff", "\U0001f600", "\\", '"', "/"]
)


def random_text(rng, n=6):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, n)))


def random_value(rng, depth=0):
    kind = rng.randrange(7 if depth < 3 else 4)
    if kind == 0:
        return rng.randrange(-(2**53) + 1, 2**53)
    if kind == 1:
        return random_text(rng)
    if kind == 2:
        return rng.choice([True, False, None])
    if kind == 3:
        return rng.randrange(-1000, 1000)
    if kind in (4, 5):
        return {random_text(rng, 4): random_value(rng, depth + 1) for _ in range(rng.randrange(0, 5))}
    return [random_value(rng, depth + 1) for _ in range(rng.randrange(0, 4))]


def test_canonical_json_round_trip(spark):
    rng = random.Random(11)
    docs = [{random_text(rng, 5): random_value(rng) for _ in range(rng.randrange(0, 6))} for _ in range(400)]
    texts = [(i, json.dumps(d, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2]))) for i, d in enumerate(docs)]
    df = spark.createDataFrame(texts, "i int, text string")
    out = {
        r.i: r.c
        for r in df.select("i", canonical_json(parse_document(F.col("text"))).alias("c")).collect()
    }
    for i, d in enumerate(docs):
        assert out[i] == canonical(d), (texts[i][1], out[i], canonical(d))


def test_document_must_be_one_value(spark):
    cases = {
        "[1]": True, " [1] \n": True, "[1] x": False, "[1]]": False, "[1],[2]": False, "": False,
        "   ": False, "{": False, '{"a":1} {"b":2}': False, '{"a":1,"a":2}': True, "[1,]": False,
        "'a'": False, "01": False, "NaN": False, '"\\u0000"': True, "[1]\u00a0": False, "[1] ": True, "null": True,
    }
    df = spark.createDataFrame(list(cases.items()), "text string, ok boolean")
    for r in df.select("text", "ok", parse_document(F.col("text")).isNotNull().alias("got")).collect():
        assert r.got == r.ok, r.text


def test_nul_replacement_resorts_keys(spark):
    doc = {"a\u0000": 1, "a\u00ff": 2, "b": ["x\u0000", "\\u0000"]}
    df = spark.createDataFrame([(json.dumps(doc),)], "text string")
    got = df.select(replace_nul(canonical_json(F.parse_json("text"))).alias("c")).first().c
    fixed = {"a\ufffd": 1, "a\u00ff": 2, "b": ["x\ufffd", "\\u0000"]}
    assert got == canonical(fixed)


def test_numbers_have_one_spelling(spark):
    spellings = {
        "100": "100", "1e2": "100", "100.0": "100", "-0": "0", "-0.0": "0", "-0e1": "0", "0.5": "0.5", "10.050": "10.05",
        "12345678901234567890": "12345678901234567000", "-1.25e3": "-1250", "1e20": "100000000000000000000",
        "1e21": "1e+21", "-1.5e22": "-1.5e+22", "0.000001": "0.000001", "0.00000015": "1.5e-7", "1e-7": "1e-7",
        "0.1234567890123456789": "0.12345678901234568", "1e23": "1e+23", "2e23": "2e+23", "5e-324": "5e-324", "-2e-323": "-2e-323",
        "1.7976931348623157e308": "1.7976931348623157e+308", "2.2250738585072014e-308": "2.2250738585072014e-308",
    }
    df = spark.createDataFrame(list(spellings.items()), "text string, want string")
    for r in df.select("text", "want", canonical_json(F.parse_json("text")).alias("got")).collect():
        assert r.got == r.want, r.text
    mixed = spark.createDataFrame([(r'{"b\"1.0":[1.0,"1.0 \\",-2e1],"a":"9E5, 1.0"}',)], "text string")
    assert mixed.select(canonical_json(F.parse_json("text"))).first()[0] == r'{"a":"9E5, 1.0","b\"1.0":[1,"1.0 \\",-20]}'


def test_floats_have_the_fewest_digits(spark):
    rng = random.Random(5)
    floats = [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(3000)] + [float(f"{rng.randrange(1, 10**k)}e{rng.randrange(-30, 30)}") for k in range(1, 18) for _ in range(150)]
    floats = [x for x in floats if math.isfinite(x)]
    df = spark.createDataFrame([(x, repr(x)) for x in floats], "x double, text string")
    for r in df.select("x", canonical_json(F.parse_json("text")).alias("got")).collect():
        digits = lambda text: len(text.lstrip("-").split("e")[0].replace(".", "").strip("0"))
        assert float(r.got) == r.x and digits(r.got) == digits(repr(r.x)), (r.x, r.got)
