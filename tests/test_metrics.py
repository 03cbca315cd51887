import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from meterwise.functions.metrics import rounded_mean, safe_integer


def test_rounded_mean_is_exact_half_away_from_zero(spark):
    rng = random.Random(5)
    cases = [(6265, 2), (5, 2), (3, 2), (1, 3), (2, 3), (0, 1), (7, 0)]
    cases += [(rng.randrange(0, 2**53), rng.randrange(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(cases, "total bigint, n bigint")
    got = {(r.total, r.n): r.m for r in df.select("total", "n", rounded_mean("total", "n").alias("m")).collect()}
    for total, n in cases:
        want = None if n == 0 else int((Decimal(total) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        assert got[(total, n)] == want, (total, n)


def test_safe_integer_refuses_values_json_would_round(spark):
    ok = spark.createDataFrame([(2**53 - 1,), (-(2**53) + 1,)], "x bigint")
    assert [r.x for r in ok.select(safe_integer(F.col("x"), "x").alias("x")).collect()] == [2**53 - 1, -(2**53) + 1]
    bad = spark.createDataFrame([(2**53,)], "x bigint")
    with pytest.raises(Exception, match="safe integer"):
        bad.select(safe_integer(F.col("x"), "x")).collect()
