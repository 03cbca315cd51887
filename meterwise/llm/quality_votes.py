"""Quality of documents from rules that vote, weighed by how well they agree.

Requiring every rule to pass rejects good text on one odd measure. Two hard limits
go first: fewer than 50 words, or over half of the words in repeated three-word
windows. Then each rule votes for or against a document or abstains.
Expectation-maximisation over the votes of all documents within the limits estimates,
without any labels, how often each rule votes which way on good and on bad text. A
document is kept if its posterior probability of being good is at least one half.

Only Spark's own functions run over the documents. The estimation sees one row per
pattern of votes, 3^7 at most, whatever the size of the corpus.

A null text has no words and fails the hard limits. Rows are judged one by one, so
repeated and null ids don't matter. A column that has the name of a result is
replaced.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging
from meterwise.tables import read_table

_SPACES = " \t\n\x0b\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines", "n_capital_words", "n_plain_words")
RESULTS = ("base_failed", "quality", "kept")
# A whole word of letters, digits and the marks of ordinary prose.
_PLAIN_WORD = r"(?<![^ \t\n\x0B\f\r])[\p{L}\p{M}\p{N}\p{P}&&[^#*%&]]++(?![^ \t\n\x0B\f\r])"


@dataclass(frozen=True)
class Rule:
    """Votes for a document if ``ratio`` is at most ``good``, against it if it is over ``bad``, else abstains."""

    name: str
    ratio: str
    good: float
    bad: float


#: Each kind of bad text should break two rules or more: what one rule alone sees, nothing confirms.
RULES = (
    Rule("few symbols", "n_symbols / n_words", 0.02, 0.1),
    Rule("few repeated lines", "n_dup_lines / n_lines", 0.0, 0.3),
    Rule("few repeated phrases", "n_repeat_words / n_words", 0.05, 0.2),
    Rule("lines end as sentences", "1 - n_ended_lines / n_lines", 0.1, 0.5),
    Rule("few words in capitals", "n_capital_words / n_words", 0.05, 0.3),
    Rule("words of prose", "1 - n_plain_words / n_words", 0.05, 0.2),
    Rule("words of usual length", "abs(word_chars / n_words - 6)", 2.0, 4.0),
)


def with_counts(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts that the rules use."""
    clear = documents.drop(*COUNTS, *RESULTS, "_words", "_lines", "_grams", "_sorted")
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    split = clear.withColumns({"_words": words, "_lines": lines})
    joined = F.array_join("_words", "")
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(joined).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_ended_lines": F.size(F.filter("_lines", lambda line: F.substring(F.rtrim(line), -1, 1).isin(*'.!?":'))).cast("long"),
            "n_capital_words": F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("long"),
            "n_plain_words": F.regexp_count("text", F.lit(_PLAIN_WORD)).cast("long"),
            "_grams": _windows(F.col("_words")),
        }
    )
    order = F.when(
        F.size(F.array_distinct("_grams")) < F.size("_grams"),
        F.sort_array(F.transform("_grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))),
    )
    counted = counted.drop("_words", "_lines").withColumn("_sorted", order).drop("_grams")
    counted = counted.withColumn("n_repeat_words", F.coalesce(_covered(F.col("_sorted")), F.lit(0)).cast("long")).drop("_sorted")
    zero = {name: F.coalesce(name, F.lit(0)) for name in ("n_symbols", "n_capital_words", "n_plain_words")}
    return counted.withColumns(zero).select(*clear.columns, *COUNTS)


def _windows(words: Column) -> Column:
    """A fingerprint for each three consecutive words."""
    count = F.size(words)
    threes = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(count, F.lit(1))).alias("b"), F.slice(words, 3, F.greatest(count, F.lit(1))).alias("c"))
    return F.transform(F.slice(threes, 1, F.greatest(count - 2, F.lit(0))), lambda w: F.xxhash64(w["a"], w["b"], w["c"]))


def _covered(ordered: Column) -> Column:
    """Words inside windows that occur twice or more, from windows sorted by fingerprint and place."""
    pairs = F.filter(F.arrays_zip(ordered.alias("a"), F.slice(ordered, 2, F.size(ordered)).alias("b")), lambda p: p["a"]["gram"] == p["b"]["gram"])
    places = F.sort_array(F.array_distinct(F.flatten(F.transform(pairs, lambda p: F.array(p["a"]["at"], p["b"]["at"])))))
    start = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda state, at: F.struct((state["total"] + F.least(F.lit(3), at - state["last"])).alias("total"), at.alias("last")),
        lambda state: state["total"],
    )


def _vote(rule: Rule) -> Column:
    ratio = F.expr(rule.ratio)
    return F.when(ratio <= rule.good, 1).when(ratio > rule.bad, -1).otherwise(0)


def estimate(patterns: list[tuple[tuple[int, ...], int]], turns: int = 500) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds of good text, and per rule the log-odds that each vote adds.

    ``patterns`` has each combination of votes and the number of documents with it.
    An abstention says nothing. The start takes most text for good, and a vote against
    for rare on good text but not the rule on bad text, which mostly has one fault only;
    each turn weighs every pattern by its posterior and counts the votes anew.
    """
    rules = len(patterns[0][0]) if patterns else 0
    prior, against = 0.8, [(0.005, 0.3)] * rules

    def odds() -> tuple[float, list[dict[int, float]]]:
        weights = [{1: math.log((1 - good) / (1 - bad)), 0: 0.0, -1: math.log(good / bad)} for good, bad in against]
        return math.log(prior / (1 - prior)), weights

    for _ in range(turns):
        base, weights = odds()
        sums = [0.0, 0.0]
        counts = [{vote: [1.0, 1.0] for vote in (1, 0, -1)} for _ in range(rules)]
        for votes, number in patterns:
            score = base + sum(w[v] for w, v in zip(weights, votes, strict=True))
            share = number / (1 + math.exp(-max(-500.0, min(500.0, score))))
            for k, part in enumerate((share, number - share)):
                sums[k] += part
                for count, vote in zip(counts, votes, strict=True):
                    count[vote][k] += part
        before, prior = prior, (sums[0] + 1) / (sum(sums) + 2)
        against = [tuple(c[-1][k] / (c[-1][k] + c[1][k]) for k in (0, 1)) for c in counts]
        if abs(prior - before) < 1e-9:
            break
    return odds()


def judge(counted: DataFrame, stage: Staging) -> DataFrame:
    """``counted`` (see :func:`with_counts`) with ``base_failed``, ``quality`` (the posterior) and ``kept``."""
    counted = stage.keep(counted, "counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    votes = [F.when(F.col("n_words") == 0, 0).otherwise(_vote(rule)).alias(f"v{i}") for i, rule in enumerate(RULES)]
    # What the hard limits reject needs no vote, and its faults would pass for the only ones.
    patterns = counted.where(~failed).select(*votes).groupBy(*(f"v{i}" for i in range(len(RULES)))).count().collect()
    prior, weights = estimate([(tuple(row[:-1]), row[-1]) for row in patterns])
    score = F.lit(prior)
    for vote, weight in zip(votes, weights, strict=False):
        score = score + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    judged = counted.withColumn("quality", 1 / (1 + F.exp(-score))).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the measures of its text, whether a hard limit rejects it, and the verdict of the rules."""
    stage = Staging(spark, "quality")
    counted = with_counts(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return judge(counted, stage).select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
