"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the
``documents`` table and ``folder`` holds the tables, and works on all that the stage
before kept. Every result is written as Parquet and read again, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.benchmark_index import mark_contaminated
from meterwise.llm.ngram_join import shingle_classes
from meterwise.llm.packing import pack_documents
from meterwise.llm.quality_votes import judge, with_counts
from meterwise.llm.staging import Staging
from meterwise.llm.substring_repeats import remove_repeats
from meterwise.llm.token_ids import word_tokenizer_path
from meterwise.tables import read_table

#: Near copies: words of a shingle, and the least Jaccard similarity in hundredths.
NEAR_WORDS, NEAR_PERCENT = 5, 80

def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge(with_counts(docs), Staging(spark, "quality")).where("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by shingle overlap, keep the one with the smallest id.

    Documents link if ``NEAR_PERCENT`` hundredths of their shingles of ``NEAR_WORDS`` words are shared.
    Rows of equal id and text are one document, and one row of it stays. Different texts under one id
    are documents of their own, as are texts without an id; those come after all others.
    """
    keyed = docs.withColumn("_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    classes = shingle_classes(keyed.select(F.col("_key").alias("doc_id"), "text"), NEAR_WORDS, NEAR_PERCENT)
    classes = classes.select(F.col("doc_id").alias("_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    kept = keyed.select("_key", "doc_id").join(classes, "_key").groupBy("component_id").agg(F.min(order)["_key"].alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur again elsewhere; documents with nothing left go, texts without repeats stay as they are."""
    cut = remove_repeats(docs).where("n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return mark_contaminated(docs, read_table(spark, folder, "benchmark")).where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every remaining document in training sequences."""
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    stage, docs = Staging(spark, "pipeline"), read_table(spark, folder, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = stage.keep(step(spark, docs, folder), f"stage-{number}")
    return docs
