"""Landed source files: fingerprint, file-level checks, one row per element.

A landed file is ``(path, modification_time, length, content)``, the shape of
Spark's ``binaryFile`` source, so a landing folder and a table of landed files
are read alike (:func:`read_landing_folder`). A file's identity is the SHA-256
of its exact bytes; its name is not identity.

A JSON array file cannot be split across tasks, so each file is parsed by one
task; the elements it holds are then independent rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.jsontext import canonical_json, parse_array, parse_document, strip_bom

def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Files of a landing folder as ``(path, modification_time, length, content)``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def fingerprint(files: DataFrame) -> DataFrame:
    """``path, content_sha256, byte_size, modification_time`` per landed file."""
    return files.select(
        "path",
        F.sha2(F.col("content"), 256).alias("content_sha256"),
        F.octet_length(F.col("content")).cast("bigint").alias("byte_size"),
        "modification_time",
    )


def spread(files: DataFrame) -> DataFrame:
    """Spread files over all task slots before parsing.

    Parsing is CPU-bound and a JSON array file cannot be split, while a
    table or folder of many small files packs them into few partitions. An
    explicit partition count keeps adaptive execution from packing them again.
    """
    slots = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(slots, 1), "path")


def parsed_files(files: DataFrame) -> DataFrame:
    """Each file with ``source_id``, ``outcome`` and the parsed array.

    ``outcome``: ``invalid_utf8`` (bytes are not strict UTF-8),
    ``invalid_json`` (after one leading byte-order mark is dropped, the text is
    not exactly one JSON value), ``root_not_array``, or ``ok``.
    """
    text = F.col("content").cast("string")
    staged = spread(files).select(
        "path",
        "modification_time",
        F.octet_length("content").cast("bigint").alias("byte_size"),
        F.sha2(F.col("content"), 256).alias("source_id"),
        F.when(F.is_valid_utf8(text), strip_bom(text)).alias("_text"),
    )
    staged = staged.withColumn("rows", parse_array(F.col("_text")))
    # Only text that is no array is parsed again, to tell why.
    outcome = (
        F.when(F.col("_text").isNull(), "invalid_utf8")
        .when(F.col("rows").isNotNull(), "ok")
        .when(parse_document(F.col("_text")).isNull(), "invalid_json")
        .otherwise("root_not_array")
    )
    return staged.select(
        "path",
        "modification_time",
        "byte_size",
        "source_id",
        outcome.alias("outcome"),
        "rows",
    )


def classify(files: DataFrame) -> DataFrame:
    """``path, outcome, elements`` (array length for usable files, else NULL)."""
    return parsed_files(files).select(
        "path", "outcome", F.size("rows").cast("bigint").alias("elements")
    ).withColumn("elements", F.when(F.col("outcome") == "ok", F.col("elements")))


def elements(files: DataFrame) -> DataFrame:
    """One row per array element of every usable file.

    Columns: ``path, modification_time, source_id, source_index, element``
    (VARIANT). Empty arrays give no rows.
    """
    return one_row_per_element(parsed_files(files), "path", "modification_time", "source_id")


def one_row_per_element(parsed: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``source_index`` and ``element`` for each array element of parsed files.

    Unusable files and empty arrays are left out after the arrays are divided. With an
    inner explode, Spark looks for them beforehand: it then parses every file once
    before the spreading shuffle, in few tasks, and once more behind it.
    """
    rows = parsed.select(*columns, F.posexplode_outer("rows").alias("source_index", "element"))
    return rows.where(F.col("source_index").isNotNull())


def explode_rows(files: DataFrame) -> DataFrame:
    """``path, source_id, source_index, raw`` with ``raw`` as canonical JSON."""
    return elements(files).select(
        "path", "source_id", "source_index", canonical_json(F.col("element")).alias("raw")
    )
