"""Sources that hold one JSON event per line.

Spark splits such a file, so many tasks parse it and its size has no limit; a single line
may have up to 128 MiB. Lines end at U+000A only. One leading U+FEFF is dropped.

A line's number is its position in its split plus the lines of all splits before it. The
lines are read once, numbered within their task and written; the splits' sizes, a small
table, then give each split its first number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.jsontext import parse_document, strip_bom
from meterwise.operators.normalize import normalize

_CHUNK = 16 << 20
_FILE_TYPES = (pa.string(), pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.string())


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for location in batch.column("location").to_pylist():
            system, path = fs.FileSystem.from_uri(location)
            digest, size = hashlib.sha256(), 0
            with system.open_input_stream(path) as stream:
                while chunk := stream.read(_CHUNK):
                    digest.update(chunk)
                    size += len(chunk)
            rows.append((location, unquote(location.rpartition("/")[2]), system.get_file_info(path).mtime, size, digest.hexdigest()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _FILE_TYPES, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["path", "file_name", "modification_time", "byte_size", "source_id"])


def line_files(spark: SparkSession, folder: str, glob: str = "*.jsonl") -> DataFrame:
    """Files below ``folder``, empty ones too: ``path, file_name, modification_time, byte_size, source_id``.

    ``source_id`` is the SHA-256 of a file's bytes. A task reads a file in pieces, in constant memory.
    """
    found = spark.read.format("text").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder).inputFiles()
    files = spark.createDataFrame([(f,) for f in found], "location string")
    slots = spark.sparkContext.defaultParallelism
    return files.repartition(slots, "location").mapInArrow(_described, "path string, file_name string, modification_time timestamp, byte_size long, source_id string")


def normalized_lines(spark: SparkSession, folder: str, glob: str = "*.jsonl") -> DataFrame:
    """Every line as a normalized event, with what is needed to number it and to judge its file.

    ``split`` and ``place`` order the lines of a file; ``place`` grows by one from line to line of a split.
    """
    lines = spark.read.format("text").option("lineSep", "\n").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    text = F.when(F.is_valid_utf8("value"), F.col("value"))
    read = lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        text.isNull().alias("bad_text"),
        F.coalesce(text.startswith("﻿"), F.lit(False)).alias("has_mark"),
        strip_bom(text).alias("text"),
    )
    parsed = read.select("*", F.coalesce(F.col("text").rlike(r"^[ \t\r]*$"), F.lit(False)).alias("blank"), parse_document(F.col("text")).alias("element"))
    rows = parsed.withColumn("bad_json", ~F.col("blank") & F.col("element").isNull())
    return normalize(rows.drop("text")).drop("element")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``source_index``, the line's number in its file from 0, to written ``lines``."""
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(splits, ["file_name", "split"]).withColumn("source_index", (F.col("place") + F.col("shift")).cast("int")).drop("split", "place", "shift")


def line_outcomes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``files`` with their ``outcome``: ``invalid_utf8``, ``invalid_json`` if a line isn't exactly one JSON value, or ``ok``."""
    # A mark that isn't at the start of the file is part of its line, and no JSON.
    stray = F.col("has_mark") & (F.col("source_index") > 0)
    judged = lines.groupBy("file_name").agg(F.max("bad_text").alias("bad_text"), F.max(F.col("bad_json") | stray).alias("bad_json"))
    outcome = F.when(F.col("bad_text"), "invalid_utf8").when(F.col("bad_json"), "invalid_json").otherwise("ok")
    return files.join(judged, "file_name", "left").withColumn("outcome", outcome).drop("bad_text", "bad_json")
