"""Token ids in binary files of length-delimited records, with an offset index.

A record is framed as ``length`` (8 bytes), the masked checksum of those bytes
(4), the payload, and the payload's masked checksum (4), all little-endian. The
mask is the usual rotation by 15 bits plus a constant, so that a checksum stored
inside a payload doesn't check itself; the checksum is CRC-32. A payload holds a
document's id and its token ids, of 2 bytes each where the vocabulary allows.

Beside each file lies an index with the offset of every record, so that a reader
can take records in any order.

Documents are written in ascending order of id (null first, equal ids by text). A
null or empty text has the end id alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.shared_files import create, open_file
from meterwise.llm.staging import Staging
from meterwise.llm.textscan import text_slices
from meterwise.llm.token_ids import encoder, word_tokenizer_path
from meterwise.tables import read_table

END_ID = 2
FILE_BYTES = 64 << 20
_HEAD = "<?qB"


def masked(checksum: int) -> int:
    return (((checksum >> 15) | (checksum << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(zlib.crc32(length))), payload, struct.pack("<I", masked(zlib.crc32(payload)))))


def unframe(source, offset: int) -> bytes:
    """The payload of the record at ``offset``; raises ValueError if a checksum doesn't hold."""
    source.seek(offset)
    length, check = source.read(8), source.read(4)
    if len(check) < 4 or struct.unpack("<I", check)[0] != masked(zlib.crc32(length)):
        raise ValueError(f"damaged record length at {offset}")
    payload, check = source.read(struct.unpack("<Q", length)[0]), source.read(4)
    if len(check) < 4 or struct.unpack("<I", check)[0] != masked(zlib.crc32(payload)):
        raise ValueError(f"damaged record at {offset}")
    return payload


def _writer(folder: str, tokenizer: str, end: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, system, path = create(folder, "records")
        width = 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
        offsets, tokens, at = [], 0, 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in text_slices(batches, "text"):
                ids, first = encoder(tokenizer).encode(batch.column("text"))
                ids = ids.astype(f"<u{width}")
                closing = np.array([end], ids.dtype).tobytes()
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    record = frame(struct.pack(_HEAD, doc is None, doc or 0, width) + ids[a:b].tobytes() + closing)
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    tokens += b - a + 1
        with system.open_output_stream(f"{path}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        if offsets:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [uri], "records": [len(offsets)], "tokens": [tokens]})

    return write


def write_records(documents: DataFrame, stage: Staging, tokenizer: str, end: int = END_ID) -> DataFrame:
    """Write ``documents`` (doc_id, text) under the folder of ``stage``; returns its files in order with their sizes."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // FILE_BYTES))
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    written = ordered.mapInArrow(_writer(f"{stage.folder}/files", tokenizer, end), "part long, file string, records long, tokens long")
    return stage.keep(written, "manifest")


def _reader(seed: int | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, base in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with open_file(f"{file}.index") as index:
                    offsets = np.frombuffer(index.read(), "<u8")
                if seed is not None:
                    np.random.default_rng(seed).shuffle(offsets := offsets.copy())
                rows: list[tuple] = []
                with open_file(file) as source:
                    for number, offset in enumerate(offsets.tolist(), 1):
                        payload = unframe(source, offset)
                        no_id, doc, width = struct.unpack_from(_HEAD, payload)
                        ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEAD)).astype("<u4")
                        rows.append((None if no_id else doc, None if seed is not None else base, len(ids), zlib.crc32(ids), ids.tobytes()))
                        base += len(ids)
                        if number == len(offsets) or len(rows) >= 500:
                            yield _batch(rows)
                            rows = []

    return read


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_records(manifest: DataFrame, seed: int | None = None) -> DataFrame:
    """Documents read back from the files of ``manifest``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``.

    ``start`` counts the ids of all documents before. With a ``seed``, each file's
    records come in random order, and ``start`` is null.
    """
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("tokens")
    # A stated number: rows that only name a file look small enough to share one task.
    files = manifest.select("file", before.alias("start")).repartition(max(manifest.count(), 1))
    return files.mapInArrow(_reader(seed), "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as record files and list what the files hold."""
    stage = Staging(spark, "token-records")
    manifest = write_records(read_table(spark, folder, "documents"), stage, word_tokenizer_path())
    return read_records(manifest).drop("ids")
