"""Web captures in WARC files of independent Zstandard frames, with a seek table.

Records are grouped into frames of about a megabyte. Each frame is compressed on
its own, and the file ends with a seek table in a skippable frame, so any Zstandard
tool reads the file from start to end and a reader that wants one record reads one
frame. The writer returns an index from record id to file, frame and the record's
place inside the frame.

Pages with equal payloads of 1000 bytes or more are stored once: the one with the
largest ``page_id`` is a response, the others are revisit records that refer to it.

Null html is an empty payload and a null url has no target header. A page without
an id is written without a record id; it is never referred to. Repeated rows with
the largest id are all responses.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.shared_files import create, open_file
from meterwise.llm.staging import Staging
from meterwise.tables import read_table

LEAST_SHARED = 1000
FRAME_BYTES = 1 << 20
FILE_BYTES = 256 << 20

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, file string, frame int, place long, length long"
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame for frames of (compressed, full) sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, _SEEKABLE)


def read_seek_table(source) -> list[tuple[int, int, int]]:
    """(offset, compressed size, full size) of each frame of an open file."""
    end = source.seek(0, 2)
    source.seek(end - 9)
    number, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE or flags:
        raise ValueError("no seek table at the end of the file")
    source.seek(end - 9 - 8 * number)
    sizes, at, frames = struct.unpack(f"<{2 * number}I", source.read(8 * number)), 0, []
    for packed, full in zip(sizes[::2], sizes[1::2], strict=True):
        frames.append((at, packed, full))
        at += packed
    return frames


def record(page: int | None, url: str | None, date: str, payload: bytes, size: int, digest: str, original: int | None) -> bytes:
    """One WARC record: a response, or a revisit of page ``original`` without the payload."""
    revisit = original is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}"]
    if page is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page}>")
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if revisit:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{original}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


#: A space, a line break or a character beyond ASCII would break the header.
_URL_SAFE = "".join(chr(c) for c in range(33, 127))


def parse_records(data: bytes) -> Iterator[tuple]:
    """(page, url, payload size, digest, type, page referred to, payload) of each record in a frame."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
        at = body + int(head["Content-Length"])
        http, _, payload = data[body:at].partition(b"\r\n\r\n")
        at += 4
        page, other = (re.fullmatch(r"<urn:page:(-?\d+)>", head.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
        kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload of {head.get('WARC-Record-ID')}")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        yield int(page[1]) if page else None, head.get("WARC-Target-URI"), size, digest, kind, int(other[1]) if other else None, payload


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = uri = None
        frames, waiting, places, filled = [], [], [], 0

        def close_frame() -> pa.RecordBatch:
            data = b"".join(waiting)
            packed = pa.compress(data, "zstd", asbytes=True)
            out.write(packed)
            pages, starts, lengths = zip(*places, strict=True)
            rows = {"page_id": pa.array(pages, pa.int64()), "file": [uri] * len(pages), "frame": pa.array([len(frames)] * len(pages), pa.int32()), "place": starts, "length": lengths}
            frames.append((len(packed), len(data)))
            return pa.RecordBatch.from_pydict(rows)

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    uri, system, path = create(folder, "warc.zst")
                    out = system.open_output_stream(path, compression=None)
                data = record(row["page_id"], row["url"], date, row["payload"], row["size"], row["digest"], row["original"])
                places.append((row["page_id"], filled, len(data)))
                waiting.append(data)
                filled += len(data)
                if filled >= FRAME_BYTES:
                    yield close_frame()
                    waiting, places, filled = [], [], 0
                    if sum(packed for packed, _ in frames) >= FILE_BYTES:
                        out.write(seek_table(frames))
                        out.close()
                        out, frames = None, []
        if out is not None:
            if waiting:
                yield close_frame()
            out.write(seek_table(frames))
            out.close()

    return write


def write_bundles(pages: DataFrame, stage: Staging, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) under the folder of ``stage``; returns the index of records.

    ``date`` is when the pages were captured, for their headers.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumns({"size": F.length("payload").cast("long"), "digest": F.sha1("payload")})
    shared = rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest", "size").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    rows = rows.join(shared, ["digest", "size"], "left")
    rows = rows.withColumn("original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
    # A revisit needs no payload, so it isn't sent to the writer.
    rows = rows.withColumn("payload", F.when(F.col("original").isNull(), F.col("payload")))
    return stage.keep(rows.mapInArrow(_writer(f"{stage.folder}/files", date), _INDEX), "index")


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column("file").to_pylist():
            with open_file(file) as source:
                frames = read_seek_table(source)
            offsets, packed, full = zip(*frames, strict=True)
            yield pa.RecordBatch.from_pydict({"file": [file] * len(frames), "offset": offsets, "packed": pa.array(packed, pa.int64()), "full": pa.array(full, pa.int64())})


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    for batch in batches:
        for row in batch.to_pylist():
            with open_file(row["file"]) as source:
                source.seek(row["offset"])
                data = pa.decompress(source.read(row["packed"]), row["full"], "zstd", asbytes=True)
            columns = zip(*parse_records(data), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def read_bundles(files: DataFrame) -> DataFrame:
    """All records of the bundles named in column ``file``, frame by frame; responses carry their payload."""
    names = files.select("file").distinct()
    frames = names.mapInArrow(_frames, "file string, offset long, packed long, full long")
    # A stated number: rows that only name a frame look small enough to share one task.
    tasks = max(names.count(), int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return frames.repartition(tasks, "file", "offset").mapInArrow(_read, _RECORDS)


def read_record(index_row) -> tuple:
    """The record that a row of the index points at, by reading its frame alone."""
    with open_file(index_row.file) as source:
        offset, packed, full = read_seek_table(source)[index_row.frame]
        source.seek(offset)
        data = pa.decompress(source.read(packed), full, "zstd", asbytes=True)
    return next(parse_records(data[index_row.place : index_row.place + index_row.length]))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    index = write_bundles(read_table(spark, folder, "pages"), Staging(spark, "warc"))
    return read_bundles(index).drop("payload")
