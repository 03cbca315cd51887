"""Line files that are split over many tasks, against the same events in array files."""

import json
import os
import tempfile
from meterwise.sources.json_lines import normalized_lines, number_lines
from tests.test_ingest import event


def folder(**contents):
    path = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    for name, content in contents.items():
        with open(os.path.join(path, f"{name}.jsonl"), "wb") as out:
            out.write(content if isinstance(content, bytes) else content.encode())
    return path


def test_line_numbers_hold_across_splits(spark):
    lines = [json.dumps(event(i, note="x" * (i * 37 % 900))) for i in range(3000)]
    lines[10:10] = ["", " \t\r"]
    path = folder(large="\n".join(lines), small="\n".join(lines[:7]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    spark.conf.set("spark.sql.files.openCostInBytes", "40000")
    staged = tempfile.mkdtemp(prefix="staged-", dir="/tmp") + "/lines"
    try:
        normalized_lines(spark, path).write.parquet(staged)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    read = spark.read.parquet(staged)
    assert read.where("file_name = 'large.jsonl'").select("split").distinct().count() > 20
    found = number_lines(read).select("file_name", "source_index", "blank", "occurred_at").collect()
    large = sorted((r for r in found if r.file_name == "large.jsonl"), key=lambda r: r.source_index)
    assert [r.source_index for r in large] == list(range(3002)) and [i for i, r in enumerate(large) if r.blank] == [10, 11]
    for i in (0, 9, 12, 1500, 3001):
        assert f"{large[i].occurred_at:%Y-%m-%dT%H:%M:%SZ}" == json.loads(lines[i])["occurred_at"]
    assert sorted(r.source_index for r in found if r.file_name == "small.jsonl") == list(range(7))
