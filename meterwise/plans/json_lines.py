"""Load JSON-lines sources into the live store, by the rules that hold for array files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterwise.operators.ingest import classify_rows, with_status
from meterwise.operators.live_changes import Change, load_by
from meterwise.operators.normalize import with_rejection_hash
from meterwise.sources.json_lines import line_files, line_outcomes, normalized_lines, number_lines
from meterwise.sources.live_store import LiveStore


def load_json_lines(store: LiveStore, folder: str, names: DataFrame | None = None) -> Change:
    """Load every ``.jsonl`` file below ``folder``; file names must be unique there.

    A file fails as a whole if a line isn't exactly one JSON value. Empty lines hold no event but count
    in ``source_index``. ``names`` (``file_name``, ``path``, ``modification_time``) tells how sources are
    called and ordered where that isn't by their location and file time.
    """
    files = line_files(store.spark, folder)
    if names is not None:
        files = files.drop("path", "modification_time").join(names, "file_name")
    files, files_folder = store.keep(files, "line-files")
    lines, lines_folder = store.keep(normalized_lines(store.spark, folder), "lines")
    numbered = number_lines(lines)

    def classified(facts: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
        prints = files.select("path", "modification_time", "source_id")
        statuses = with_status(line_outcomes(files, numbered), prints, ledger)
        loading = statuses.where("status = 'succeeded'").select("file_name", "path", "modification_time", "source_id")
        events = numbered.where("not blank").drop("bad_text", "has_mark", "blank", "bad_json").join(loading, "file_name")
        return statuses, classify_rows(with_rejection_hash(events), facts, ledger)

    change = load_by(store, classified)
    store.discard(files_folder, lines_folder)
    return change
