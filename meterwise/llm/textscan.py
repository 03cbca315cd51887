"""Words of whole texts as arrays of fingerprints, many documents at a time.

A word is a run of characters other than space, tab and the line breaks
``\\n \\x0B \\f \\r``. Texts are scanned as the UTF-8 bytes of an Arrow column, so no
Python object is made per word. A word's fingerprint is a polynomial over a
random value per byte, mixed to 64 bits; a window's fingerprint is the same over
the fingerprints of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_STEP = 1 << 20


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2^64."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, _STEP + 4096), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:count]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of their bits can deal out groups."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class Words(NamedTuple):
    """``hashes``, ``starts``, ``ends`` (byte positions in ``data``) per word; text i owns words first[i]:first[i+1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def scan_words(texts: pa.Array, fold_case: bool = False, breaks: np.ndarray = _SPACE) -> Words:
    """Words of each text; a null text has none. ``fold_case`` makes A-Z equal to a-z.

    ``breaks`` tells for each byte value whether it ends a word.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~breaks[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edge = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[edge] |= inside[edge]
    stops[edge - 1] |= inside[edge - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    values, done = _VALUES[fold_case], 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + _STEP, "right")))
        part = data[low : ends[upto - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * _powers(_BYTE_BASE, len(part)), out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = mix((sums[b] - sums[a]) * _powers(_inverse(_BYTE_BASE), len(part))[a])
        done = upto
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of each ``width`` consecutive words; windows across texts are the caller's to leave out."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(count, np.uint64)
    for at in range(0, count, _STEP):
        part = hashes[at : min(at + _STEP, count) + width - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(_WORD_BASE, len(part)), out=sums[1:])
        found = len(part) - width + 1
        out[at : at + found] = mix((sums[width:] - sums[:-width]) * _powers(_inverse(_WORD_BASE), len(part))[:found])
    return out


def spread(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a window of ``width`` words lies in one text, and that text's number."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    ahead = np.cumsum(counts) - counts
    return np.arange(len(owner)) - ahead[owner] + first[:-1][owner], owner


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        upto, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            base = upto[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(upto, base + limit, "right")))
            yield batch.slice(at, end - at)
            at = end
