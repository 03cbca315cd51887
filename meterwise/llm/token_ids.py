"""Token ids of whole texts, with each distinct word encoded once per worker.

The tokenizer drops white space and never joins characters across it, so the ids of
a text are those of its words in a row. Words repeat a lot, and looking their ids
up is many times faster than encoding them again.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

from meterwise.llm.textscan import scan_words

#: Words a worker remembers (about 30 bytes each) before it starts over.
REMEMBERED = 4_000_000


def word_tokenizer_path() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts by the ``tokenizers`` file at ``path``, one that drops white space between words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.slot = np.empty(0, np.int64)
        self.length, self.offset = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        lengths, ids = [], []
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            lengths.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
            ids.append(np.array(found.ids, np.uint32))
        length = np.concatenate(lengths)
        slots = len(self.length) + np.arange(len(words))
        self.offset = np.r_[self.offset, len(self.ids) + np.cumsum(length) - length]
        self.length = np.r_[self.length, length]
        self.ids = np.concatenate([self.ids, *ids])
        at = np.searchsorted(self.known, hashes)
        self.known, self.slot = np.insert(self.known, at, hashes), np.insert(self.slot, at, slots)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's begin (one entry more than texts)."""
        words = scan_words(texts)
        distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            body = words.data
            pick = example[new]
            self._learn(distinct[new], [body[s:e].tobytes().decode() for s, e in zip(words.starts[pick], words.ends[pick], strict=True)])
            at = np.searchsorted(self.known, distinct)
        slots = self.slot[at][which] if len(distinct) else np.empty(0, np.int64)
        lengths = self.length[slots]
        upto = np.r_[0, np.cumsum(lengths)]
        source = np.repeat(self.offset[slots] - upto[:-1], lengths) + np.arange(upto[-1])
        return self.ids[source], upto[words.first]


@cache
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for ``path``."""
    return WordEncoder(path)
