"""Subword ids of whole texts, by a public tokenizer file, with a memory of the words already seen.

The tokenizer splits at white space before anything else, so a text's ids are those of its words
one after another. Known words are looked up for many texts at once in a table of fixed size; only
words that are not there go through the tokenizer, once for each slice of texts.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from kursmart.llm.words import span_hashes, word_spans

# runs that the tokenizer keeps together in words of plain letters, digits and symbols
_RUNS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")
TABLE_SLOTS = 1 << 20
POOL_IDS = 1 << 22
REMEMBERED_RUNS = 200_000


def _byte_letters() -> str:
    """The printable stand-in for each of the 256 byte values in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


class SubwordEncoder:
    """Ids of many texts at once, for a tokenizer that lower-cases, drops white space and marks word ends."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.runs: dict[str, array] = {}
        # the table: slot of a word's hash -> where its ids stand in the pool, and how many they are
        self.keys = np.zeros(TABLE_SLOTS, np.uint64)
        self.begin = np.zeros(TABLE_SLOTS, np.int32)
        self.count = np.zeros(TABLE_SLOTS, np.int32)
        self.pool = np.zeros(POOL_IDS, np.uint32)
        self.used = 0

    def _run(self, text: str) -> array:
        ids = self.runs.get(text)
        if ids is None:
            ids = array("I", [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))])
            if len(self.runs) < REMEMBERED_RUNS:
                self.runs[text] = ids
        return ids

    def word_ids(self, word: bytes) -> array:
        text = word.decode("utf-8", "replace")
        runs = _RUNS.findall(text)
        if sum(map(len, runs)) != len(text) or "<|" in text:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)
        ids = array("I")
        for run in runs:
            ids += self._run(run.lower())
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets between them."""
        first, last = word_spans(data, offsets)
        if not len(first):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes = span_hashes(data, first, last)
        slot = (hashes & np.uint64(TABLE_SLOTS - 1)).astype(np.int64)
        new = np.flatnonzero(self.keys[slot] != hashes)
        begin, count, pool = self.begin[slot], self.count[slot], self.pool
        if len(new):
            values, where, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            found = [self.word_ids(data[a : b + 1].tobytes()) for a, b in zip(first[new[where]].tolist(), last[new[where]].tolist())]
            counts = np.fromiter(map(len, found), np.int32, len(found))
            ids = np.frombuffer(b"".join(f.tobytes() for f in found), np.uint32)
            if self.used + len(ids) <= POOL_IDS:
                begins = (self.used + np.cumsum(counts) - counts).astype(np.int32)
                self.pool[self.used : self.used + len(ids)] = ids
                self.used += len(ids)
                at = slot[new[where]]
                self.keys[at], self.begin[at], self.count[at] = values, begins, counts
            else:  # this slice still reads the old pool; the next one starts afresh
                pool = np.concatenate([self.pool, ids])
                begins = (POOL_IDS + np.cumsum(counts) - counts).astype(np.int32)
                self.keys[:] = 0
                self.pool = np.zeros(POOL_IDS, np.uint32)
                self.used = 0
            begin[new], count[new] = begins[which], counts[which]
        ends = np.cumsum(count, dtype=np.int64)
        ids = pool[np.repeat(begin - (ends - count), count) + np.arange(ends[-1])]
        words = np.searchsorted(first, offsets, side="left")
        return ids, np.concatenate([[0], ends])[words]


@lru_cache(maxsize=1)
def subword_encoder(path: str) -> SubwordEncoder:
    """One encoder per worker process, kept between tasks."""
    return SubwordEncoder(path)
