"""Words of whole Arrow batches as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Those are single bytes in UTF-8, so positions are
found on the batch's own text buffer, without a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20  # text handled at once; a longer document makes a block of its own
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)  # A-Z to a-z
LOWER[65:91] += 32
LETTERS = LOWER.copy()  # and ASCII punctuation to spaces
LETTERS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32
_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of a block of texts, in order; ``first`` has one more entry than there are texts."""

    data: np.ndarray  # the block's UTF-8 bytes
    start: np.ndarray  # of each word, in data
    end: np.ndarray
    first: np.ndarray  # index of each text's first word

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about ``limit`` bytes at most."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < batch.num_rows:
        before = size[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield batch.slice(begin, stop - begin)
        begin = stop


def find_words(texts: pa.Array, letters: np.ndarray | None = None) -> Words:
    """Word positions of every text; null counts as empty.

    ``letters`` maps each byte to the one to read instead, as ``LOWER`` does.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if letters is not None:
        data = letters[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~_SPACE[data]
    begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]  # texts lie side by side in the buffer
    begins[inner] = word[1:-1][inner]
    ends[inner - 1] = word[1:-1][inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def join_words(words: Words, kept: np.ndarray | slice = slice(None)) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words, or those that ``kept`` selects, with one space after each; and where each begins and ends there."""
    begins = words.start[kept]
    length = words.end[kept] - begins
    end = np.cumsum(length + 1) - 1
    start = end - length
    source = np.repeat(begins - start, length + 1) + np.arange(len(length) + length.sum())
    text = words.data[np.minimum(source, len(words.data) - 1)]
    text[end] = 32
    return text.tobytes(), start, end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.start):
        return np.empty(0, np.uint64)
    length = words.end - words.start
    steps = np.full(int(length.max()) + 1, _BYTE_STEP)
    steps[0] = 1
    steps = np.cumprod(steps, dtype=np.uint64)
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    letters = words.data[np.repeat(words.start, length) + place].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * steps[place], np.cumsum(length) - length))


def gram_hashes(hashes: np.ndarray, words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``n`` words within one text."""
    if len(hashes) < n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * _WORD_STEP + hashes[k : len(hashes) - n + 1 + k]
    text = words.text
    at = np.flatnonzero(text[: len(total)] == text[n - 1 :])
    return at, mix(total[at])


class HashIndex:
    """Finds which of many hashes are among a few known ones."""

    def __init__(self, known: np.ndarray):
        self.known = known  # sorted
        self._marks = np.zeros(1 << 22, bool)
        self._marks[(known & np.uint64(len(self._marks) - 1)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the hashes that are known, and where they stand in ``known`` first."""
        at = np.flatnonzero(self._marks[(hashes & np.uint64(len(self._marks) - 1)).astype(np.int64)])
        place = np.searchsorted(self.known, hashes[at])
        good = self.known[np.minimum(place, len(self.known) - 1)] == hashes[at] if len(self.known) else np.zeros(len(at), bool)
        return at[good], place[good]
