"""Packing of tokenised documents into training sequences of several lengths.

A document is first cut into windows of the longest length; what is left goes
to the shortest tier that holds it.  Tiers are packed from the longest down,
and the gap in each window is filled with documents of shorter tiers, the last
of them cut to fit.  So every sequence is full, but for one at the end of each
input split.  Packing runs where the text is read and shuffles nothing.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from boardtrend.llm.tables import map_batches, read_table
from boardtrend.llm.words import blocks

TIERS = (2048, 1024, 512, 256)
END_ID = 1
STEP_SEQUENCES = 8  # a step group holds the tokens of about so many of the longest sequences
CACHED_CHUNKS = 300_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}  # has this id in a text too, as in the vocabulary's JSON file
SPACE_IN_RUN = re.compile(r"\s (?!\S)")
LONG_RUN = re.compile(r"\s{10000}")

Piece = tuple[int, int, int]  # length, document, start


class Tokenizer:
    """Byte-level BPE that remembers the ids of the words it has met."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self._known: dict[str, bytes] = {}
        self._file, self._other = rank_file, None

    def _encode(self, text: str) -> bytes:
        if LONG_RUN.search(text):
            return self._encode_long(text)
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def _encode_long(self, text: str) -> bytes:
        """The same ids from the vocabulary's other library, which is slower but takes white space of any length."""
        if self._other is None:
            self._other = tokenizers.Tokenizer.from_file(os.path.splitext(self._file)[0] + ".json")
        return np.array(self._other.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_special(self, text: str) -> bytes:
        if LONG_RUN.search(text):
            return self._encode_long(text)
        return np.array(self._encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(token in text for token in SPECIAL):
            return self._encode_special(text)
        if "  " in text or SPACE_IN_RUN.search(text):  # runs of white space are split by what follows them
            return self._encode(text)
        if len(self._known) > CACHED_CHUNKS:
            self._known.clear()
        known = self._known
        head, *rest = text.split(" ")  # the pattern joins across a space only within a run of white space
        found = [self._encode(head)]
        for chunk in rest:
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode(" " + chunk)
                if len(chunk) < 64:
                    known[chunk] = ids
            found.append(ids)
        return b"".join(found)


@lru_cache(maxsize=1)
def load_tokenizer(rank_file: str) -> Tokenizer:
    """One tokenizer for all tasks of a worker process."""
    return Tokenizer(rank_file)


def fill_windows(lengths: list[int], tiers: tuple[int, ...] = TIERS, last: bool = True) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows that hold every token of documents of these lengths once.

    Every window is as long as a tier.  What can't fill one is the second
    result, or with ``last`` one more window.
    """
    longest, windows, pool = tiers[0], [], []
    for doc, length in enumerate(lengths):
        cut = length - length % longest
        windows += [[(longest, doc, start)] for start in range(0, cut, longest)]
        if length > cut:
            pool.append((length - cut, doc, cut))
    pool.sort()
    tokens = sum(piece[0] for piece in pool)
    while tokens >= tiers[-1]:
        window, gap = [], min(tier for tier in tiers if tier >= pool[-1][0])
        if gap > tokens:
            gap = max(tier for tier in tiers if tier <= tokens)
        tokens -= gap
        while gap:
            at = bisect_right(pool, (gap, float("inf"), 0)) - 1
            if at >= 0:
                piece = pool.pop(at)
            else:  # all that is left is longer than the gap
                length, doc, start = pool.pop(0)
                piece = (gap, doc, start)
                insort(pool, (length - gap, doc, start + gap))
            window.append(piece)
            gap -= piece[0]
        windows.append(window)
    if last and pool:
        windows.append(pool)
        pool = []
    return windows, pool


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """Deal sequences to groups of near equal tokens, the longest first."""
    groups = [(0, group) for group in range(max(1, round(sum(sizes) / step_tokens)))]
    dealt = [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, group = groups[0]
        heapq.heapreplace(groups, (tokens + sizes[at], group))
        dealt[at] = group
    return dealt


def pack(docs: DataFrame, tokenizer_dir: str | None = None, tiers: tuple[int, ...] = TIERS, end_id: int = END_ID) -> DataFrame:
    """Pack every document into sequences; one row per piece of a document.

    A document is its text's ids (null: none) and ``end_id``.  Each of its ids
    lies in one piece: ``length`` ids from ``start`` on, at ``offset`` of
    sequence ``sequence_id``.  ``tier`` is the length that the sequence is
    padded to, and ``step_group`` names sequences to train on together, near
    equal in tokens.  Repeated rows are packed as often as they occur; other
    columns are ignored.  Ids of sequences follow the input's splits.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(rank_file)
        sequence = group = TaskContext.get().partitionId() << 40
        held: list[tuple[object, bytes, int]] = []  # doc_id, ids, where the part not yet packed starts
        parts = (part for batch in batches for part in blocks(batch, "text"))
        part = next(parts, None)
        while part is not None:
            following = next(parts, None)
            texts = part.column("text").to_pylist()
            held += [(doc_id, tokenizer.encode(text or "") + end, 0) for doc_id, text in zip(part.column("doc_id").to_pylist(), texts, strict=True)]
            windows, rest = fill_windows([len(ids) // 4 - begin for _, ids, begin in held], tiers, following is None)
            sizes = [sum(piece[0] for piece in window) for window in windows]
            dealt = step_groups(sizes, STEP_SEQUENCES * tiers[0])
            rows = []
            for window, size, step in zip(windows, sizes, dealt, strict=True):
                offset = 0
                for length, doc, start in window:
                    doc_id, ids, begin = held[doc]
                    start += begin
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, len(ids) // 4, sequence, offset, size if size in tiers else tiers[0], group + step))
                    offset += length
                sequence += 1
            group += max(dealt, default=-1) + 1
            held = [(held[doc][0], held[doc][1], held[doc][2] + start) for _, doc, start in rest]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), [part.schema.field("doc_id").type, *[pa.int64()] * 8], strict=True)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group"],
                )
            part = following

    return docs.select("doc_id", "text").transform(
        map_batches,
        pack_split,
        f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier long, step_group long",
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packing of the whole ``documents`` table."""
    return pack(read_table(spark, base_dir, "documents"))
