"""Token files: the ids of all documents, in order, as searchable shards.

Documents are dealt to tasks by ranges of doc_id.  A task turns its texts into
ids and closes a shard whenever it holds a few million of them, so memory stays
bounded whatever the corpus.  A shard is one row of a Parquet table: its documents,
their lengths, and a wavelet matrix of their ids, from which ids can be read,
counted and found without a second copy.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boardtrend.llm.tables import map_batches, read_table
from boardtrend.llm.wavelet import BITS, WaveletMatrix
from boardtrend.llm.words import LOWER, blocks
from boardtrend.session import fresh_path

END_ID = 1  # follows every document
SHARD_TOKENS = 1 << 22
CACHED_IDS = 4_000_000

# A word is never encoded together with what follows white space, nor with punctuation behind its last letter.
# An apostrophe may belong to the letters after it, and a bar to a special token.
_SPACE, _LETTER, _MARK = np.zeros((3, 256), bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[byte for byte in range(33, 127) if not chr(byte).isalnum() and chr(byte) not in "'|"]] = True

_LETTERS = re.compile(r"[ \t-\r]?([a-z]+)")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that each word has ids of its own.

    Words of lower-case letters a to z must reach the tokenizer's model as they are.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        if self._tokenizer.get_vocab_size() > 1 << BITS:
            raise ValueError(f"ids of {path} need more than {BITS} bits")
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}  # place of a word's ids in the arrays
        self._length, self._ids = np.empty(0, np.int64), np.empty(0, np.uint16)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; the model alone does for plain letters, at a third of the time."""
        plain = list(map(_LETTERS.fullmatch, words))
        others = [word for word, letters in zip(words, plain, strict=True) if not letters]
        encoded = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        split = self._tokenizer.model.tokenize
        return [[token.id for token in split(letters[1])] if letters else next(encoded).ids for letters in plain]

    def _find(self, words: list[str]) -> np.ndarray:
        """Places of distinct words' ids; only words not met before are encoded."""
        if len(self._known) + len(self._ids) > CACHED_IDS:
            self._forget()
        new = [word for word in words if word not in self._known]
        ids = self._encode(new)
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
        self._length = np.concatenate([self._length, np.fromiter(map(len, ids), np.int64, len(ids))])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint16)])
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, ``end_id`` after each, and the number of ids of each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        if b"<|" not in data.tobytes():  # special tokens are read as they are written, all else in lower case
            data = LOWER[data]
        cut = _SPACE[data]
        cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        cut = np.r_[cut, True]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()

        word = self._find(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        number = self._length[word]  # of ids, for every piece of the texts
        before = np.r_[0, np.cumsum(number)]
        begin = np.cumsum(self._length) - self._length
        source = np.arange(before[-1]) + np.repeat(begin[word] - before[:-1], number)
        n_ids = np.diff(before[np.searchsorted(cuts, bounds)])
        out = np.full(len(source) + len(texts), end_id, np.uint16)
        out[np.arange(len(source)) + np.repeat(np.arange(len(texts)), n_ids)] = self._ids[source]
        return out, n_ids + 1


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return WordEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of every document, followed by ``end_id``, below ``path`` in ascending doc_id order.

    Null texts count as empty.  Null doc_ids come first; rows that repeat a doc_id
    are documents of their own, ordered by text.  Other columns are ignored.  A shard
    holds whole documents: ``shard_tokens`` ids and at most one document more.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load_encoder(tokenizer_file), TaskContext.get().partitionId()
        doc_ids: list[pa.Array] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        held = start = 0

        def shard() -> pa.RecordBatch:
            planes, ones = WaveletMatrix.build(np.concatenate(ids)).to_bytes()
            documents = pa.concat_arrays(doc_ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start]), pa.array([held]), pa.ListArray.from_arrays([0, len(documents)], documents),
                 pa.array([np.concatenate(counts)]), pa.array([planes]), pa.array([ones])],
                ["part", "start", "tokens", "doc_ids", "doc_tokens", "planes", "ones"])

        for batch in batches:
            for block in blocks(batch, "text"):
                found, number = encoder.encode(block.column("text"), end_id)
                doc_ids.append(block.column("doc_id"))
                ids.append(found)
                counts.append(number)
                held += len(found)
                if held >= shard_tokens:
                    yield shard()
                    start += held
                    held, doc_ids, ids, counts = 0, [], [], []
        if held:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.transform(
        map_batches, build, f"part int, start long, tokens long, doc_ids array<{id_type}>, doc_tokens array<long>, planes binary, ones binary")
    shards.write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of token files; ``start`` counts the ids of all documents before a shard."""
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("tokens").alias("size"))  # one row for each task that wrote
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return shards.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: doc_id, start (ids before it), n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers)."""
    shards = read_shards(spark, path).select("start", "tokens", "doc_ids", "doc_tokens", "planes", "ones")
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, tokens, doc_ids, counts, planes, ones = (column[row] for column in batch.columns)
                ids = WaveletMatrix.from_bytes(tokens.as_py(), planes.as_py(), ones.as_py()).ids().astype("<u4")
                number = counts.values.to_numpy()
                end = np.cumsum(number)
                crc = [zlib.crc32(ids[low:high]) for low, high in zip((end - number).tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(end - number + start.as_py()), pa.array(number), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.transform(map_batches, unpack, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of an id in token files: doc_id and place (from 0, in the document)."""
    shards = read_shards(spark, path).select("tokens", "doc_ids", "doc_tokens", "planes", "ones")
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tokens, doc_ids, counts, planes, ones = (column[row] for column in batch.columns)
                places = np.array(WaveletMatrix.from_bytes(tokens.as_py(), planes.as_py(), ones.as_py()).places(token), np.int64)
                end = np.cumsum(counts.values.to_numpy())
                document = np.searchsorted(end, places, side="right")
                within = places - np.r_[0, end][document]
                yield pa.RecordBatch.from_arrays([doc_ids.values.take(pa.array(document)), pa.array(within)], ["doc_id", "place"])

    return shards.transform(map_batches, search, f"doc_id {id_type}, place long")


def tokenised_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and read every document back."""
    path = fresh_path(spark, "llm", "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file)
    return read_documents(spark, path)
