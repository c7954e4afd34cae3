"""Removal of passages that an earlier document has too.

Every run of 13 words is a window, known by a 64-bit hash of its words, its
path.  One that several documents have is a repeated passage; longer passages
are rows of such windows.  A first pass finds the few runs of five words that
occur more than once; only windows with those are sorted.  Sorting deals them
out by ranges of the hash, so each group fits its task, and equal windows lie
side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.llm.tables import map_batches, read_table, stored
from boardtrend.llm.words import blocks, find_words, gram_hashes, join_words, word_hashes

WINDOW = 13
PREFIX_WORDS = 5
FILTER_BITS = 28  # the filter of repeated prefixes takes 2 ** 28 bits, 32 MB, at any size of the corpus


def suffix_paths(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every run of ``window`` words: text, first word's number in it, hash, and hash of its key prefix.

    The key prefix is the run of five words with the smallest hash within the
    window.  Equal windows have the same, and neighbouring ones mostly share it.
    """
    words = find_words(texts)
    hashes = word_hashes(words)
    at, paths = gram_hashes(hashes, words, window)
    size = min(PREFIX_WORDS, window)
    grams = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    starts, values = gram_hashes(hashes, words, size)
    grams[starts] = values
    least, reach, wanted = grams, 1, window - size + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    text = words.text[at]
    return text, at - words.first[text], paths, least[at]


def _repeated_prefixes(docs: DataFrame, window: int) -> np.ndarray:
    """Bit set over hashes of key prefixes: those that several documents have, and few others."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                text, _, _, keys = suffix_paths(part.column("text"), window)
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64))], ["prefix"])

    bit = F.col("prefix").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    repeated = docs.select("text").transform(map_batches, prefixes, "prefix long").groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    rows = repeated.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    marks = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, bits in rows:  # 2 ** FILTER_BITS bits in all at most
        marks[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
    return marks


def _repeats_in_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted (path, doc_id, word) rows, those whose path a smaller doc_id has.

    The first and last path of a group may go on in another group.  Rows that
    have their smallest doc_id here are passed on with ``path``, to be settled
    over all groups; others come without it.
    """
    seen, path, first_doc, held = 0, None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, ids = batch.column("path").to_numpy(), batch.column("doc_id").to_numpy()
        new = np.ones(len(paths), bool)
        new[1:] = paths[1:] != paths[:-1]
        new[0] = paths[0] != path
        node = np.cumsum(new)  # 0: that of the last row before this batch
        first_docs = np.append(ids[0] if first_doc is None else first_doc, ids[new])
        later = ids > first_docs[node]
        node += seen
        yield _marks(batch, later, False)
        yield _marks(batch, ~later & (node == 1), True)
        if node[-1] > 1:
            tail = _marks(batch, ~later & (node == node[-1]), True)
            held = [*held, tail] if held and node[-1] == seen else [tail]
        seen, path, first_doc = int(node[-1]), paths[-1], first_docs[-1]
    yield from held or []


def _marks(batch: pa.RecordBatch, rows: np.ndarray, open_path: bool) -> pa.RecordBatch:
    rows = batch.filter(pa.array(rows))
    path = rows.column("path") if open_path else pa.nulls(rows.num_rows, pa.int64())
    return pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("word"), path], ["doc_id", "word", "path"])


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and first word of every run of ``window`` words that a smaller doc_id has too."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    repeated = spark.sparkContext.broadcast(_repeated_prefixes(docs, window))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = repeated.value
        for batch in batches:
            for part in blocks(batch, "text"):
                text, word, paths, keys = suffix_paths(part.column("text"), window)
                bit = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                found = np.flatnonzero(marks[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths[found].view(np.int64)), part.column("doc_id").take(pa.array(text[found])), pa.array(word[found].astype(np.int32))],
                    ["path", "doc_id", "word"],
                )

    leaves = docs.transform(map_batches, suffixes, "path long, doc_id long, word int")
    groups = leaves.repartitionByRange("path", "doc_id").sortWithinPartitions("path", "doc_id")
    found = stored(groups.transform(map_batches, _repeats_in_group, "doc_id long, word int, path long"), "repeats")
    unsettled = found.where("path is not null")  # of two paths a group at most
    firsts = unsettled.groupBy("path").agg(F.min("doc_id").alias("first_doc"))
    settled = unsettled.join(firsts, "path").where("doc_id > first_doc")
    return found.where("path is null").select("doc_id", "word").union(settled.select("doc_id", "word"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word of a run of ``window`` words that a document with a smaller doc_id has too.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed and text,
    the kept words with one space between them.  A word is a run of characters
    other than ASCII white space; null text has none.  Runs are judged on the
    whole input, not on what is left of it.  A null doc_id neither loses words
    nor makes others lose them.  Rows that repeat a doc_id must repeat its text
    too: each loses the words that any of them loses.  Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    starts = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_list("word").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                words = find_words(part.column("text"))
                windows = part.column("windows")
                begins = windows.flatten().to_numpy().astype(np.int64)
                begins = begins + np.repeat(words.first[:-1], windows.value_lengths().fill_null(0).to_numpy())
                change = np.zeros(len(words.start) + window + 1, np.int64)
                np.add.at(change, begins[begins < len(words.start)], 1)
                change[window:] -= change[:-window].copy()
                removed = np.cumsum(change)[: len(words.start)] > 0
                text, start, _ = join_words(words, ~removed)
                bounds = np.append(start, len(text))[np.append(0, np.cumsum(~removed))[words.first]]
                lost = np.append(0, np.cumsum(removed))[words.first]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(lost)),
                     pa.array([text[a : max(a, b - 1)].decode() for a, b in zip(bounds, bounds[1:], strict=False)], pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return docs.select("doc_id", "text").join(starts, "doc_id", "left").transform(map_batches, cut, f"doc_id {id_type}, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeats removed from the whole ``documents`` table; the kept text as its SHA-256."""
    cleaned = remove_repeats(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
