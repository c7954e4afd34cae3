"""Resampling of documents towards a target distribution.

Words and short runs of words are hashed to a fixed number of buckets.  How much
more often the target's texts fall into a bucket than the corpus does is the
bucket's gain, and a document weighs as much as its features gain on average.
Adding Gumbel noise to the weights and taking the highest scores draws documents
without replacement, each with a chance in proportion to its exponentiated weight.

The corpus is read twice, once for the counts and once for the weights, and only
bucket counts and scores are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardtrend.llm.span_crc import crc32_spans
from boardtrend.llm.tables import map_batches, read_table, stored
from boardtrend.llm.words import blocks, find_words, join_words

BUCKETS = 10_000
LONGEST = 1  # words of the longest feature
LEAST_WORDS = 20  # of a document that can be drawn
PERCENT = 10
SEED = 2024

# ASCII digits, letters and all bytes of other characters make words; A-Z count as a-z.
_WORD_BYTES = np.full(256, 32, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _WORD_BYTES[_low : _high + 1] = np.arange(_low, _high + 1)
_WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


def _features(texts: pa.Array, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature length the features' buckets, and where those of each text begin, with one more entry at the end."""
    words = find_words(texts, _WORD_BYTES)
    joined, start, end = join_words(words)
    data, text = np.frombuffer(joined, np.uint8), words.text
    for length in range(1, longest + 1):
        count = max(len(start) - length + 1, 0)
        at = np.flatnonzero(text[:count] == text[length - 1 :])
        yield crc32_spans(data, start[at], end[at + length - 1]) % np.uint32(buckets), np.searchsorted(at, words.first)


def feature_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                for found, _ in _features(block.column("text"), buckets, longest):
                    total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    parts = docs.select("text").transform(map_batches, count, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, smoothed by one feature a bucket."""
    above, below = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * above / ((s + 1.0) * below))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """doc_id, n_words, n_features and weight (the floored mean gain of the features; 0 without any) of every row."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                features = gained = n_words = 0
                for length, (found, first) in enumerate(_features(block.column("text"), len(gains), longest), 1):
                    number = np.diff(first)
                    n_words = number if length == 1 else n_words
                    features = features + number
                    gained = gained + np.diff(np.r_[0, np.cumsum(gains[found])][first])
                weight = gained // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n_words), pa.array(features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").transform(map_batches, score, f"doc_id {id_type}, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score`` and ``rank`` to weighed documents.

    The noise depends on the seed and the doc_id alone (null: as if empty).  Of the
    rows with ``least_words`` words or more, ``percent`` in a hundred, rounded
    down, are drawn: those with the highest scores, ties to the smaller doc_id.
    They are ranked from 1; ``rank`` is null for all others.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")

    # Scores are whole numbers within the range of a logarithm, so there are some ten thousand different ones at any size.
    able = F.col("n_words") >= least_words
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("rows"))
    above = F.sum("rows").over(Window.orderBy(F.desc("score"))) - F.col("rows")
    total = F.sum("rows").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    wanted = F.floor(total * percent / 100)
    counts = counts.select("score", above.alias("above"), wanted.alias("wanted")).where("above < wanted")

    near = scored.join(F.broadcast(counts), "score", "left").withColumn("able", able & F.col("wanted").isNotNull())
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    ranked = near.where("able").withColumn("place", place)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("place") <= F.col("wanted"), F.col("place")).cast("long").alias("rank")).unionByName(
        near.where(~F.col("able")).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Draw the documents whose words are most like those of ``target``.

    Both tables need a ``text``; null counts as empty, and an empty target draws
    at random but for its smoothing.  Returns doc_id, n_words, n_features, weight,
    score and rank of every row of ``docs``; repeated rows are rows of their own,
    and other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    return draw(weigh(docs, gains), percent)


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resample the whole ``documents`` table towards the texts of ``benchmark``."""
    drawn = resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
