"""Periodic runs: passages that repeat themselves over and over, as stuck generators and broken scrapers write them.

A run is a stretch of words that repeats with some period, at least three times and
over at least 24 words.  The repeats go, and the first period stays.  Documents are
handled where they are read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardtrend.llm.grammar import LEAST, find_runs
from boardtrend.llm.tables import map_batches
from boardtrend.llm.words import Words, blocks, find_words, gram_hashes, join_words, mix, word_hashes

GRAM = 8  # a run of LEAST words or more repeats every stretch of so many of its words


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one word of the stretches whose every GRAM words occur again in their text; no run lies elsewhere."""
    at, grams = gram_hashes(word_hashes(words), words, GRAM)
    grams = mix(grams + words.text[at].astype(np.uint64))
    slot = (grams & np.uint64((1 << max(16, len(grams).bit_length() + 1)) - 1)).astype(np.int64)
    shared = np.flatnonzero(np.bincount(slot)[slot] > 1)
    _, same, times = np.unique(grams[shared], return_inverse=True, return_counts=True)
    again = np.zeros(len(words.start) + 2, np.int8)
    again[1 + at[shared[times[same] > 1]]] = 1
    edge = np.diff(again)
    start, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    long = last - start + GRAM - 1 >= LEAST
    return start[long], last[long] + GRAM - 1


def text_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of all texts: first word, last-but-one word and period, as indices into ``words``."""
    start, end = _stretches(words)
    length = end - start
    if not len(start):
        return start, end, length
    before = np.cumsum(length) - length
    chosen = np.arange(int(length.sum())) + np.repeat(start - before, length)
    joined, begins, _ = join_words(words, chosen)
    bounds = np.r_[begins, len(joined)].astype(np.int64)
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chosen), [None, pa.py_buffer(bounds), pa.py_buffer(joined)])
    items = spelled.dictionary_encode().indices.to_numpy().astype(np.int64)
    part = np.repeat(np.arange(len(start)), length)
    low, high, period = find_runs(items, part)
    moved = (start - before)[part[low]]
    return low + moved, high + moved, period


def remove_runs(docs: DataFrame) -> DataFrame:
    """Take the repeats out of every text.

    Words are runs of characters other than ASCII white space, and compared as they
    are.  A word goes if a run contains it after the run's first period.  Returns
    one row per row of ``docs``: doc_id, runs (start, length and period in words, by
    start and then period) and text, the kept words joined by one space.  Null texts
    count as empty; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = find_words(block.column("text"))
                start, end, period = text_runs(words)
                text = np.searchsorted(words.first, start, side="right") - 1
                runs = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(end - start), pa.array(period)], fields=list(run_type))
                within = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(within, start + period, 1)
                np.add.at(within, end, -1)
                kept = np.cumsum(within)[:-1] == 0
                joined, _, ends = join_words(words, np.flatnonzero(kept))
                first = np.r_[0, np.cumsum(kept)][words.first]
                low = np.r_[0, ends + 1][first]
                texts = [joined[a : max(a, b - 1)] for a, b in zip(low[:-1].tolist(), low[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.ListArray.from_arrays(np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32), runs),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").transform(
        map_batches, clean, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, text string")


def _by_exponent(a: Column, b: Column) -> Column:
    """Order of two runs: the greater length by period first, ties to the smaller start and then period."""
    turns = b["length"] * a["period"] - a["length"] * b["period"]
    return F.signum(F.when(turns != 0, turns).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")


def run_report(cleaned: DataFrame) -> DataFrame:
    """Number of runs of each document, the one that repeats most often, and digests of all runs and of the cleaned text."""
    best = F.get(F.array_sort("runs", _by_exponent), F.lit(0))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return cleaned.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
