"""Search of a corpus for benchmark items, also edited or paraphrased ones.

The seeds of an item are rare runs of its words: it is cut into one stretch more than
a copy may have edits, and the rarest run of each stretch is taken, so every copy has
one of them unchanged.  Where a document shares a seed with an item, Smith-Waterman
alignment compares the item with the passage around it, word by word.  Benchmarks are
small: they go to the tasks that read the corpus, in blocks of bounded size, so no
document moves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.llm.tables import map_batches, read_table
from boardtrend.llm.words import LETTERS, HashIndex, Words, blocks, find_words, gram_hashes, word_hashes

SEED_WORDS = 4  # at most; items that edits can cut up more finely have shorter seeds
ITEM_WORDS = 5  # shorter items are no evidence
SIMILARITY = 0.8
BLOCK_BYTES = 16 << 20
_UNIT = 1 << 24  # alignment scores hold the number of equal words below this unit


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Equal words in the best local alignment, and the place in ``passage`` after its last one.

    Smith-Waterman with 1 for equal words and -1/3 for a word that is changed,
    left out or put in.
    """
    same, other = 3 * _UNIT + 1, -_UNIT
    slope = np.arange(len(passage) + 1, dtype=np.int64) * _UNIT
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + other, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, same, other))
        row = np.maximum(np.maximum.accumulate(new + slope) - slope, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return (best + _UNIT // 2) % _UNIT - _UNIT // 2, end


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each word of a sorted vocabulary of hashes occurs in the corpus, and how many words that has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counts, total = HashIndex(vocabulary), np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes = word_hashes(find_words(part.column("text"), LETTERS))
                counts += np.bincount(index.find(hashes)[1], minlength=len(counts))
                total += len(hashes)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], total))], ["word", "n"])

    counts, total = np.zeros(len(vocabulary), np.int64), 0
    for word, n in docs.select("text").transform(map_batches, count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():  # the vocabulary's size at most
        if word < 0:
            total = n
        else:
            counts[word] = n
    return counts, total


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, seed_words: int = SEED_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    Returns doc_id, item_id, similarity (the share of the item's words that the
    best alignment finds in the document, in order), and that passage's
    first_word and last_word, counted from 0.  Words are compared without case
    (A-Z) and ASCII punctuation.  Every passage is found that keeps a share of
    ``similarity`` of the item's words, if no more places are edited than that leaves
    (words changed, left out or put in).  Null texts and items of fewer than
    ITEM_WORDS words match nothing; a repeated row matches as often as it
    occurs, a repeated item once.  Other columns are ignored.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / block_bytes))
    found = None
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        pairs = _find_block(docs, part.toArrow(), benchmark.schema["item_id"].dataType.simpleString(), similarity, seed_words)
        found = pairs if found is None else found.unionByName(pairs)
    return found


def _find_block(docs: DataFrame, items: pa.Table, item_type: str, similarity: float, seed_words: int) -> DataFrame:
    items = items.combine_chunks()
    texts = items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string())
    item_ids = items["item_id"].to_pylist()
    words = find_words(texts, LETTERS)
    hashes = word_hashes(words)
    vocabulary, word = np.unique(hashes, return_inverse=True)
    counts, total = _word_counts(docs, vocabulary)
    length = np.diff(words.first)
    seeds = _rare_seeds(hashes, words, np.log(np.maximum(counts, 1) / max(total, 1))[word], similarity, seed_words)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [(n, HashIndex(grams), owner, offset) for n, grams, owner, offset in seeds]
        for batch in batches:
            for part in blocks(batch, "text"):
                found = find_words(part.column("text"), LETTERS)
                corpus = word_hashes(found)
                hits = [np.empty((3, 0), np.int64)]
                for n, index, owner, offset in indexes:
                    places, runs = gram_hashes(corpus, found, n)
                    hit, seed = index.find(runs)
                    copies = np.searchsorted(index.known, index.known[seed], side="right") - seed  # items may share a seed
                    seed = np.repeat(seed - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                    place = np.repeat(places[hit], copies)
                    hits.append(np.array([found.text[place] if len(place) else place, owner[seed], place - offset[seed]]))
                best = {}
                for doc, item, low, high in _passages(*np.concatenate(hits, axis=1), length):
                    own = hashes[words.first[item] : words.first[item + 1]]
                    low, high = max(low, found.first[doc]), min(high, found.first[doc + 1])
                    if np.isin(corpus[low:high], own).sum() < similarity * len(own):
                        continue  # too few of the item's words, in whatever order
                    equal, end = align(own, corpus[low:high])
                    if equal >= similarity * len(own) and equal > best.get((doc, item), (0,))[0]:
                        begin = end - align(own[::-1], corpus[low : low + end][::-1])[1]
                        best[doc, item] = equal, low + begin - found.first[doc], low + end - 1 - found.first[doc]
                if best:
                    docs_found = part.column("doc_id").take(pa.array([doc for doc, _ in best]))
                    rows = list(best.values())
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": docs_found, "item_id": pa.array([item_ids[item] for _, item in best], items.schema.field("item_id").type),
                        "similarity": [equal / int(length[item]) for (equal, *_), (_, item) in zip(rows, best, strict=True)],
                        "first_word": [int(row[1]) for row in rows], "last_word": [int(row[2]) for row in rows],
                    })

    return docs.select("doc_id", "text").transform(map_batches, search, f"doc_id {id_type}, item_id {item_type}, similarity double, first_word long, last_word long")


def _rare_seeds(hashes: np.ndarray, words: Words, share: np.ndarray, similarity: float, longest: int) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of seeds their sorted hashes, the items they come from and their first words in these.

    ``share`` is the logarithm of each word's share of the corpus.
    """
    length = np.diff(words.first)
    stretches = length - np.ceil(similarity * length).astype(np.int64) + 1  # one more than the edits of a copy
    size = np.where(length < ITEM_WORDS, 0, np.minimum(longest, length // stretches))
    seeds = []
    for n in np.unique(size[size > 0]).tolist():
        at, grams = gram_hashes(hashes, words, n)
        owner = words.text[at]
        offset = at - words.first[owner]
        stretch = offset * stretches[owner] // length[owner]
        inside = (size[owner] == n) & (stretch == (offset + n - 1) * stretches[owner] // length[owner])
        at, grams, owner, offset, stretch = at[inside], grams[inside], owner[inside], offset[inside], stretch[inside]
        order = np.lexsort((sum(share[at + k] for k in range(n)), stretch, owner))
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(owner[order]) != 0) | (np.diff(stretch[order]) != 0)
        rarest = order[first]
        rarest = rarest[np.argsort(grams[rarest], kind="stable")]
        seeds.append((n, grams[rarest], owner[rarest], offset[rarest]))
    return seeds


def _passages(doc: np.ndarray, item: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Document, item and word range of each place where seeds put an item.

    ``start`` is where the item would begin for each seed.  Seeds less than the
    item's length apart are one place, which is widened by half that length.
    """
    order = np.lexsort((start, item, doc))
    doc, item, start = doc[order], item[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > length[item[1:]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    for a, b in zip(first, last[: len(first)], strict=True):
        spare = int(length[item[a]]) // 2
        yield int(doc[a]), int(item[a]), int(start[a]) - spare, int(start[b]) + int(length[item[a]]) + spare


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    dropped = find_contamination(docs, benchmark).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
