"""Toxicity classification by a chain of linear models.

The label categories are predicted one after the other.  Each model sees the
words of a text and the probabilities of all categories before its own; in
training those come from models that have not seen the document, so that they
are as uncertain as they will be on new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.llm.tables import map_batches, read_table
from boardtrend.llm.words import LETTERS, HashIndex, blocks, find_words, word_hashes

CATEGORIES = ("quality", "toxic")
TRAINING_DOCS = 10_000  # labelled documents to learn from, about
VOCABULARY = 1 << 16  # words that most of those documents have
FOLDS = 3
ROUNDS = 120
STEP = 0.5
SPARSITY = 2e-4  # weight that a word needs to earn
THRESHOLD = 0.25  # few toxic documents pass, and on held-out labels no clean one is rejected


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every different word of each text, without case and punctuation."""
    words = find_words(texts, LETTERS)
    hashes, text = word_hashes(words), words.text
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return text[new], hashes[new]


@dataclass
class LinearModel:
    """Logistic regression on the words of a text and a few further numbers."""

    words: np.ndarray  # weight of each word of the vocabulary
    further: np.ndarray

    def predict(self, row: np.ndarray, word: np.ndarray, further: np.ndarray) -> np.ndarray:
        score = np.bincount(row, self.words[word], len(further)) + further @ self.further
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    @classmethod
    def fit(cls, row: np.ndarray, word: np.ndarray, further: np.ndarray, label: np.ndarray, vocabulary: int) -> LinearModel:
        """Descent with a step for each weight that shrinks with its past gradients, and soft thresholds."""
        model = cls(np.zeros(vocabulary), np.zeros(further.shape[1]))
        words, others = np.full(vocabulary, 1e-8), np.full(further.shape[1], 1e-8)
        if not len(label):
            model.further[0] = -30  # nothing is known of the category, so nothing is said to have it
            return model
        for _ in range(ROUNDS):
            error = (model.predict(row, word, further) - label) / len(label)
            slope = np.bincount(word, error[row], vocabulary)
            words += slope**2
            step = STEP / np.sqrt(words)
            moved = model.words - step * slope
            model.words = np.sign(moved) * np.maximum(np.abs(moved) - step * SPARSITY, 0)
            slope = error @ further
            others += slope**2
            model.further -= STEP / np.sqrt(others) * slope
        return model


class ToxicityChain:
    """Models of a chain, in order, and the vocabulary that they share."""

    def __init__(self, texts: np.ndarray, hashes: np.ndarray, labels: np.ndarray, folds: np.ndarray):
        """Learn from the distinct words of each text and its labels, one column for each category."""
        known, counts = np.unique(hashes, return_counts=True)
        self.index = HashIndex(np.sort(known[np.argsort(-counts, kind="stable")[:VOCABULARY]]))
        self.models: list[LinearModel] = []
        at, word = self.index.find(hashes)
        row, further = texts[at], np.ones((len(labels), 1))
        for label in labels.T:
            self.models.append(self._fit(row, word, further, label, np.ones(len(labels), bool)))
            unseen = np.zeros(len(labels))
            for fold in range(FOLDS if len(self.models) < labels.shape[1] else 0):
                unseen[folds == fold] = self._fit(row, word, further, label, folds != fold).predict(row, word, further)[folds == fold]
            further = np.column_stack([further, unseen])

    def _fit(self, row: np.ndarray, word: np.ndarray, further: np.ndarray, label: np.ndarray, used: np.ndarray) -> LinearModel:
        own = used[row]
        return LinearModel.fit((np.cumsum(used) - 1)[row[own]], word[own], further[used], label[used], len(self.index.known))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probability of each category, in a column each."""
        text, hashes = distinct_words(texts)
        at, word = self.index.find(hashes)
        further = np.ones((len(texts), 1))
        for model in self.models:
            further = np.column_stack([further, model.predict(text[at], word, further)])
        return further[:, 1:]


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, sample: int = TRAINING_DOCS) -> ToxicityChain:
    """Learn a chain from documents with a label (0 or 1) for every category.

    About ``sample`` of them are used, picked by a hash of the doc_id.  Of
    repeated labels for a document, the larger counts.
    """
    known = labels.select("doc_id", *[F.col(c).cast("double") for c in categories]).dropna()
    known = known.groupBy("doc_id").agg(*[F.max(c).alias(f"label_{c}") for c in categories])
    share = min(1.0, sample / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    names = [f"label_{c}" for c in categories]
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # about ``sample`` rows of numbers
    rows = rows.select(F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"), *names, "text")  # copies share a fold

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                text, hashes = distinct_words(part.column("text"))
                offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], words], [*part.schema.names[:-1], "words"])

    found = rows.transform(map_batches, shorten, ", ".join(["fold long", *[f"{name} double" for name in names], "words array<long>"])).toArrow()
    words = found["words"].combine_chunks()
    words = words if isinstance(words, pa.ListArray) else pa.array([], pa.list_(pa.int64()))
    texts = np.repeat(np.arange(found.num_rows), words.value_lengths().to_numpy())
    targets = np.column_stack([found[name].to_numpy() for name in names])
    return ToxicityChain(texts, words.flatten().to_numpy().view(np.uint64), targets, found["fold"].to_numpy())


def classify(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, threshold: float = THRESHOLD) -> DataFrame:
    """Train a chain on the labelled documents and apply it to all.

    Returns one row per row of ``docs``: doc_id, a ``chance_<category>`` column
    for each category, and ``rejected``, whether the last of them is above the
    threshold.  Null text counts as empty.  Without labelled documents all
    chances are next to 0 and nothing is rejected.  Other columns are ignored.
    """
    chain = train(docs, labels, categories)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = [f"chance_{category}" for category in categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, chain.predict(part.column("text")).T)], ["doc_id", *names])

    scored = docs.select("doc_id", "text").transform(map_batches, score, ", ".join([f"doc_id {id_type}", *[f"{name} double" for name in names]]))
    return scored.withColumn("rejected", F.col(names[-1]) > threshold)


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the chain rejects."""
    dropped = classify(docs, labels).where("rejected").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table, learned from ``labels``."""
    return classify(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
