"""Language identification by subword probabilities over every segmentation.

Each language has its own probabilities for the pieces of one fixed public
vocabulary.  A word's probability in a language is the sum over all ways to cut
it into pieces, which a forward pass adds up letter by letter.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.llm.tables import map_batches, read_table
from boardtrend.llm.words import HashIndex, blocks, mix

WORD = re.compile(r"[^\W\d_]+")
WORD_MARK = "▁"  # the vocabulary's sign for the beginning of a word
WORD_LETTERS = 32  # longer words are learned and scored in parts of this length
TRAINING_DOCS = 4_000  # of each language, about
ROUNDS = 4
UNKNOWN = 1e-7  # probability of a letter outside the vocabulary
CACHED_WORDS = 300_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_parts(word: str) -> str:
    return WORD_MARK + word[:WORD_LETTERS]


class PieceModel:
    """Piece probabilities by language: one row per piece, then unknown letters, then none."""

    def __init__(self, pieces: list[str], languages: int):
        hashes = np.array([self._hash(piece) for piece in pieces], np.uint64)
        self.index = HashIndex(np.unique(hashes))
        self.longest = max(map(len, pieces), default=1)
        self.chances = np.full((len(self.index.known) + 2, languages), 1 / max(1, len(pieces)))
        self.chances[-2:] = [[UNKNOWN], [0]]

    @staticmethod
    def _hash(piece: str) -> np.uint64:
        total = np.zeros(1, np.uint64)
        for letter in piece:
            total = total * _STEP + np.uint64(ord(letter))
        return mix(total)[0]

    def _lattice(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each length, the row of ``chances`` of the piece at each place of words of equal length."""
        rows, total = [], np.zeros(letters.shape, np.uint64)
        for length in range(1, min(self.longest, letters.shape[1]) + 1):
            places = letters.shape[1] - length + 1
            total = total[:, :places] * _STEP + letters[:, length - 1 :]
            row = np.full(total.size, len(self.chances) - (2 if length == 1 else 1))
            at, piece = self.index.find(mix(total).ravel())
            row[at] = piece
            rows.append(row.reshape(total.shape))
        return rows

    def _forward(self, rows: list[np.ndarray]) -> np.ndarray:
        """Summed probability of all segmentations of the first n letters, for every n."""
        count, letters = rows[0].shape
        sums = np.zeros((letters + 1, count, self.chances.shape[1]))
        sums[0] = 1
        for end in range(1, letters + 1):
            for length in range(1, min(end, len(rows)) + 1):
                sums[end] += sums[end - length] * self.chances[rows[length - 1][:, end - length]]
        return sums

    def _by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            for at in range(0, len(own), 20_000):
                some = own[at : at + 20_000]
                text = "".join([words[i] for i in some])
                yield some, np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(some), -1).astype(np.uint64)

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        result = np.zeros((len(words), self.chances.shape[1]))
        for some, letters in self._by_length(words) if words else ():
            result[some] = np.log(self._forward(self._lattice(letters))[-1])
        return result

    def learn(self, words: list[str], counts: np.ndarray) -> None:
        """One round of expectation maximisation; ``counts`` has a row for each word."""
        expected = np.full(self.chances.shape, 0.01)
        for some, letters in self._by_length(words):
            rows = self._lattice(letters)
            forward = self._forward(rows)
            backward = np.zeros_like(forward)
            backward[-1] = counts[some] / forward[-1]
            for begin in range(letters.shape[1] - 1, -1, -1):
                for length in range(1, min(letters.shape[1] - begin, len(rows)) + 1):
                    row = rows[length - 1][:, begin]
                    share = self.chances[row] * backward[begin + length]
                    backward[begin] += share
                    for language in range(counts.shape[1]):
                        expected[:, language] += np.bincount(row, forward[begin][:, language] * share[:, language], len(expected))
        self.chances[:-2] = expected[:-2] / expected[:-2].sum(axis=0)


def train(docs: DataFrame, vocabulary: str) -> tuple[list[str], PieceModel]:
    """Languages and piece probabilities from documents with text and a language.

    Learns from all words of about TRAINING_DOCS documents of each language,
    picked by a hash of the doc_id.
    """
    docs = docs.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}  # a row for each language
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, TRAINING_DOCS / sizes[lang]))]) if sizes else F.lit(None)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]) if sizes else docs.limit(0)
    counted = (
        picked.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{WORD_LETTERS}}})"))).alias("word"))
        .groupBy("lang", "word").count().orderBy("lang", "word").toArrow()
    )
    found = counted["word"].combine_chunks().dictionary_encode() if counted.num_rows else pa.array([], pa.string()).dictionary_encode()
    found = found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
    names = found.dictionary.to_pylist()
    counts = np.zeros((len(names), len(languages)))
    counts[found.indices.to_numpy(), [languages.index(lang) for lang in counted["lang"].to_pylist()]] = counted["count"].to_numpy()
    model_file = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    pieces = [model_file.id_to_piece(i) for i in range(model_file.vocab_size()) if not (model_file.is_control(i) or model_file.is_byte(i) or model_file.is_unknown(i))]
    model = PieceModel(pieces, len(languages))
    words = list(map(word_parts, names))
    for _ in range(ROUNDS if words else 0):
        model.learn(words, counts)
    return languages, model


class _WordNumbers(dict):
    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def identify(docs: DataFrame, languages: list[str], model: PieceModel) -> DataFrame:
    """doc_id, lang_pred and score (the language's share of all probability) of every row.

    ``und`` with score 0 where the text is null or has no letter, or where no
    language was learned.  The first language in order wins a tie.  Only the
    text is looked at, and all of it.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, known = _WordNumbers(), np.zeros((0, len(languages)))
        for batch in batches:
            for part in blocks(batch, "text"):
                if len(numbers) > CACHED_WORDS:
                    numbers, known = _WordNumbers(), known[:0]
                found, sizes = [], []
                for text in part.column("text").to_pylist():
                    words = WORD.findall(text.lower()) if text else []
                    if max(map(len, words), default=0) > WORD_LETTERS:
                        words = [word[at : at + WORD_LETTERS] for word in words for at in range(0, len(word), WORD_LETTERS)]
                    found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                    sizes.append(len(words))
                new = list(numbers)[len(known) :]
                known = np.concatenate([known, model.log_chances(list(map(word_parts, new)))])
                total = np.array([known[own].sum(axis=0) for own in found]).reshape(len(found), -1)
                best = total.argmax(axis=1) if languages else np.zeros(len(found), int)
                shares = 1 / np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1) if languages else np.zeros(len(found))
                clear = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & (np.array(sizes) > 0) & bool(languages)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([languages[b] if good else "und" for b, good in zip(best, clear, strict=True)], pa.string()), pa.array(np.where(clear, shares, 0.0))],
                    ["doc_id", "lang_pred", "score"],
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", has_letter.alias("has_letter")).transform(map_batches, score, f"doc_id {id_type}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document, learned from two thirds of the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    languages, model = train(docs.where(~held_out(F.col("doc_id"))), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return identify(docs, languages, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
