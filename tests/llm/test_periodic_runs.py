import hashlib
import random
import re
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from boardtrend.llm.grammar import find_runs
from boardtrend.llm.periodic_runs import remove_runs, run_report


def plain_runs(items):
    """Every run, by trying all periods at all places."""
    found = {}
    for period in range(1, len(items) // 3 + 1):
        start = 0
        for at in range(len(items) - period + 1):
            if at == len(items) - period or items[at] != items[at + period]:
                if at + period - start >= max(24, 3 * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def thue_morse(n):
    return [bin(i).count("1") % 2 for i in range(n)]


def sequences():
    """Made-up sequences with nested, overlapping and near repetitions."""
    chance = random.Random(7)
    yield from ([0] * 24, [0] * 23, [0] * 200, [0, 1] * 60 + [0], thue_morse(300), [*range(40)] * 3, [*range(40)] * 3 + [0], [])
    word = [0, 1]
    for _ in range(10):
        word = [*word, *word[: len(word) * 2 // 3]]
    yield word[:500]
    for _ in range(150):
        items = []
        while len(items) < chance.choice([60, 200, 400]):
            unit = [chance.randrange(chance.choice([2, 3, 50])) for _ in range(chance.choice([1, 2, 3, 7, 20, 45]))]
            if chance.random() < 0.4:
                unit = unit * chance.randrange(2, 5) + [99]
            items += (unit * chance.randrange(1, 9))[: chance.randrange(1, 300)]
        yield items


def test_runs_equal_plain_ones():
    parts = [np.array(items, np.int64) for items in sequences()]
    before = np.cumsum([0, *map(len, parts)])
    expected = [(start + at, end + at, period) for items, at in zip(parts, before, strict=False) for start, end, period in plain_runs(items.tolist())]
    found = find_runs(np.concatenate(parts), np.repeat(np.arange(len(parts)), list(map(len, parts))))
    assert list(zip(*(values.tolist() for values in found), strict=True)) == expected and len(expected) > 200


def plain_report(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    dropped = {at for start, end, period in runs for at in range(start + period, end)}
    runs = sorted((start, end - start, period) for start, end, period in runs)
    best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
    digests = ["".join(f"{start},{length},{period}\n" for start, length, period in runs), " ".join(w for at, w in enumerate(words) if at not in dropped)]
    return (len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2], *(hashlib.sha256(d.encode()).hexdigest() for d in digests))


def test_documents_equal_plain_ones(spark):
    texts = [" ".join(f"w{item}" for item in items) for items in sequences()] + [None, "", " \n", "é " * 90 + "é x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {row["doc_id"]: tuple(row)[1:] for row in run_report(remove_runs(docs)).collect()}
    assert found == {at: plain_report(text) for at, text in enumerate(texts)}


def test_real_and_odd_documents(spark, documents, odd_docs, no_docs):
    short = documents.where("length(text) < 3000")
    found = {row["doc_id"]: tuple(row)[1:] for row in run_report(remove_runs(short)).collect()}
    assert found == {row["doc_id"]: plain_report(row["text"]) for row in short.collect()}
    odd = remove_runs(odd_docs).withColumn("n", F.size("runs"))
    assert odd.count() == odd_docs.count() and odd.where("n > 0").count() == 2
    assert remove_runs(no_docs).count() == 0
