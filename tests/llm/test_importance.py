import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from boardtrend.llm.importance import resample
from boardtrend.llm.span_crc import crc32_spans


def test_span_crcs_equal_plain_ones():
    chance = random.Random(1)
    data = chance.randbytes(200_000)
    spans = [(at, at + 1 + int(chance.paretovariate(0.5)) % 9000) for at in range(0, 190_000, 701)] + [(0, 200_000), (5, 6), (7, 71), (7, 72)]
    start, end = np.array(spans).T
    assert crc32_spans(np.frombuffer(data, np.uint8), start, end).tolist() == [zlib.crc32(data[a:b]) for a, b in spans]


def plain(docs, target):
    """The same draw, text by text."""

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def buckets(texts):
        return Counter(zlib.crc32(word.encode()) % 10_000 for text in texts for word in words(text))

    corpus, wanted = buckets(text for _, text in docs), buckets(target)
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    scored = []
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in (zlib.crc32(w.encode()) % 10_000 for w in words(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((row for row in scored if row[1] >= 20), key=lambda row: (-row[3], row[0] is None, row[0]))
    rank = {id(row): place for place, row in enumerate(able[: 10 * len(able) // 100], 1)}
    return [(*row, rank.get(id(row))) for row in scored]


def rows(df):
    return sorted((tuple(row) for row in df.select("doc_id", "n_features", "weight", "score", "rank").collect()), key=repr)


def test_draw_equals_a_plain_one(spark, documents, odd_docs, small):
    target = spark.read.parquet(f"{small}/benchmark.parquet")
    texts = [row["text"] for row in target.collect()]
    for docs in (documents, odd_docs):
        found = rows(resample(docs, target))
        assert found == sorted(plain(docs.select("doc_id", "text").collect(), texts), key=repr)
    assert any(row[4] for row in rows(resample(documents, target)))


def test_documents_like_the_target_are_drawn(spark, documents):
    french = documents.where("lang = 'fr'")
    drawn = resample(documents, french).join(documents, "doc_id").where("rank is not null")
    assert drawn.agg(F.avg((F.col("lang") == "fr").cast("int"))).first()[0] > 0.7


def test_empty_tables(spark, documents, no_docs):
    assert resample(no_docs, documents).count() == 0
    assert resample(documents, no_docs).count() == documents.count()
