import re
from itertools import combinations

import numpy as np
import xxhash

from boardtrend.llm.components import connected_components
from boardtrend.llm.simhash import deduplicate_near, fingerprint_links, near_duplicates
from test_exact_dedup import LOWER


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {node: find(node) for node in nodes}


def test_components_equal_brute_force(documents, odd_docs):
    for docs in (documents, odd_docs):
        prints = [(row["doc_id"], plain_fingerprint(row["text"])) for row in docs.select("doc_id", "text").collect()]
        distinct = {p for _, p in prints}
        root = roots(distinct, [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 4])
        least = {}
        for doc_id, p in prints:
            least[root[p]] = min(least.get(root[p], 1 << 60), 1 << 60 if doc_id is None else doc_id)
        expected = sorted([(doc_id, f"{p:016x}", least[root[p]]) for doc_id, p in prints], key=str)
        assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == expected


def test_dense_buckets_keep_every_link(spark):
    """Many values near each other, compared in parts smaller than their bucket."""
    random = np.random.default_rng(7)
    centres = random.integers(0, 1 << 63, 6, dtype=np.int64)
    values = {int(c) for c in centres} | {int(c) ^ sum(1 << int(b) for b in random.integers(0, 62, k)) for c in centres for k in range(7) for _ in range(40)}
    expected = roots(values, [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4])
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {row["node"]: row["root"] for row in connected_components(fingerprint_links(rows, bucket_rows=16)).collect()}
    assert {v: found.get(v, v) for v in values} == expected


def test_one_of_each_group_stays(odd_docs, no_docs):
    assert deduplicate_near(odd_docs).where("text like '%QUICK%'").count() == 0
    assert deduplicate_near(odd_docs).columns == odd_docs.columns
    assert near_duplicates(no_docs).count() == 0
