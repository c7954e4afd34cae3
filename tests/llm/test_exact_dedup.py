import hashlib
import string

import pytest

from boardtrend.llm.exact_dedup import deduplicate_exact, exact_groups

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault((row["text"] or "").translate(LOWER), []).append(row["doc_id"])
    result = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        result += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(result, key=str)


@pytest.mark.parametrize(("table", "bucket_bytes"), [("documents", 64 << 20), ("documents", 40_000), ("odd_docs", 300)])
def test_groups_equal_brute_force(request, table, bucket_bytes):
    """Also with buckets so small that they are split again, and single texts are dealt out."""
    docs = request.getfixturevalue(table)
    assert sorted(map(tuple, exact_groups(docs, bucket_bytes).collect()), key=str) == expected(docs.select("doc_id", "text").collect())


def test_one_copy_stays(odd_docs, no_docs):
    left = deduplicate_exact(odd_docs)
    assert left.columns == odd_docs.columns
    assert {row["doc_id"] for row in left.where("lower(text) = 'same'").collect()} == {11, None}
    assert exact_groups(no_docs).count() == 0
