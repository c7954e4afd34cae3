import re

import pytest

from boardtrend.llm.repeats import remove_repeats


def expected(rows, window=13):
    words = {row["doc_id"]: re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "") for row in rows if row["doc_id"] is not None}
    first = {}
    for doc_id in sorted(words):
        own = words[doc_id]
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i : i + window]), doc_id)
    result = {}
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        result[doc_id] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return result


def found(docs):
    return {row["doc_id"]: tuple(row)[1:] for row in remove_repeats(docs).where("doc_id is not null").collect()}


def test_removal_equals_brute_force(documents, odd_docs):
    for docs in (documents, odd_docs):
        assert found(docs) == expected(docs.select("doc_id", "text").collect())


@pytest.mark.parametrize("partitions", [1, 7])
def test_passage_shared_by_all(spark, partitions):
    """One passage in every document, so its suffixes fill several groups."""
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(i, f"start{i} {passage} end{i} {passage if i % 5 == 0 else ''}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    result = found(docs)
    assert result[0][1] == 0
    assert all(result[i] == (42 if i % 5 == 0 else 22, 40 if i % 5 == 0 else 20, f"start{i} end{i}") for i in range(1, 3000))


def test_empty_and_unnamed(no_docs, odd_docs):
    assert remove_repeats(no_docs).count() == 0
    assert remove_repeats(odd_docs).where("doc_id is null and n_removed = 0 and text = 'same'").count() == 1
