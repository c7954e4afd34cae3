import random

import numpy as np

from boardtrend.llm.decontamination import align, find_contamination, remove_contaminated


def test_finds_edited_copies_and_leaves_others(spark):
    chance = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    items = [chance.sample(words, 30) for _ in range(12)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(90, None), (91, "two words"), (0, " ".join(items[0]))], "item_id long, text string")
    rows, expected = [], set()
    for doc_id in range(60):
        text = chance.choices(words, k=200)
        item = doc_id % 12
        edited = list(items[item])
        for place in chance.sample(range(8, 30), doc_id // 12 * 2):  # 0 to 8 changed words, the last too many
            edited[place] = "other"
        if doc_id < 59:
            text[70:70] = edited
            if doc_id // 12 * 2 <= 6:
                expected.add((doc_id, item))
        rows.append((doc_id, " ".join(text).upper().replace(" W1", ", W1")))
    rows += [(100, None), (101, ""), (102, " ".join(items[3][:15])), (None, " ".join(items[4]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as similarity")
    expected.add((None, 4))
    for block_bytes in (1 << 20, 900):
        found = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert len(found) == len(expected) and {(r["doc_id"], r["item_id"]) for r in found} == expected
        assert all((r["first_word"], r["last_word"]) == (70, 99) for r in found if r["doc_id"] is not None and r["doc_id"] < 12)
    left = remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.where("doc_id < 48").count() == 0
    assert left.where("doc_id >= 48").count() == 15


def test_finds_what_full_alignment_finds(spark):
    """Made-up items of every length, edited evenly or at random, among common words."""
    chance = random.Random(6)
    common = [f"w{i}" for i in range(60)]
    items = [chance.choices(common, k=n) for n in [*range(5, 41), 100, 101]]
    texts = []
    for item in items:
        for edits in range(4):
            copy, spare = list(item), len(item) - -(-4 * len(item) // 5)
            places = [i * len(item) // spare for i in range(spare)] if edits == 0 and spare else chance.sample(range(len(item)), spare + (edits == 3))
            for place in sorted(places, reverse=True):
                copy[place : place + 1] = [] if edits == 2 else ["other"]
            texts.append(" ".join(chance.choices(common, k=40) + copy + chance.choices(common, k=40)))

    def codes(text):
        return np.array([hash(word) for word in text], np.int64)

    expected = {(doc, item) for doc, text in enumerate(texts) for item, words in enumerate(items)
                if align(codes(words), codes(text.split()))[0] >= 0.8 * len(words)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in find_contamination(docs, benchmark).collect()}
    planted = {(doc, doc // 4) for doc in range(len(texts)) if doc % 4 < 3}
    assert planted <= found <= expected
    assert len([pair for pair in expected - found if len(items[pair[1]]) >= 16]) == 0


def test_empty_tables(odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id as item_id", "text")
    assert find_contamination(no_docs, items).count() == 0
    assert find_contamination(odd_docs, items.limit(0)).count() == 0
    assert find_contamination(odd_docs, items.where("item_id = 4")).count() == 2
