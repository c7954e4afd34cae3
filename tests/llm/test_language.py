import os

import numpy as np

from boardtrend.llm.language import PieceModel, document_languages, identify, train

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_sums_over_all_segmentations():
    model = PieceModel(["a", "b", "ab", "ba", "aba"], 2)
    chance = {p: model.chances[model.index.find(np.array([model._hash(p)]))[1][0]] for p in ("a", "b", "ab", "ba", "aba")}

    def total(word):
        return 1 if not word else sum((chance[word[:n]] * total(word[n:]) for n in range(1, min(3, len(word)) + 1) if word[:n] in chance), np.zeros(2))

    for counts in (None, np.array([[3.0, 0], [1, 5]])):
        if counts is not None:
            model.learn(["abab", "aab"], counts)
            chance = {p: model.chances[model.index.find(np.array([model._hash(p)]))[1][0]] for p in chance}
        assert np.allclose(np.exp(model.log_chances(["abaab", "ba", "a"])), [total("abaab"), total("ba"), total("a")])


def test_held_out_accuracy(spark, medium):
    found = document_languages(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held = [row for row in found if row["held_out"]]
    assert len(found) == 1000 and len(held) > 250
    assert sum(row["lang"] == row["lang_pred"] for row in held) / len(held) > 0.97


def test_all_of_a_long_run_is_learned(spark):
    """Made-up languages that differ only after 32 letters without a space."""
    rows = [(i, "o" * 32 + "nt"[i % 2] * 32, "xy"[i % 2]) for i in range(8)]
    languages, model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), VOCABULARY)
    asked = spark.createDataFrame([(0, "n" * 8), (1, "t" * 8)], "doc_id long, text string")
    assert {row["doc_id"]: row["lang_pred"] for row in identify(asked, languages, model).collect()} == {0: "x", 1: "y"}


def test_odd_texts(odd_docs, no_docs):
    languages, model = train(odd_docs, VOCABULARY)
    found = identify(odd_docs, languages, model).collect()
    assert {row["doc_id"] for row in found if row["lang_pred"] == "und"} == {0, 1, 2}
    assert all(0 <= row["score"] <= 1 for row in found) and len(found) == odd_docs.count()
    languages, model = train(no_docs, VOCABULARY)
    assert {row["lang_pred"] for row in identify(odd_docs, languages, model).collect()} == {"und"}
    assert identify(no_docs, languages, model).count() == 0
