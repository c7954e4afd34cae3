import random

from boardtrend.llm.toxicity import classify, remove_toxic


def made_up(spark):
    """Made-up texts: "blip" marks the first category, and the second needs "blip" and "blop"."""
    chance = random.Random(5)
    rows, labels = [], []
    for doc_id in range(900):
        rude, threat = chance.random() < 0.4, False
        words = chance.choices([f"w{i}" for i in range(300)], k=30)
        if rude:
            words[3] = "Blip!"
            threat = chance.random() < 0.5
            words[9] = "blop" if threat else "w1"
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(rude), int(threat)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, rude int, threat int")


def test_held_out_accuracy(spark):
    docs, labels = made_up(spark)
    truth = {row["doc_id"]: row for row in labels.collect()}
    found = classify(docs, labels.where("doc_id % 3 != 0"), ("rude", "threat")).where("doc_id % 3 = 0").collect()
    assert sum((row["chance_rude"] > 0.5) == truth[row["doc_id"]]["rude"] for row in found) / len(found) > 0.95
    assert sum(row["rejected"] == truth[row["doc_id"]]["threat"] for row in found) / len(found) > 0.95


def test_odd_and_empty_tables(odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "1 as quality", "cast(text = 'word' as int) as toxic", "text")
    assert classify(odd_docs, labels).count() == odd_docs.count()
    assert classify(odd_docs, labels.limit(0)).where("not rejected").count() == odd_docs.count()
    assert classify(no_docs, labels).count() == 0
    assert remove_toxic(odd_docs, labels).columns == odd_docs.columns
