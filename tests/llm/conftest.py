import pytest

ODD_TEXTS = [
    None, "", " \t\n ", "word", "The quick brown fox jumps over the lazy dog and runs far away into the deep dark woods at night",
    "the QUICK brown fox jumps over the lazy dog and runs far away into the deep dark woods at night",
    "Été à la plage 　, ça va? " * 40, "x" * 5000, "a b " * 6000, "same", "same", "SAME", "İstanbul ÀÉ z\u0001z",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated, very long and non-ASCII texts, a null doc_id, and columns with names the jobs use."""
    rows = [(i, text, None if i % 3 else "en", i) for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "same", "en", 0), (3, "word", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, `hash` long").selectExpr(
        "*", "`hash` as fingerprint", "'x' as kept", "1 as size", "'y' as word", "2 as path", "3 as bucket", "4 as shard",
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")
