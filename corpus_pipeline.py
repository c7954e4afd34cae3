"""From raw documents to packed training sequences.

Each stage takes what the one before kept.  Between stages the documents are
written to the shared folder, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardtrend.llm.decontamination import remove_contaminated
from boardtrend.llm.exact_dedup import deduplicate_exact
from boardtrend.llm.packing import pack
from boardtrend.llm.simhash import deduplicate_near
from boardtrend.llm.tables import read_table, stored
from boardtrend.llm.toxicity import remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the toxicity chain rejects."""
    return remove_toxic(docs, read_table(spark, base_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return deduplicate_exact(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return deduplicate_near(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return remove_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the pieces of the packed sequences."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
