"""Exact deduplication with recursively partitioned hash buckets.

Records are dealt to buckets by a hash of their text.  The sizes of all buckets
are known before any text moves: a bucket that would not fit in a task's memory
is split by a further hash, again and again, and one that holds a single text
too often is dealt out by document.  Each bucket then fits one task's
open-addressing table (a Python dict), which compares the complete content.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.llm.tables import map_batches, read_table, stored

BUCKET_BYTES = 64 << 20
ROW_BYTES = 64  # a record's share of a table besides its text


def _deal(records: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Add ``bucket`` and ``spread`` (its text also lies in other buckets); return the number of buckets."""
    spark = records.sparkSession
    keys = stored(records.select("doc_id", "hash", (F.octet_length("content") + ROW_BYTES).alias("size")), "bucket-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / bucket_bytes))

    def add(df: DataFrame) -> DataFrame:
        return df.withColumns({"bucket": F.pmod("hash", F.lit(count)).cast("int"), "spread": F.lit(False)})

    keys, records, level = add(keys), add(records), 0
    while large := (
        keys.where(~F.col("spread")).groupBy("bucket")
        .agg(F.sum("size").alias("size"), (F.min("hash") == F.max("hash")).alias("single"))
        .where(F.col("size") > 2 * bucket_bytes).collect()  # at most total / (2 * bucket_bytes) rows
    ):
        level += 1
        splits = []
        for row in large:
            parts = math.ceil(row["size"] / bucket_bytes)
            splits.append((row["bucket"], count, parts, row["single"]))
            count += parts
        splits = spark.createDataFrame(splits, "bucket int, first_part int, parts int, single boolean")

        def split(df: DataFrame, splits: DataFrame = splits, level: int = level) -> DataFrame:
            digit = F.when(F.col("single"), F.xxhash64("doc_id")).otherwise(F.xxhash64("hash", F.lit(level)))
            part = (F.col("first_part") + F.pmod(digit, F.col("parts"))).cast("int")
            return df.join(F.broadcast(splits), "bucket", "left").withColumns({
                "bucket": F.coalesce(part, "bucket"),
                "spread": F.col("spread") | F.coalesce("single", F.lit(False)),
            }).drop("first_part", "parts", "single")

        keys, records = split(keys), split(records)
    return records, count


def _group_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group one bucket's records by complete content."""
    table: dict[str, int] = {}
    digests: list[str] = []
    ids, groups, spread = [], [], []
    for batch in batches:
        texts = batch.column("content").to_pylist()
        slots = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            slot = table.setdefault(text, len(digests))
            if slot == len(digests):
                digests.append(hashlib.sha256(text.encode()).hexdigest())
            slots[i] = slot
        ids.append(batch.column("doc_id"))
        groups.append(slots)
        spread.append(batch.column("spread"))
    table.clear()
    if not ids:
        return
    rows = pa.table({"doc_id": pa.chunked_array(ids), "slot": np.concatenate(groups), "spread": pa.chunked_array(spread)})
    best = rows.group_by("slot").aggregate([("doc_id", "max"), ("slot", "count")]).sort_by("slot")
    slot = rows["slot"].to_numpy()
    result = pa.table({
        "doc_id": rows["doc_id"],
        "keep_id": best["doc_id_max"].take(slot),
        "group_size": best["slot_count"].take(slot),
        "text_sha256": pa.array(digests).take(pa.array(slot)),
        "spread": rows["spread"],
    })
    yield from result.to_batches(max_chunksize=50_000)


def exact_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Returns one row per row of ``docs``: doc_id, keep_id (the group's largest
    doc_id), group_size, kept and text_sha256 of the lower-cased text.  Null
    text counts as empty.  Rows that repeat a doc_id and text are one document:
    they are kept or dropped together.  A null doc_id is only kept in a group
    without any doc_id.  Other columns of ``docs`` are ignored.
    """
    content = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    records = docs.select("doc_id", content.alias("content")).withColumn("hash", F.xxhash64("content"))
    records, buckets = _deal(records, bucket_bytes)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    local = stored(
        records.select("doc_id", "content", "spread", "bucket").repartitionById(buckets, F.col("bucket"))
        .select("doc_id", "content", "spread")
        .transform(map_batches, _group_bucket, f"doc_id {id_type}, keep_id {id_type}, group_size long, text_sha256 string, spread boolean"),
        "bucket-groups",
    )
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    parts = local.where("spread").select("doc_id", "text_sha256")
    merged = parts.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = local.where(~F.col("spread")).select(columns).unionByName(parts.join(merged, "text_sha256").select(columns))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def deduplicate_exact(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a larger doc_id has too."""
    dropped = exact_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact groups over the whole ``documents`` table."""
    return exact_groups(read_table(spark, base_dir, "documents"))
