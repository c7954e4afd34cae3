"""Resharding of a table to new shard capacities with the fewest bytes moved.

The sizes of the old shards and the capacities of the new ones form a small
flow network, whose minimum-cost flow says how many bytes each old shard keeps
and where the rest goes.  Within an old shard the bytes lie in blocks, one after
the other; the flow cuts that line into stretches, so almost every block stays
or moves as a whole and only documents at a cut are looked at one by one.
"""

from __future__ import annotations

import math
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardtrend.llm.tables import read_table
from boardtrend.session import fresh_path

BLOCK_BYTES = 64 << 20
MIN_BLOCKS = 64  # of the largest shard
ROW_BYTES = 16


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old shard to each new one; bytes that change shard cost 1 each, others 0.

    Successive shortest paths.  The capacities must hold all bytes.
    """
    old, new = len(sizes), len(capacities)
    source, sink = old + new, old + new + 1
    room: list[dict[int, int]] = [{} for _ in range(old + new + 2)]
    cost: dict[tuple[int, int], int] = {}

    def edge(a: int, b: int, capacity: int, price: int) -> None:
        room[a][b], room[b][a] = capacity, 0
        cost[a, b], cost[b, a] = price, -price

    for i, size in enumerate(sizes):
        edge(source, i, size, 0)
        for j in range(new):
            edge(i, old + j, size, int(i != j))
    for j, capacity in enumerate(capacities):
        edge(old + j, sink, capacity, 0)

    left = sum(sizes)
    while left:
        distance, before, waiting = {source: 0}, {}, deque([source])
        while waiting:
            a = waiting.popleft()
            for b, free in room[a].items():
                if free and distance[a] + cost[a, b] < distance.get(b, math.inf):
                    distance[b], before[b] = distance[a] + cost[a, b], a
                    waiting.append(b)
        if sink not in before:
            raise ValueError("the new shards cannot hold all bytes")
        path = [sink]
        while path[-1] != source:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        amount = min(left, *(room[a][b] for a, b in steps))
        for a, b in steps:
            room[a][b] -= amount
            room[b][a] += amount
        left -= amount
    return {(i, j): moved for i in range(old) for j in range(new) if (moved := room[old + j][i])}


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def document_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def reshard(docs: DataFrame, old_shard: Column, shards: int, path: str) -> DataFrame:
    """Rewrite ``docs`` below ``path`` as ``shards`` shards of near equal bytes.

    ``old_shard`` is each row's present shard, an integer from 0 on (null: 0).
    Sizes are UTF-8 bytes of the text (null: none) plus 16.  A shard's bytes
    differ from an equal share by less than two documents for every stretch it
    takes in.  Returns the rewritten rows: doc_id, text, old_shard, block, size
    and shard, in folders named by shard.  Repeated rows are rows of their own.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"), document_size(F.col("text")).alias("size"))
    present = {row["old_shard"]: row["size"] for row in rows.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}
    sizes = [present.get(shard, 0) for shard in range(max(present, default=0) + 1)]
    flow = cheapest_transfers(sizes, equal_capacities(sum(sizes), shards))

    stretches, begin = [], dict.fromkeys(range(len(sizes)), 0)
    for (old, new), amount in sorted(flow.items(), key=lambda item: (item[0][0], item[0][0] != item[0][1], item[0][1])):
        stretches.append((old, new, begin[old], begin[old] + amount))
        begin[old] += amount
    stretches = spark.createDataFrame(stretches, "old_shard int, shard int, low long, high long")  # old shards + new shards rows at most

    blocks = max(MIN_BLOCKS, math.ceil(max(sizes) / BLOCK_BYTES))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks)).cast("int"))
    starts = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes")).select(
        "old_shard", "block",
        (F.sum("bytes").over(Window.partitionBy("old_shard").orderBy("block")) - F.col("bytes")).alias("block_start"),
    )
    within = Window.partitionBy("old_shard", "block").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("place", F.sum("size").over(within) - F.col("size"))
        .join(starts, ["old_shard", "block"])
        .withColumn("place", F.col("place") + F.col("block_start"))
        .join(F.broadcast(stretches), "old_shard")
        .where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
    )
    placed.select("doc_id", "text", "old_shard", "block", "size", "shard").write.partitionBy("shard").parquet(path)
    return spark.read.schema("doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", text string, old_shard int, block int, size long, shard int").parquet(path)


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    Counts of a shard's blocks come first, so no task orders a whole shard.
    """
    block = ["shard", "old_shard", "block"]
    counts = rows.groupBy(block).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("old_shard", "block")) - F.col("rows")
    number = F.row_number().over(Window.partitionBy(block).orderBy("doc_id", "size"))
    return (
        rows.withColumn("number", number)
        .join(counts.select(*block, before.alias("before")), block)
        .withColumn("slot", F.col("before") + F.col("number") - 1)
        .drop("number", "before")
    )


def resharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move the whole ``documents`` table from one shard per group of sources to 40 equal ones."""
    by_source = F.pmod(F.xxhash64("source"), F.lit(40))
    docs = reshard(read_table(spark, base_dir, "documents"), by_source, 40, fresh_path(spark, "llm", "shards"))
    thin = docs.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "old_shard", "block", "shard")
    return with_slots(thin).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )
