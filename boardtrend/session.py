"""Spark session settings the library relies on, and its working folders."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects.  UTC makes minute labels independent of the
# machine; AQE coalesces small shuffles and splits skewed ones at run time.
# Board rows repeat so much that they take many times their shuffled size in memory,
# so a task gets a sixteenth of what Spark would give it.  Python workers get pages by
# size, as Spark would otherwise hand over 10,000 at once, however long they are.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_session(master: str | None = None, app: str = "boardtrend", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**REQUIRED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a ``local`` master, where every task runs on this machine, gets a
    fresh folder of its own when none is set; on a cluster a machine-local
    folder would be invisible to other executors, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="boardtrend-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root for a named work table."""
    return os.path.join(checkpoint_root(spark), "boardtrend", *parts)


def input_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A path for a work table of the jobs over one input folder."""
    tag = hashlib.sha1(base_dir.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "inputs", tag, *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the checkpoint root (one per call)."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def once(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with one row for each value of ``keys``, partitioned by the first key.

    Rows are dealt out before they are sorted.  Otherwise each task would first sort all
    rows of its piece of a file, which take many times their stored size in memory.
    """
    return df.repartition(keys[0]).dropDuplicates([*keys])


def stored(df: DataFrame) -> DataFrame:
    """``df``, written once to a work table of the shared folder and read from there.

    Several results can so come from one computation, each reading only the
    columns it needs, and a lost executor costs no more than reading again.
    """
    path = fresh_path(df.sparkSession, "steps", "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
