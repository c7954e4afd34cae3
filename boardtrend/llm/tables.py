"""Reading the corpus tables, running Python code over them, and the shared folder for intermediate ones."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import boardtrend
from boardtrend.session import fresh_path

_SENT: dict[str, tempfile.TemporaryDirectory] = {}  # by application; the folders go when this process ends


def send_code(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, whose machines may not have it."""
    context = spark.sparkContext
    if context.applicationId not in _SENT:
        folder = tempfile.TemporaryDirectory(prefix="boardtrend-code-")
        home = os.path.dirname(os.path.abspath(boardtrend.__file__))
        context.addPyFile(shutil.make_archive(os.path.join(folder.name, "boardtrend"), "zip", os.path.dirname(home), "boardtrend"))
        _SENT[context.applicationId] = folder


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions that use this package."""
    send_code(df.sparkSession)
    return df.mapInArrow(function, schema)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage at a table that every executor can read, so a lost
    executor costs a re-read rather than the work that came before.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
