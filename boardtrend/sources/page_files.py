"""Captured pages stored as files: one ``.html`` file per capture, in folders named by source and time.

    <folder>/source_id=<source>/captured_at=<yyyy-MM-ddTHH:mm:ss.SSSSSS, UTC>/<capture_id>.html

Names are percent-encoded, so a source may have any characters in its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """capture_id, source_id, captured_at and html (the file's bytes) of every stored page."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").option("recursiveFileLookup", True).load(folder)
    name = r"source_id=([^/]*)/captured_at=([^/]*)/([0-9]+)\.html$"
    source, time, capture = (F.regexp_extract("path", name, group) for group in (1, 2, 3))
    return files.where(F.col("path").rlike(name)).select(
        capture.cast("long").alias("capture_id"), F.url_decode(source).alias("source_id"),
        F.to_timestamp(F.url_decode(time), TIME_FORMAT).alias("captured_at"), F.col("content").alias("html"))
