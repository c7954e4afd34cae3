"""Declared schemas and readers for the stored tables.

Every reader enforces its schema, so a file written with a drifting schema
fails loudly instead of changing types downstream.  Readers select only the
columns a job asks for, which lets Parquet prune the rest (the HTML column of
``captures`` in particular is the bulk of the bytes).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("label_columns", T.ArrayType(T.StringType())),
        T.StructField("heading_phrase", T.StringType()),
        T.StructField("constant_college", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("legacy", T.BooleanType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("interval_minutes", T.IntegerType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("opens_at", T.TimestampType()),
        T.StructField("closes_at", T.TimestampType()),
    ]
)

CAPTURES_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

ROW_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("section", T.StringType()),
        T.StructField("heading", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

# One saved record of one capture: the long, append-only history.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("row_order", T.LongType()),
        T.StructField("track", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("college", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("quota", T.StringType()),
        T.StructField("applicants", T.StringType()),
        T.StructField("ratio", T.StringType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# Fixed columns of a previous season's workbook; every other column is a
# run column whose name carries its time, so that part is read as found.
LEGACY_KEY_COLUMNS = ["source_id", "sheet_row", "track", "college", "unit"]

SCHEMAS = {
    "source_profiles": PROFILES_SCHEMA,
    "captures": CAPTURES_SCHEMA,
    "row_cells": ROW_CELLS_SCHEMA,
    "observation_history": HISTORY_SCHEMA,
    "pages": PAGES_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    path = table_path(base_dir, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "source_profiles")


def read_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "captures")


def read_row_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "row_cells")


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observation_history")


def read_legacy_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous-season workbooks: fixed key columns plus one column per run."""
    return spark.read.parquet(table_path(base_dir, "legacy_sheets"))


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pages")


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "events")
