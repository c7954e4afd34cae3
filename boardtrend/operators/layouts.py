"""Rebuild full records from table rows shortened by merged cells.

A ratio board merges cells vertically: a college name is printed once and the
rows below it leave that cell out.  The rules of ``rules.LAYOUT_RULES`` say which
fields a row shows at each number of cells; a source's profile names its layout.
A layout without rules yields no record.

One capture (one page, a bounded number of rows) is the largest unit any task has
to hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardtrend.operators.rules import LAYOUT_RULES, Rule, layouts_reading

LAYOUTS = ("standard", "practical", "track", "division", "heading", "keyword")

# Label fields each layout fills; the rest of the record fields are NULL.
LAYOUT_LABELS = {
    "standard": ["college", "unit"],
    "practical": ["track", "unit"],
    "track": ["track", "college", "unit"],
    "division": ["division", "college", "unit"],
    "heading": ["college", "unit"],
    "keyword": ["college", "unit"],
}

# Row widths each layout expects on a healthy page.
EXPECTED_WIDTHS = {
    "standard": [4, 5],
    "keyword": [4, 5],
    "practical": [4, 5, 6],
    "track": [2, 3, 4, 5, 6],
    "division": [2, 4, 5, 6],
    "heading": [5],
}


def keyword_survives() -> Column:
    """Keyword test: rows of 3+ cells need a keyword inside their second cell."""
    hit = F.exists(F.col("keywords"), lambda k: F.get("cells", F.lit(1)).contains(k))
    return (F.size("cells") < 3) | F.coalesce(hit, F.lit(False))


def select_rows(rows: DataFrame, rules: list[Rule] = LAYOUT_RULES) -> DataFrame:
    """Drop the rows a layout never reads (the keyword test of keyword boards)."""
    return rows.where(~layouts_reading(rules, "keyword") | keyword_survives())


def number_records(normalized: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per emitted record, with ``row_order`` and ``occurrence``.

    ``row_order`` is the 0-based position among the capture's emitted
    records; ``occurrence`` counts earlier records of the capture with the
    same labels and quota, so equal-looking rows stay separate series.
    """
    keep = keep or []
    exploded = normalized.select(
        "capture_id", "source_id", "captured_at", "row_idx", *keep,
        F.posexplode("emit").alias("_copy", "_rec"),
    ).select("capture_id", "source_id", "captured_at", "row_idx", "_copy", *keep, "_rec.*")
    order = Window.partitionBy("capture_id").orderBy("row_idx", "_copy")
    numbered = exploded.withColumn("row_order", (F.row_number().over(order) - 1).cast("bigint"))
    # Division is not part of a series' identity, so it is left out here.
    same = Window.partitionBy("capture_id", "track", "college", "unit", "quota").orderBy("row_order")
    return numbered.withColumn("occurrence", F.row_number().over(same).cast("int")).drop("_copy")


def width_rejects(normalized: DataFrame, rules: list[Rule] = LAYOUT_RULES) -> DataFrame:
    """Rows that their layout reads but has no rule for, so that they make no record."""
    known = F.col("layout").isin([*{rule.layout for rule in rules}])
    return normalized.where(known & (F.size("emit") == 0)).select(
        "capture_id", "source_id", F.col("row_idx").cast("int").alias("row_idx"), "cells",
        F.lit("width").alias("reason"),
    )


def layout_columns(layout: str) -> list[str]:
    """Output columns of a single-layout record job."""
    labels = LAYOUT_LABELS[layout]
    return ["capture_id", "source_id", "captured_at", "row_order", *labels,
            "quota", "applicants", "ratio", "occurrence"]
