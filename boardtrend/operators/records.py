"""From table rows to records and rejects, for any mix of layouts.

Rows arrive either from the upstream ``row_cells`` feed or from the HTML
extractor.  Each source is routed to its profile by an exact ``source_id``
join; the profile table has one row per source, so Spark broadcasts it when
its measured size is under the broadcast threshold and falls back to a
shuffle join otherwise.  Every later step is a window or aggregate keyed by
``capture_id``, so one hash exchange on ``capture_id`` serves them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardtrend.functions.text import strip_cells
from boardtrend.operators import layouts as L
from boardtrend.operators.rules import LAYOUT_RULES, Rule, apply_rules, layouts_reading
from boardtrend.session import once, stored

PROFILE_COLUMNS = ["source_id", "layout", "legacy", "keywords", "constant_college", "heading_phrase"]


def profiles_for(profiles: DataFrame, layouts: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """The routing columns of the profiles, optionally restricted to some layouts."""
    p = profiles.select(*PROFILE_COLUMNS, *[c for c in profiles.columns if c == "replaces"])
    if layouts is not None:
        p = p.where(F.col("layout").isin(list(layouts)))
    return p


def route_row_cells(row_cells: DataFrame, profiles: DataFrame,
                    layouts: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Attach each row to its source's profile, one row per (capture_id, row_idx).

    Rows whose ``source_id`` equals no profile exactly are not routed.  The
    frame is hash-partitioned by ``capture_id``; replayed copies of a row are
    dropped inside those partitions, so no second exchange is needed.
    """
    rc = row_cells.select("capture_id", "source_id", "captured_at", "table_idx", "row_idx",
                          "section", "heading", "cells")
    routed = rc.join(profiles_for(profiles, layouts), "source_id")
    return once(routed, "capture_id", "row_idx")


def readable_rows(routed: DataFrame, rules: list[Rule] = LAYOUT_RULES) -> DataFrame:
    """The rows each layout reads, with stripped cells, empty rows removed.

    Heading boards read every row of the first table whose section heading
    contains the profile's phrase; other boards read every table-body row.
    """
    chosen = F.min(
        F.when(F.col("heading").contains(F.col("heading_phrase")), F.col("table_idx"))
    ).over(Window.partitionBy("capture_id"))
    keep = F.when(layouts_reading(rules, "heading"), F.col("table_idx") == F.col("_chosen")).otherwise(
        F.col("section") == "tbody"
    )
    return (
        routed.withColumn("_chosen", chosen)
        .where(F.coalesce(keep, F.lit(False)))
        .withColumn("cells", strip_cells("cells"))
        .where(F.size("cells") > 0)
        .drop("_chosen")
    )


def build(rows: DataFrame, rules: list[Rule] = LAYOUT_RULES) -> tuple[DataFrame, DataFrame]:
    """Records and width rejects from readable rows of any layouts.

    The rows are read and normalised once, into a work table; both results come
    from there.  Returns ``(records, width_rejects)``.  Records carry every record
    field; fields a layout lacks are NULL.
    """
    normalized = stored(apply_rules(L.select_rows(rows, rules), rules))
    return L.number_records(normalized, keep=["layout"]), L.width_rejects(normalized, rules)


def no_row_rejects(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Captures (``capture_id``, ``source_id``) that yield no record."""
    emitted = records.select("capture_id").distinct()
    return captures.select("capture_id", "source_id").distinct().join(emitted, "capture_id", "left_anti").select(
        "capture_id", "source_id", F.lit(None).cast("int").alias("row_idx"),
        F.lit(None).cast("array<string>").alias("cells"), F.lit("no_rows").alias("reason"),
    )


def records_from_row_cells(row_cells: DataFrame, profiles: DataFrame,
                           layouts: list[str] | tuple[str, ...] | None = None,
                           rules: list[Rule] = LAYOUT_RULES) -> tuple[DataFrame, DataFrame]:
    """Records and rejects (width and no_rows) from the ``row_cells`` feed."""
    routed = route_row_cells(row_cells, profiles, layouts)
    records, width = build(readable_rows(routed, rules), rules)
    captures = row_cells.join(profiles_for(profiles, layouts), "source_id")  # reads two columns only
    return records, width.unionByName(no_row_rejects(captures, records))


def layout_output(records: DataFrame, layout: str) -> DataFrame:
    """The columns a single-layout job reports."""
    return records.select(*L.layout_columns(layout))


def history_rows(records: DataFrame) -> DataFrame:
    """Records shaped as history rows (all label fields, no occurrence)."""
    return records.select(
        "capture_id", "source_id", "captured_at", "row_order", "track", "division", "college",
        "unit", "quota", "applicants", "ratio",
    )
