"""Jobs over stored page captures: row extraction and per-layout record runs.

Usable captures are filtered (status, time, known source) and de-duplicated
before any HTML is parsed, so every page is parsed once.  Parsing happens in
one ``mapInArrow`` stage that replaces each page's HTML by its parsed rows;
everything after it is JVM-side.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardtrend.functions.text import is_total_row, parse_count, strip_cells
from boardtrend.operators import records as R
from boardtrend.plans.operations import capture_status, usable_captures
from boardtrend.plans.records import persist_records
from boardtrend.session import input_path, once, prepare, stored
from boardtrend.sources import html as H
from boardtrend.sources import sinks
from boardtrend.sources.tables import read_captures, read_pages, read_profiles, read_row_cells

# Python workers receive the parser by value, so they need not import this package.
cloudpickle.register_pickle_by_value(H)


def parse_pages(pages: DataFrame, html_column: str = "html", phrase_column: str = "heading_phrase") -> DataFrame:
    """Replace the HTML column by the parsed page (rows, header count, heading table)."""
    kept = [f for f in pages.schema.fields if f.name not in (html_column, phrase_column)]
    schema = T.StructType(kept + T._parse_datatype_string(H.PARSE_DDL).fields)

    def run(batches):
        return H.parse_batches(batches, html_column, phrase_column)

    return pages.mapInArrow(run, schema)


def parsed_captures(spark: SparkSession, base_dir: str, layouts: list[str] | None = None) -> DataFrame:
    """Usable captures of profiled sources, parsed once each, with routing columns."""
    profiles = read_profiles(spark, base_dir)
    caps = usable_captures(read_captures(spark, base_dir), profiles,
                           ["capture_id", "source_id", "captured_at", "html"])
    routed = caps.join(R.profiles_for(profiles, layouts), "source_id")
    return parse_pages(routed)


def body_rows(parsed: DataFrame) -> DataFrame:
    """Table-body rows of parsed pages, numbered in document order per capture."""
    rows = parsed.select("*", F.explode("rows").alias("_r")).where(F.col("_r.section") == "tbody")
    return rows.select(
        *[c for c in parsed.columns if c not in ("rows",)],
        F.col("_r.table_idx").alias("table_idx"),
        F.col("_r.body_idx").alias("row_idx"),
        F.col("_r.cells").alias("cells"),
    )


def heading_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the table that follows the first matching section heading."""
    rows = parsed.where(F.col("heading_table").isNotNull()).select(
        "*", F.explode("rows").alias("_r")
    ).where(F.col("_r.table_idx") == F.col("heading_table"))
    return rows.select(
        *[c for c in parsed.columns if c not in ("rows",)],
        F.col("_r.table_row").alias("row_idx"),
        F.col("_r.cells").alias("cells"),
    )


def extract_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable capture's table-body rows as lists of rendered cell texts."""
    prepare(spark)
    return body_rows(parsed_captures(spark, base_dir)).select(
        "capture_id", "source_id", "captured_at", "table_idx", "row_idx", "cells"
    )


def header_cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header cells (``th`` in a table's ``thead``) of every fetched page."""
    prepare(spark)
    caps = read_captures(spark, base_dir).where(
        (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")
    ).select("capture_id", "source_id", "html").transform(once, "capture_id")
    return parse_pages(caps).select("capture_id", "source_id", "header_count")


def heading_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of the table under the first matching heading of heading boards."""
    prepare(spark)
    parsed = parsed_captures(spark, base_dir, ["heading"]).transform(stored)
    missing = parsed.where(~F.col("heading_found")).select(
        "capture_id", "source_id", F.lit(None).cast("int").alias("row_idx"),
        F.lit(None).cast("array<string>").alias("cells"), F.lit("no_rows").alias("reason"),
    )
    sinks.append_new_keys(spark, missing, input_path(spark, base_dir, "rejects"), ["capture_id", "row_idx", "reason"])
    return heading_rows(parsed).select("capture_id", "source_id", "row_idx", "cells")


def total_differences(rows: DataFrame) -> DataFrame:
    """Each table's own total rows beside the applicants summed over its other body rows.

    ``rows`` are table rows of any sources with their layout, table_idx and
    row_idx.  Applicants stand before the ratio, except in rows that merged
    cells shorten so far that they end with the applicants.
    """
    cells = F.size("cells")
    last, before_last = F.get("cells", cells - 1), F.get("cells", cells - 2)
    short = ((cells == 2) & F.col("layout").isin("track", "division")) | ((cells == 3) & (F.col("layout") == "track"))
    total = is_total_row(F.get("cells", F.lit(0)))
    table = Window.partitionBy("capture_id", "table_idx")
    read = rows.where(F.col("section") != "thead").withColumn("cells", strip_cells("cells")).where(cells >= 2).select(
        "capture_id", "source_id", "table_idx", "row_idx", total.alias("_total"),
        parse_count(F.when(cells == 2, last).otherwise(before_last)).alias("shown"),
        F.when((F.col("section") == "tbody") & ~total, parse_count(F.when(short, last).otherwise(before_last))).alias("_own"),
    )
    summed = F.coalesce(F.sum("_own").over(table), F.lit(0)).alias("summed")
    totals = read.select("*", summed).where("_total")
    return totals.select(
        "capture_id", "table_idx", F.row_number().over(table.orderBy("row_idx")).alias("total_no"), "source_id",
        "shown", "summed", (F.col("shown") - F.col("summed")).alias("difference"),
    )


def page_total_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows of every board, in stored pages and the row feed, that show rows lost or misread."""
    prepare(spark)
    columns = ["capture_id", "source_id", "layout", "table_idx", "row_idx", "section", "cells"]
    feed = R.route_row_cells(read_row_cells(spark, base_dir), read_profiles(spark, base_dir)).select(*columns)
    rows = parsed_captures(spark, base_dir).select("capture_id", "source_id", "layout", F.inline("rows"))
    return total_differences(feed.unionByName(rows.withColumn("row_idx", F.col("table_row")).select(*columns)))


def pages_no_table_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body-row counts of raw web pages; pages without rows are flagged."""
    prepare(spark)
    pages = read_pages(spark, base_dir).select("page_id", "html").transform(once, "page_id")
    parsed = parse_pages(pages)
    n = F.size(F.filter("rows", lambda r: r["section"] == "tbody")).cast("int")
    return parsed.select("page_id", n.alias("body_rows")).withColumn(
        "reason", F.when(F.col("body_rows") == 0, F.lit("no_rows"))
    )


def page_records(spark: SparkSession, base_dir: str, layout: str) -> DataFrame:
    """The per-source script of one layout, run for all its sources at once.

    Stored pages become records that are appended to history; captures that
    are not usable go to quarantine and captures without records to rejects.
    """
    prepare(spark)
    profiles = read_profiles(spark, base_dir)
    captures = read_captures(spark, base_dir)
    status = capture_status(captures, profiles).join(
        R.profiles_for(profiles, [layout]).select("source_id"), "source_id", "left_semi"
    )
    sinks.append_new_keys(spark, status.where(F.col("status") != "ok"), input_path(spark, base_dir, "quarantine"),
                          ["capture_id"])
    parsed = parsed_captures(spark, base_dir, [layout]).transform(stored)
    rows = heading_rows(parsed) if layout == "heading" else body_rows(parsed)
    rows = rows.where(F.size("cells") > 0)
    records, width = R.build(rows)
    rejects = width.unionByName(R.no_row_rejects(parsed, records))
    return R.layout_output(persist_records(spark, base_dir, records, rejects), layout)


def standard_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard boards from stored pages to history."""
    return page_records(spark, base_dir, "standard")


def practical_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Practical boards from stored pages to history."""
    return page_records(spark, base_dir, "practical")


def track_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track boards from stored pages to history."""
    return page_records(spark, base_dir, "track")


def division_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Division boards from stored pages to history."""
    return page_records(spark, base_dir, "division")


def heading_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heading boards from stored pages to history."""
    return page_records(spark, base_dir, "heading")


def keyword_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword boards from stored pages to history."""
    return page_records(spark, base_dir, "keyword")
