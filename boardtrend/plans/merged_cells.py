"""Boards read by the spans that their cells declare, beside the records that cell counts give.

Rules by cell count guess which labels a short row left out.  A page that keeps its
row spans says so itself: each cell covers the rows it spans, so every row of the
table grid is complete.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardtrend.functions.text import strip_cells
from boardtrend.operators.rules import LAYOUT_RULES, RECORD_FIELDS, Rule, apply_rules
from boardtrend.sources import html as H

# Python workers receive the parser by value, so they need not import this package.
cloudpickle.register_pickle_by_value(H)


def grid_rows(pages: DataFrame) -> DataFrame:
    """Table-body rows of pages with column ``html``: row_idx, own cells, and grid, the texts of all columns."""
    kept = [f for f in pages.schema.fields if f.name != "html"]
    return pages.mapInArrow(H.parse_grids, T.StructType(kept + T._parse_datatype_string(H.GRID_DDL).fields))


def spanned_records(pages: DataFrame, rules: list[Rule] = LAYOUT_RULES) -> DataFrame:
    """Every body row's record as its page's spans give it (``spans``) and as its layout's rules do (``ruled``).

    ``pages`` have capture_id, source_id, captured_at, html and their profile's layout,
    legacy and constant_college.  The layout's widest rule names the grid's columns.
    ``ruled`` is null where the rules make no record.
    """
    rows = grid_rows(pages).withColumn("cells", strip_cells("cells")).where(F.size("cells") > 0)
    columns = {name: F.lit(None).cast("string") for name in RECORD_FIELDS}
    for layout in sorted({rule.layout for rule in rules}):
        widest = max((rule for rule in rules if rule.layout == layout), key=lambda rule: rule.most or rule.least)
        for name, place in widest.cells.items():
            columns[name] = F.when(F.col("layout") == layout, F.get("grid", F.lit(place))).otherwise(columns[name])
    order = F.row_number().over(Window.partitionBy("capture_id").orderBy("row_idx")) - 1
    return apply_rules(rows, rules).select(
        "capture_id", "source_id", order.cast("long").alias("row_order"),
        F.struct(*[value.alias(name) for name, value in columns.items()]).alias("spans"), F.get("emit", F.lit(0)).alias("ruled"))


def wrong_colleges(records: DataFrame) -> DataFrame:
    """Rows of ``spanned_records`` to which the rules give another college than their page."""
    return records.where(~F.col("spans.college").eqNullSafe(F.col("ruled.college"))).select(
        "capture_id", "row_order", "source_id", F.col("spans.college").alias("span_college"), F.col("ruled.college").alias("rule_college"))
