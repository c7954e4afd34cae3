"""Tell a board's layout from its rows, by comparing them with boards whose layout is known.

Two things give a layout away: how many rows of each number of cells a board has, and
which texts stand before the measures of its wider rows (tracks, divisions, colleges or
units).  Both are counted over all boards with a profile.  A board's own rows are taken
out of the counts before it is compared, so its profile has no say in its proposal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardtrend.functions.text import clean_text
from boardtrend.plans.pages import extract_table_rows
from boardtrend.session import prepare, stored
from boardtrend.sources.tables import read_profiles, read_row_cells

PROPOSED = ("standard", "practical", "track", "division", "heading")
MEASURES = 3  # quota, applicants and ratio end a full row
FEWEST_LABELLED = 5  # narrower rows start with a unit in every layout
SMOOTHING = 0.5  # added to every count, so that a text that a layout never had doesn't rule it out


def row_evidence(rows: DataFrame) -> DataFrame:
    """How often each board has a width, and a text in a place of rows of one width.

    Rows count once for all captures that show the same labels, so neither polling
    nor replayed captures add weight.
    """
    width = F.size("cells")
    labels = F.transform(F.slice("cells", 1, F.greatest(width - MEASURES, F.lit(0))), clean_text)
    shapes = rows.where(width > 0).select("source_id", width.alias("width"), labels.alias("labels")).distinct()
    texts = F.when(F.col("width") >= FEWEST_LABELLED, F.transform(
        "labels", lambda text, place: F.struct(F.concat_ws(":", "width", place).alias("kind"), text.alias("value")))).otherwise(F.array())
    widths = F.array(F.struct(F.lit("width").alias("kind"), F.col("width").cast("string").alias("value")))
    return shapes.select("source_id", F.inline(F.concat(widths, texts))).groupBy("source_id", "kind", "value").agg(F.count("*").alias("n"))


def propose_layouts(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """The most likely layout of every profiled source that has ``rows`` (source_id, cells).

    Keyword boards are built like standard ones and count as such.
    """
    known = F.when(F.col("layout") == "keyword", "standard").otherwise(F.col("layout"))
    evidence = stored(row_evidence(rows).join(profiles.select("source_id", "layout"), "source_id").withColumn("known", known))
    own = {layout: F.when(F.col("known") == layout, F.col("n")).otherwise(0) for layout in PROPOSED}
    having = evidence.groupBy("kind", "value").agg(*[F.sum(own[layout]).alias(f"{layout}_having") for layout in PROPOSED])
    of_kind = having.groupBy("kind").agg(
        F.count("*").alias("values"), *[F.sum(f"{layout}_having").alias(f"{layout}_all") for layout in PROPOSED])
    own_of_kind = F.sum("n").over(Window.partitionBy("source_id", "kind"))
    compared = evidence.withColumn("own_all", own_of_kind).join(having, ["kind", "value"]).join(of_kind, "kind")

    def likelihood(layout: str):
        having_it = F.col(f"{layout}_having") - own[layout]
        all_of_kind = F.col(f"{layout}_all") - F.when(F.col("known") == layout, F.col("own_all")).otherwise(0)
        return F.sum(F.col("n") * F.log((having_it + SMOOTHING) / (all_of_kind + SMOOTHING * (F.col("values") + 1))))

    scores = [F.struct(likelihood(layout).alias("score"), F.lit(layout).alias("layout")) for layout in PROPOSED]
    proposed = F.array_max(F.array(*scores))["layout"]
    found = compared.groupBy("source_id", "layout", "known").agg(proposed.alias("proposed"))
    return found.select("source_id", "layout", "proposed", F.coalesce(F.col("proposed") == F.col("known"), F.lit(False)).alias("right"))


def layout_proposal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Propose every board's layout from its stored pages and row feed, beside the one in its profile."""
    prepare(spark)
    feed = read_row_cells(spark, base_dir).where(F.col("section") == "tbody")
    rows = extract_table_rows(spark, base_dir).select("source_id", "cells").unionByName(feed.select("source_id", "cells"))
    return propose_layouts(rows, read_profiles(spark, base_dir))
