"""Saved sheets, each with time columns of its own, taken over and repaired.

Old runs stacked a block of rows on top of a sheet instead of adding a column, so one
series stands on many lines.  Repairing joins these lines again.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardtrend.functions.text import strip
from boardtrend.operators import alignment
from boardtrend.plans.trend import read_sheets, report_lines, write_reports
from boardtrend.session import prepare, stored

cloudpickle.register_pickle_by_value(alignment)

LABELS = ["track", "college", "unit"]
MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def _filled(text: Column) -> Column:
    return F.nullif(strip(text), F.lit(""))


def sheet_rows(lines: DataFrame) -> DataFrame:
    """source_id, line, labels and ratios (a map of minutes) of sheet lines, each read by its own header.

    Blanks and the label text ``nan`` are NULL, as are labels without a column;
    lines without a ratio are left out.
    """
    fields = F.map_from_entries(F.filter(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value")), lambda f: f["name"].isNotNull()))
    rows = lines.select("source_id", "line", fields.alias("_fields")).withColumn("_texts", F.transform_values("_fields", lambda name, value: _filled(value)))
    ratios = F.map_filter("_texts", lambda name, value: name.rlike(MINUTE) & value.isNotNull())
    labels = [F.nullif(F.col("_texts")[name], F.lit("nan")).alias(name) for name in LABELS]
    return rows.select("source_id", "line", *labels, ratios.alias("ratios")).where(F.size("ratios") > 0)


def join_lines(rows: DataFrame) -> DataFrame:
    """One row per series: its labels, occurrence, ratios, and first line.

    From top to bottom, a line joins the first series of its labels that has no
    ratio yet at any of its minutes.  Where every line of some labels fills a single
    minute, that is a matter of counting; only other groups are gone through.
    """
    rows = stored(rows)
    group = Window.partitionBy("source_id", *LABELS)
    rows = rows.withColumn("_minutes", F.array_sort(F.map_keys("ratios"))).withColumn("_wide", F.max(F.size("ratios")).over(group) > 1)
    counted = F.row_number().over(Window.partitionBy("source_id", *LABELS, "_minutes").orderBy("line"))
    single = rows.where(~F.col("_wide")).withColumn("occurrence", counted)
    wide = rows.where("_wide")
    groups = wide.groupBy("source_id", *LABELS).agg(F.collect_list(F.struct("line", F.col("_minutes").alias("minutes"))).alias("rows"))
    numbers = groups.select("source_id", "rows").mapInArrow(alignment.stack_groups, "source_id string, line long, occurrence int")
    placed = single.unionByName(wide.join(numbers, ["source_id", "line"]))
    return placed.groupBy("source_id", *LABELS, "occurrence").agg(
        F.map_from_entries(F.flatten(F.collect_list(F.map_entries("ratios")))).alias("ratios"), F.min("line").alias("first_line"))


def repair_sheets(spark: SparkSession, path: str, profiles: DataFrame) -> tuple[DataFrame, str]:
    """The series of all CSV sheets below ``path``, and where their repaired sheets are (table ``repaired_sheets``).

    A repaired sheet has the profile's label columns and then all minutes in order,
    and one line per series, in the order of their first lines.
    """
    prepare(spark)
    series = stored(join_lines(sheet_rows(read_sheets(spark, path))))
    lines = report_lines(series.withColumns({"quota": F.lit(None).cast("string"), "latest_row_order": F.col("first_line")}), profiles)
    return series.drop("first_line"), write_reports(lines, "repaired_sheets")
