"""Record jobs over the upstream row feed (``row_cells``).

Each job rebuilds the records of one layout's sources, appends captures the
history does not hold yet, writes its rejects next to the history and
returns the records it built.  ``profile_routed_records`` does the same for
all layouts in one pass, so every capture's rows are read once.

All jobs take the folder that holds the input tables and write their work
tables below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.operators import records as R
from boardtrend.operators.rules import LAYOUT_RULES, RULES_SCHEMA, Rule, collect_rules
from boardtrend.session import input_path, prepare, stored
from boardtrend.sources import sinks
from boardtrend.sources.tables import read_history, read_profiles, read_row_cells, table_path

REJECT_KEYS = ["capture_id", "row_idx", "reason"]


def history_path(spark: SparkSession, base_dir: str) -> str:
    """The history table that the record jobs over ``base_dir`` append to."""
    return input_path(spark, base_dir, "history")


def rejects_path(spark: SparkSession, base_dir: str) -> str:
    """The rejects table, kept next to the history."""
    return input_path(spark, base_dir, "rejects")


def extended_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved history and the captures that record jobs have appended since."""
    saved, appended = read_history(spark, base_dir), sinks.try_read(spark, history_path(spark, base_dir))
    return saved if appended is None else saved.unionByName(appended.select(*saved.columns))


def persist_records(spark: SparkSession, base_dir: str, records: DataFrame, rejects: DataFrame) -> DataFrame:
    """Materialise records once, append them to history and store the rejects.

    The records are written to a work table first, so the history append, the
    rejects and the returned frame reuse one computation.
    """
    records = records.transform(stored)
    sinks.append_new_captures(spark, R.history_rows(records), history_path(spark, base_dir),
                              read_history(spark, base_dir))
    sinks.append_new_keys(spark, rejects, rejects_path(spark, base_dir), REJECT_KEYS)
    return records


def layout_records(spark: SparkSession, base_dir: str, layout: str) -> DataFrame:
    """Records of every capture of ``layout`` sources in the row feed."""
    prepare(spark)
    records, rejects = R.records_from_row_cells(
        read_row_cells(spark, base_dir), read_profiles(spark, base_dir), [layout]
    )
    return R.layout_output(persist_records(spark, base_dir, records, rejects), layout)


def standard_layout_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard boards: college, unit, quota, applicants, ratio with carried college."""
    return layout_records(spark, base_dir, "standard")


def practical_layout_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Practical boards: the exam subject is folded into the unit label."""
    return layout_records(spark, base_dir, "practical")


def track_layout_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track boards: rows omit track, college, quota or ratio under merged cells."""
    return layout_records(spark, base_dir, "track")


def division_layout_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Division boards: units under one merged quota and ratio inherit both."""
    return layout_records(spark, base_dir, "division")


def heading_layout_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heading boards: 5-cell rows of the table under the matching section heading."""
    return layout_records(spark, base_dir, "heading")


def keyword_layout_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword boards: 5-cell rows whose unit contains one of the profile's keywords."""
    return layout_records(spark, base_dir, "keyword")


def profile_routed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of all sources in one job, each capture routed to its profile's layout.

    Returns history-shaped rows plus ``layout`` and ``occurrence``.
    """
    prepare(spark)
    records, rejects = R.records_from_row_cells(read_row_cells(spark, base_dir), read_profiles(spark, base_dir))
    records = persist_records(spark, base_dir, records, rejects)
    return records.select(*R.history_rows(records).columns, "layout", "occurrence")


def capture_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row and capture of the row feed that yields no record, with a reason.

    ``width``: a heading-board row of the chosen table or a keyword-board row
    that passed the keyword test but is not 5 cells wide and emits nothing.
    ``no_rows``: a capture for which its layout emits no record at all.
    """
    prepare(spark)
    _, rejects = R.records_from_row_cells(read_row_cells(spark, base_dir), read_profiles(spark, base_dir))
    rejects = rejects.transform(stored)
    sinks.append_new_keys(spark, rejects, rejects_path(spark, base_dir), REJECT_KEYS)
    return rejects


def layout_rules(spark: SparkSession, base_dir: str) -> list[Rule]:
    """The library's layout rules and those of the optional input table ``layout_rules``.

    A layout that the table holds takes the place of the library's own one of that name.
    """
    table = sinks.try_read(spark, table_path(base_dir, "layout_rules"), RULES_SCHEMA)
    added = [] if table is None else collect_rules(table)
    names = {rule.layout for rule in added}
    return [rule for rule in LAYOUT_RULES if rule.layout not in names] + added


def nested_labels(profiles: DataFrame) -> DataFrame:
    """Profiles in which layout ``merged`` takes the place of the two layouts with nested merged labels."""
    nested = F.col("layout").isin("track", "division")
    return profiles.withColumns({"replaces": F.col("layout"), "layout": F.when(nested, "merged").otherwise(F.col("layout"))})


def rule_table_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of all sources by layout rules kept as data; rows and captures without any go to the rejects."""
    prepare(spark)
    records, rejects = R.records_from_row_cells(
        read_row_cells(spark, base_dir), nested_labels(read_profiles(spark, base_dir)), rules=layout_rules(spark, base_dir))
    sinks.append_new_keys(spark, rejects, rejects_path(spark, base_dir), REJECT_KEYS)
    return R.history_rows(records)
