"""Hand-traced layout cases: each list of rows is one page, in order."""

import datetime as dt

from pyspark.sql import functions as F

from boardtrend.operators import records as R
from boardtrend.operators.rules import LAYOUT_RULES, Rule, collect_rules, rule_table
from boardtrend.plans import records as J

ROWS_SCHEMA = ("capture_id bigint, source_id string, captured_at timestamp, row_idx int, cells array<string>, "
               "layout string, legacy boolean, keywords array<string>, constant_college string")
FIELDS = {
    "standard": ["college", "unit", "quota", "applicants", "ratio"],
    "practical": ["track", "unit", "quota", "applicants", "ratio"],
    "track": ["track", "college", "unit", "quota", "applicants", "ratio"],
    "division": ["division", "college", "unit", "quota", "applicants", "ratio"],
    "keyword": ["college", "unit", "quota", "applicants", "ratio"],
}


def _build(spark, layout, rows, legacy=False, keywords=None, college=None):
    at = dt.datetime(2025, 9, 8, 10, 0, 5)
    data = [(1, "s", at, i, cells, layout, legacy, keywords, college) for i, cells in enumerate(rows)]
    df = spark.createDataFrame(data, ROWS_SCHEMA).where(F.size("cells") > 0)
    records, rejects = R.build(df)
    out = records.orderBy("row_order").collect()
    return [[r[f] for f in FIELDS[layout]] for r in out], out, rejects


def test_standard(spark):
    rows = [[], ["Early", "3", "6", "2.00 : 1"], ["Arts", "History", "10", "25", "2.50 : 1"],
            ["Music", "4", "6", "1.50 : 1"], ["7", "1.75 : 1"], ["14", "38", "2.71 : 1"], ["note"],
            ["Sci", "Math", "x", "8", "16", "2.00 : 1"], ["Music", "4", "2", "0.50 : 1"],
            ["", "Free", "1", "1", "1.00 : 1"], ["Open", "2", "2", "1.00 : 1"]]
    got, out, _ = _build(spark, "standard", rows)
    assert got == [
        ["", "Early", "3", "6", "2.00 : 1"], ["Arts", "History", "10", "25", "2.50 : 1"],
        ["Arts", "Music", "4", "6", "1.50 : 1"], ["Arts", "History", "10", "7", "1.75 : 1"],
        ["Arts", "14", "14", "38", "2.71 : 1"], ["Arts", "History", "10", "", "note"],
        ["Arts", "Sci", "8", "16", "2.00 : 1"], ["Arts", "Music", "4", "2", "0.50 : 1"],
        ["", "Free", "1", "1", "1.00 : 1"], ["", "Open", "2", "2", "1.00 : 1"],
    ]
    assert [r["row_order"] for r in out] == list(range(10))
    assert out[7]["occurrence"] == 2 and out[2]["occurrence"] == 1


def test_practical(spark):
    rows = [["Talent", "Design", "Drawing", "5", "50", "10.00 : 1"], ["9", "1.80 : 1"],
            ["Essay", "Law", "4", "8", "2.00 : 1"], ["Dance", "2", "6", "3.00 : 1"]]
    got, _, _ = _build(spark, "practical", rows)
    assert got == [
        ["Talent", "Design (실기: Drawing)", "5", "50", "10.00 : 1"],
        ["Talent", "Design (실기: Drawing)", "5", "9", "1.80 : 1"],
        ["Essay", "Law", "4", "8", "2.00 : 1"], ["Essay", "Dance", "2", "6", "3.00 : 1"],
    ]


def test_track(spark):
    rows = [["T1", "Arts", "History", "10", "25", "2.50 : 1"], ["Sci", "Math", "8", "16", "2.00 : 1"],
            ["Physics", "4", "6", "1.50 : 1"], ["Chem", "9"], ["Bio", "Life", "3"], ["note"]]
    got, _, _ = _build(spark, "track", rows)
    assert got == [
        ["T1", "Arts", "History", "10", "25", "2.50 : 1"], ["T1", "Sci", "Math", "8", "16", "2.00 : 1"],
        ["T1", "Arts", "Physics", "4", "6", "1.50 : 1"], ["T1", "Arts", "Chem", "10", "9", ""],
        ["T1", "Life", "Bio", "10", "3", ""], ["T1", "Arts", "History", "10", "", "note"],
    ]


def test_division(spark):
    rows = [["S1", "Arts", "History", "10", "25", "2.50 : 1"], ["Sci", "Math", "8", "16", "2.00 : 1"],
            ["Physics", "4", "6", "1.50 : 1"], ["Chem", "9"], ["Bio", "Life", "3"], ["note"]]
    got, _, _ = _build(spark, "division", rows)
    assert got == [
        ["S1", "Arts", "History", "10", "25", "2.50 : 1"], ["S1", "Sci", "Math", "8", "16", "2.00 : 1"],
        ["S1", "Arts", "Physics", "4", "6", "1.50 : 1"], ["S1", "Arts", "Chem", "10", "9", "2.50 : 1"],
        ["S1", "Arts", "Bio", "Bio", "Life", "3"], ["S1", "Arts", "History", "10", "", "note"],
    ]


KEYWORD_ROWS = [["Med", "의예과", "10", "200", "20.00 : 1"], ["Arts", "사학과", "5", "10", "2.00 : 1"],
                ["약학과", "6", "60", "10.00 : 1"], ["Dent", "치의예과", "4", "40", "10.00 : 1"],
                ["Pharm", "약학부", "3", "30", "10.00 : 1"], ["Pharm", "약학과", "2", "30", "15.00 : 1"],
                ["Total", "370"]]


def _units(got):
    return [g[1] for g in got]


def test_keyword_filters_and_legacy(spark):
    first = ["의예과", "약학과", "수의예과"]
    second = ["의예과", "약학부"]
    got, _, rej = _build(spark, "keyword", KEYWORD_ROWS, keywords=first)
    assert _units(got) == ["의예과", "치의예과", "약학과"]
    assert [r["row_idx"] for r in rej.collect()] == [6]
    got, _, _ = _build(spark, "keyword", KEYWORD_ROWS, keywords=second)
    assert _units(got) == ["의예과", "치의예과", "약학부"]
    got, out, rej = _build(spark, "keyword", KEYWORD_ROWS, legacy=True, keywords=first)
    assert _units(got) == ["의예과", "의예과", "치의예과", "치의예과", "약학과", "약학과", "약학과"]
    assert [r["occurrence"] for r in out] == [1, 2, 1, 2, 1, 2, 3]
    assert rej.count() == 0


def test_layouts_without_rules_make_no_records(spark):
    got, out, rejects = _build(spark, "standard", [["a", "b", "1", "2", "2.00 : 1"]])
    assert len(out) == 1
    rows = out[0].asDict() | {"row_idx": 0, "cells": ["a", "b", "1", "2", "2.00 : 1"], "layout": "round", "legacy": None, "keywords": None, "constant_college": None}
    records, rejects = R.build(spark.createDataFrame([tuple(rows[f.split()[0]] for f in ROWS_SCHEMA.split(", "))], ROWS_SCHEMA))
    assert records.count() == rejects.count() == 0


ROWS = [["T", "Arts", "History", "10", "25", "2.50 : 1"], ["Music", "4", "6", "1.50 : 1"], ["Sci", "Math", "8", "16", "2.00 : 1"],
        ["Chem", "9"], ["Bio", "", "3"], ["Zoo", "7"], ["note"], ["a", "b", "c", "d", "e", "f", "g"]]


def _row_feed(layout, rows, **profile):
    profile = {"source_id": "s", "layout": layout, "legacy": False} | profile
    return {"source_profiles": [profile], "row_cells": [
        {"capture_id": 1, "source_id": "s", "captured_at": dt.datetime(2026, 9, 8), "table_idx": 0, "row_idx": i, "section": "tbody", "cells": cells}
        for i, cells in enumerate(rows)]}


def test_merged_labels_come_from_the_nearest_row_that_shows_them(spark, folder):
    got = J.rule_table_records(spark, base := folder(**_row_feed("division", ROWS))).orderBy("row_order").collect()
    assert [tuple(row)[4:] for row in got] == [
        (None, "T", "Arts", "History", "10", "25", "2.50 : 1"), (None, "T", "Arts", "Music", "4", "6", "1.50 : 1"),
        (None, "T", "Sci", "Math", "8", "16", "2.00 : 1"), (None, "T", "Sci", "Chem", "8", "9", "2.00 : 1"),
        (None, "T", "", "Bio", "8", "3", "2.00 : 1"), (None, "T", "", "Zoo", "8", "7", "2.00 : 1"),
    ]
    rejects = spark.read.parquet(J.rejects_path(spark, base)).orderBy("row_idx").collect()
    assert [(row["row_idx"], row["reason"]) for row in rejects] == [(6, "width"), (7, "width")]


def test_a_new_board_needs_rules_only(spark, folder):
    """A made-up board that shows the ratio first and puts campus and unit together."""
    rules = [Rule("round", 4, 4, {"ratio": 0, "applicants": 3}, saved=["unit"], texts={"unit": "{1}/{2}"}), Rule("round", 2, None, {"ratio": 0, "applicants": -1}, ["unit"])]
    base = folder(**_row_feed("round", [["1.5", "x"], ["2.0", "Seoul", "Law", "8"], ["3.0", "9"], ["only"]]))
    assert J.rule_table_records(spark, base).count() == 0
    rule_table(spark, rules).write.parquet(f"{base}/layout_rules.parquet")
    got = J.rule_table_records(spark, base).orderBy("row_order").collect()
    assert [(row["unit"], row["applicants"], row["ratio"], row["college"]) for row in got] == [
        ("", "x", "1.5", None), ("Seoul/Law", "8", "2.0", None), ("Seoul/Law", "9", "3.0", None)]


def test_rules_survive_their_table(spark):
    assert collect_rules(rule_table(spark)) == LAYOUT_RULES
