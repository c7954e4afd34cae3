"""Layout rules as data: which cell of a row feeds which field, at each number of cells.

A board merges cells vertically, so the number of cells in a row says which
fields it shows.  One rule states that for one range of widths: the cell of
every field it shows, the fields it takes from rows above, and the fields it
leaves for rows below.  ``compile_rules`` turns any number of rules into Column
expressions over one window per capture, so a new board needs new rules and no
new code.

Columns of a rule table (``RULES_SCHEMA``):

* layout: the layout it belongs to; ``replaces``: only for sources whose profile
  names that layout though ``layout`` is used in its place; null: all.
* legacy: only for profiles with that flag; null: all.
* reads: the rows that the layout reads: ``body`` (rows of table bodies),
  ``heading`` (the table under the profile's heading) or ``keyword`` (rows of table
  bodies with a keyword of the profile in their second cell).
* least, most: the widths it holds for; a null ``most`` has no limit.  The narrowest
  range that fits counts.
* cells: the 0-based cell of each field, from the end if negative.
* texts: fields put together from several cells; ``{1}`` stands for cell 1 and
  ``{constant_college}`` for the profile's college.
* carried: fields taken from the latest row above that left them, else ``""``.
* saved: shown fields that the row leaves for rows below.
* copies: how often the record is written.
* below: write a record only below a row that left its unit.

Fields that other rules of the layout have are ``""``; all others are null.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD_FIELDS = ("track", "division", "college", "unit", "quota", "applicants", "ratio")
RECORDS_TYPE = "array<struct<" + ",".join(f"{name}:string" for name in RECORD_FIELDS) + ">>"
RULES_SCHEMA = (
    "layout string, least int, most int, cells map<string,int>, carried array<string>, saved array<string>, "
    "texts map<string,string>, reads string, replaces string, legacy boolean, copies int, below boolean"
)


@dataclass(frozen=True)
class Rule:
    layout: str
    least: int
    most: int | None
    cells: dict[str, int]
    carried: list[str] = field(default_factory=list)
    saved: list[str] = field(default_factory=list)
    texts: dict[str, str] = field(default_factory=dict)
    reads: str = "body"
    replaces: str | None = None
    legacy: bool | None = None
    copies: int = 1
    below: bool = False

    @property
    def fields(self) -> set[str]:
        return {*self.cells, *self.texts, *self.carried}


def _shown(*fields: str) -> dict[str, int]:
    """Fields of successive cells from the left."""
    return {name: place for place, name in enumerate(fields) if name}


def _from_the_right(layout: str, *labels: str) -> list[Rule]:
    """Other widths: ratio, applicants and quota are the last cells, the unit the first."""
    return [
        Rule(layout, 1, 1, {"ratio": -1}, [*labels, "unit", "quota"]),
        Rule(layout, 2, 2, {"applicants": -2, "ratio": -1}, [*labels, "unit", "quota"]),
        Rule(layout, 3, None, {"unit": 0, "quota": -3, "applicants": -2, "ratio": -1}, [*labels]),
    ]


def _selective(layout: str, cells: dict[str, int], texts: dict[str, str]) -> list[Rule]:
    """Only 5-cell rows make records; old sheets have them twice and repeat them for any other row."""
    saved = ["college", "unit", "quota", "applicants", "ratio"]
    return [
        Rule(layout, 5, 5, cells, texts=texts, reads=layout, legacy=False),
        Rule(layout, 5, 5, cells, saved=saved, texts=texts, reads=layout, legacy=True, copies=2),
        Rule(layout, 1, None, {}, saved, reads=layout, legacy=True, below=True),
    ]


def _merged(outer: str) -> list[Rule]:
    """Nested merged labels: every field left out is that of the nearest row above that shows it."""
    every = [outer, "college", "unit", "quota", "applicants", "ratio"]
    shown = [every, every[1:], every[2:], ["unit", "college", "applicants"], ["unit", "applicants"]]
    return [Rule("merged", len(f), len(f), _shown(*f), [name for name in every if name not in f], f, replaces=outer) for f in shown]


MEASURES = ("unit", "quota", "applicants", "ratio")
LAYOUT_RULES = [
    Rule("standard", 5, 5, _shown("college", *MEASURES), saved=["college", "unit", "quota"]),
    Rule("standard", 4, 4, _shown(*MEASURES), ["college"]),
    *_from_the_right("standard", "college"),
    Rule("practical", 5, 5, _shown("track", *MEASURES), saved=["track", "unit", "quota"]),
    Rule("practical", 6, 6, {"track": 0, "quota": 3, "applicants": 4, "ratio": 5}, saved=["track", "unit", "quota"],
         texts={"unit": "{1} (실기: {2})"}),  # the practical exam's subject is a part of the unit
    Rule("practical", 4, 4, _shown(*MEASURES), ["track"]),
    *_from_the_right("practical", "track"),
    Rule("track", 6, 6, _shown("track", "college", *MEASURES), saved=["track", "college", "unit", "quota"]),
    Rule("track", 5, 5, _shown("college", *MEASURES), ["track"]),
    Rule("track", 4, 4, _shown(*MEASURES), ["track", "college"]),
    Rule("track", 3, 3, _shown("unit", "college", "applicants"), ["track", "quota"]),
    Rule("track", 2, 2, _shown("unit", "applicants"), ["track", "college", "quota"]),
    *_from_the_right("track", "track", "college"),
    Rule("division", 6, 6, _shown("division", "college", *MEASURES), saved=["division", "college", "unit", "quota", "ratio"]),
    Rule("division", 5, 5, _shown("college", *MEASURES), ["division"]),
    Rule("division", 4, 4, _shown(*MEASURES), ["division", "college"]),
    Rule("division", 2, 2, _shown("unit", "applicants"), ["division", "college", "quota", "ratio"]),
    *_from_the_right("division", "division", "college"),
    *_selective("heading", _shown("", *MEASURES), {"college": "{constant_college}"}),
    *_selective("keyword", _shown("college", *MEASURES), {}),
    *_merged("track"),
    *_merged("division"),
]


def rule_table(spark: SparkSession, rules: list[Rule] = LAYOUT_RULES) -> DataFrame:
    """Rules as a table, to store, edit and add to."""
    return spark.createDataFrame([astuple(rule) for rule in rules], RULES_SCHEMA)


def collect_rules(table: DataFrame) -> list[Rule]:
    """The rules of a table; it has a few for each layout."""
    defaults = {"carried": [], "saved": [], "texts": {}, "cells": {}, "reads": "body", "copies": 1, "below": False}
    rows = (row.asDict() for row in table.collect())
    return [Rule(**{name: defaults.get(name) if value is None else value for name, value in row.items()}) for row in rows]


def layouts_reading(rules: list[Rule], reads: str) -> Column:
    """True for rows of layouts that read such rows."""
    return F.coalesce(F.col("layout").isin([*{rule.layout for rule in rules if rule.reads == reads}]), F.lit(False))


def _applies(rule: Rule) -> Column:
    width = F.size("cells")
    conditions = [F.col("layout") == rule.layout, width >= rule.least]
    if rule.most is not None:
        conditions.append(width <= rule.most)
    if rule.replaces is not None:
        conditions.append(F.col("replaces") == rule.replaces)
    if rule.legacy is not None:
        conditions.append(F.coalesce("legacy", F.lit(False)) == rule.legacy)
    return reduce(Column.__and__, conditions)


def _text(template: str) -> Column:
    """A template with cells and profile values filled in."""
    parts = re.split(r"\{(\w+)\}", template)
    filled = [F.get("cells", F.lit(int(p))) if p.isdigit() else F.col(p) for p in parts[1::2]]
    return F.concat(*[c for text, value in zip(parts[::2], [*filled, None], strict=True) for c in (F.lit(text), value) if c is not None])


def _by_rule(values: dict[object, list[int]], column) -> Column:
    """One value for each group of rules, else null."""
    chain = F.lit(None)
    for value, numbers in values.items():
        chain = F.when(F.col("_rule").isin(numbers), column(value)).otherwise(chain)
    return chain


def apply_rules(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``emit``, the records that each row makes under its layout's rules.

    ``rows`` are those that their layouts read, one per capture_id and row_idx, with
    stripped cells and the profile's layout, legacy and constant_college (and
    ``replaces``, where another layout takes the place of the profile's own).  Rows
    that no rule fits make no record.
    """
    rules = sorted(rules, key=lambda rule: float("inf") if rule.most is None else rule.most - rule.least)
    if "replaces" not in rows.columns:
        rows = rows.withColumn("replaces", F.lit(None).cast("string"))
    number = F.coalesce(*[F.when(_applies(rule), at) for at, rule in enumerate(rules)])
    upto = Window.partitionBy("capture_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_layout = {(rule.layout, rule.replaces): set() for rule in rules}
    for rule in rules:
        of_layout[rule.layout, rule.replaces] |= rule.fields

    def numbers(test) -> list[int]:
        return [at for at, rule in enumerate(rules) if test(rule)]

    shown, left, value = {}, {}, {}
    for name in RECORD_FIELDS:
        places: dict[object, list[int]] = {}
        for at, rule in enumerate(rules):
            if name in rule.texts or name in rule.cells:
                places.setdefault(rule.texts.get(name, rule.cells.get(name)), []).append(at)
        shown[name] = _by_rule(places, lambda place: _text(place) if isinstance(place, str) else F.get(
            "cells", F.lit(place) if place >= 0 else F.size("cells") + place)).cast("string")
        saving = F.col("_rule").isin(numbers(lambda rule: name in rule.saved))
        left[f"_left_{name}"] = F.last(F.when(saving, F.struct(shown[name].alias("value"))), ignorenulls=True).over(upto)
        carried = F.col("_rule").isin(numbers(lambda rule: name in rule.carried))
        blank = F.col("_rule").isin(numbers(lambda rule: name in of_layout[rule.layout, rule.replaces] - rule.fields))
        value[name] = F.when(carried, F.coalesce(F.col(f"_left_{name}.value"), F.lit(""))).when(blank, "").otherwise(shown[name])

    above = F.col("_left_unit").isNotNull()
    copies: dict[object, list[int]] = {}
    for at, rule in enumerate(rules):
        copies.setdefault(rule.copies, []).append(at)
    record = F.struct(*[value[name].alias(name) for name in RECORD_FIELDS])
    emits = F.col("_rule").isNotNull() & (~F.col("_rule").isin(numbers(lambda rule: rule.below)) | above)
    emit = F.when(emits, F.array_repeat(record, _by_rule(copies, F.lit).cast("int"))).otherwise(F.array().cast(RECORDS_TYPE))
    # The rule is found once, before the window; its number is all that later steps compare.
    return rows.withColumn("_rule", number).withColumns(left).withColumn("emit", emit).drop("_rule", "replaces", *left)
