"""Sheets with made-up rows, and the library's own reports read back as sheets."""

import random

from boardtrend.plans.sheets import repair_sheets
from boardtrend.sources.tables import read_profiles


def series(df):
    return {(r["source_id"], r["track"], r["college"], r["unit"], r["occurrence"], tuple(sorted(r["ratios"].items()))) for r in df.collect()}


def plain(source, header, lines):
    """The same series, line by line."""
    found = {}
    for line in lines:
        texts = {name: value.strip() or None for name, value in zip(header, line)}
        labels = tuple(None if texts.get(c) == "nan" else texts.get(c) for c in ("track", "college", "unit"))
        ratios = {name: value for name, value in texts.items() if name[:2] == "20" and value}
        if ratios:
            group = found.setdefault(labels, [])
            place = next((s for s in group if not s.keys() & ratios.keys()), None)
            if place is None:
                group.append(place := {})
            place |= ratios
    return {(source, *labels, n, tuple(sorted(s.items()))) for labels, group in found.items() for n, s in enumerate(group, 1)}


def test_stacked_lines_join_as_a_plain_search_joins_them(spark, folder, tmp_path):
    chance = random.Random(5)
    expected, profiles = set(), []
    for source, labels, most in (("a", ["college", "unit"], 1), ("b", ["track", "unit"], 3)):
        minutes = sorted(f"2025-09-{chance.randrange(10, 30)} {hour:02}:00" for hour in range(8))
        lines = [[chance.choice(["x", "nan", " y ", ""]), chance.choice(["u ", "v"]), *[""] * len(minutes)] for _ in range(80)]
        for line in lines:
            for at in chance.sample(range(len(minutes)), chance.randrange(most + 1)):
                line[2 + at] = chance.choice([" 1.5 : 1", "-", " "])
        sheet = tmp_path / "sheets" / f"source_id={source}"
        sheet.mkdir(parents=True)
        (sheet / "part-0.csv").write_text("\n".join(",".join(line) for line in [labels + minutes, *lines]))
        expected |= plain(source, labels + minutes, lines)
        profiles.append({"source_id": source, "label_columns": labels})
    profiles = read_profiles(spark, folder(source_profiles=profiles))
    found, repaired = repair_sheets(spark, str(tmp_path / "sheets"), profiles)
    assert series(found) == expected and len(expected) > 30
    assert series(repair_sheets(spark, repaired, profiles)[0]) == expected
