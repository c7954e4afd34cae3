"""Layouts proposed from rows alone."""

from boardtrend.plans.proposals import layout_proposal, propose_layouts

# Made-up boards: label cells of their rows; every row ends with quota, applicants and ratio.
BOARDS = {
    "standard": [["Arts", "u1"], ["u2"], ["u3"], ["Law", "u4"], ["u5"], ["u6"]],
    "practical": [["Regular", "u1", "Drawing"], ["Regular", "u2"], ["u3"], ["Regular", "u4", "Singing"], ["u5"]],
    "track": [["Regular", "Arts", "u1"], ["Arts", "u2"], ["Law", "u3"], ["Arts", "u4"], ["u5"]],
    "heading": [["Arts", "u1"], ["Law", "u2"], ["Arts", "u3"], ["Law", "u4"], ["Law", "u5"]],
}


def boards(spark, layouts):
    rows = [(f"{layout}{n}", [*labels, "5", "10", "2 : 1"]) for layout, board in BOARDS.items() for n in range(3) for labels in board]
    profiles = [(f"{layout}{n}", layouts.get(f"{layout}{n}", layout)) for layout in BOARDS for n in range(3)]
    return spark.createDataFrame(rows, "source_id string, cells array<string>"), spark.createDataFrame(profiles, "source_id string, layout string")


def test_boards_are_told_apart_whatever_their_own_profile_says(spark):
    rows, profiles = boards(spark, {"track0": "standard", "standard1": "keyword", "heading2": "unheard-of"})
    found = {r["source_id"]: r for r in propose_layouts(rows, profiles).collect()}
    assert {source: r["proposed"] for source, r in found.items()} == {f"{layout}{n}": layout for layout in BOARDS for n in range(3)}
    assert {source for source, r in found.items() if not r["right"]} == {"track0", "heading2"}


def test_repeated_rows_change_nothing_and_odd_rows_do_no_harm(spark):
    rows, profiles = boards(spark, {})
    odd = spark.createDataFrame([("track0", None), ("track0", []), ("nobody", ["x"]), (None, ["x"]), ("track1", [None] * 6)], rows.schema)
    once = {r["source_id"]: r["proposed"] for r in propose_layouts(rows, profiles).collect()}
    more = {r["source_id"]: r["proposed"] for r in propose_layouts(rows.union(rows).union(odd), profiles).collect()}
    assert once == more
    assert propose_layouts(rows.limit(0), profiles).count() == 0


def test_most_boards_are_right(spark, medium):
    found = layout_proposal(spark, medium).collect()
    assert sum(r["right"] for r in found) >= 0.9 * len(found) > 30
