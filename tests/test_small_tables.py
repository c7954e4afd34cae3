"""Jobs over small hand-made tables."""

import pytest

from boardtrend.plans import analytics, pages, records
from boardtrend.sources import sinks


def test_overview_keeps_a_source_with_only_total_rows(spark, board):
    base = board([(1, 0, 0, "a", "3", "9", "3 : 1"), (2, 5, 0, "합계", "3", "9", "3 : 1")])
    row = analytics.source_overview(spark, base).first()
    assert (row["source_id"], row["latest_label"], row["series"], row["quota_total"]) == ("s", "2026-09-09 01:05", 0, 0)


def test_appended_history(spark, board):
    base = board([(1, 0, 0, "a", "3", "9", "3 : 1")])
    saved = spark.read.parquet(f"{base}/observation_history.parquet")
    more = saved.selectExpr("capture_id + 1 as capture_id", *saved.columns[1:])
    for _ in range(2):
        sinks.append_new_captures(spark, saved.union(more), records.history_path(spark, base), saved)
    assert sorted(r["capture_id"] for r in records.extended_history(spark, base).collect()) == [1, 2]
    with pytest.raises(Exception):
        sinks.try_read(spark, f"{base}/observation_history.parquet", "no schema at all")
    assert sinks.try_read(spark, f"{base}/nothing") is None


def test_intervals_of_equal_ratio(spark, board):
    shown = ["1 : 1", "1 : 1", "", "1 : 1", "-", "1 : 1"]
    base = board([(c, c, 0, "a", "3", "9", x) for c, x in enumerate(shown)] + [(9, 9, 0, "never", "3", "9", "")])
    rows = sorted(analytics.ratio_change_intervals(spark, base).collect(), key=lambda r: r["valid_from"])
    at = "2026-09-09 01:0{}".format
    assert [(r["valid_from"], r["valid_to"], r["last_seen"], r["ratio"], r["labels"]) for r in rows] == [
        (at(0), at(4), at(3), "1 : 1", 3), (at(4), at(5), at(4), "-", 1), (at(5), None, at(5), "1 : 1", 1)]


def test_total_rows_beside_the_rows_above(spark):
    rows = [(0, "thead", ["u", "a", "r"]), (1, "tbody", ["c", "u", "9", "1,200", "r"]), (2, "tbody", ["u", "30"]),
            (3, "tbody", ["u", "c", "4"]), (4, "tbody", ["note"]), (5, "tbody", ["u", "x", "?", "r"]),
            (6, "tbody", [" 합계 ", "1,234"]), (7, "tfoot", ["합계", "9", "1,300", "r"])]
    feed = spark.createDataFrame([(1, "s", "track", 0, *row) for row in rows],
                                 "capture_id long, source_id string, layout string, table_idx int, row_idx int, section string, cells array<string>")
    got = sorted((r["total_no"], r["shown"], r["summed"], r["difference"]) for r in pages.total_differences(feed).collect())
    assert got == [(1, 1234, 1234, 0), (2, 1300, 1234, 66)]
