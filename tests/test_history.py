"""Series resolution and trends on a small hand-made history (values made up)."""

import datetime as dt

from boardtrend.operators import series as S

PROFILES = [("s", ["college", "unit"], "UTC")]
PROFILE_SCHEMA = "source_id string, label_columns array<string>, time_zone string"
HIST_SCHEMA = ("capture_id bigint, source_id string, captured_at timestamp, row_order bigint, track string, "
               "division string, college string, unit string, quota string, applicants string, ratio string")


def _hist(spark, rows):
    data = [(cid, "s", at, ro, None, None, c, u, q, "1", r) for cid, at, ro, c, u, q, r in rows]
    return spark.createDataFrame(data, HIST_SCHEMA)


def _t(h, m, s):
    return dt.datetime(2025, 9, 8, h, m, s)


BASE = [
    (1, _t(10, 0, 5), 0, "Arts", "History", "10", "1.00 : 1"),
    (1, _t(10, 0, 5), 1, "Arts", "Music", "4", "0.50 : 1"),
    (2, _t(11, 0, 5), 0, "Sci", "Math", "8", "0.25 : 1"),
    (2, _t(11, 0, 5), 1, "Arts", "History", "10", "2.50 : 1"),
]


def test_equal_rows_on_a_page_stay_separate(spark):
    rows = BASE + [(2, _t(11, 0, 5), 2, "Arts", "History", "10", "9.00 : 1")]
    prof = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    snaps = S.first_wins(S.observations(_hist(spark, rows), prof)).where("label = '2025-09-08 11:00'")
    got = sorted((r["unit"], r["occurrence"], r["ratio"]) for r in snaps.collect())
    assert got == [("History", 1, "2.50 : 1"), ("History", 2, "9.00 : 1"), ("Math", 1, "0.25 : 1")]
