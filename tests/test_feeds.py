"""Jobs over captures and the row feed of small made-up boards."""

import datetime as dt

import pytest

from boardtrend.plans import operations, pages, records

T0 = dt.datetime(2026, 9, 9, 1, 0)
GOOD = {"source_id": "s", "layout": "standard", "label_columns": ["college", "unit"], "time_zone": "Asia/Seoul", "interval_minutes": 10,
        "opens_at": T0, "closes_at": T0 + dt.timedelta(minutes=110)}


def after(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def page(capture, minute, html="<table></table></html>", **other):
    return {"capture_id": capture, "source_id": "s", "captured_at": after(minute), "ingested_at": after(minute), "http_status": 200, "html": html} | other


def feed_row(capture, minute, row, cells, **other):
    return {"capture_id": capture, "source_id": "s", "captured_at": after(minute), "ingested_at": after(minute),
            "table_idx": 0, "row_idx": row, "section": "tbody", "cells": cells} | other


def rows_of(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


def test_gaps_and_freshness(spark, folder):
    base = folder(
        source_profiles=[GOOD, GOOD | {"source_id": "never"}],
        captures=[page(1, 0), page(2, 20), page(2, 20), page(3, 41), page(4, 70, http_status=500), page(5, 80, html="")],
        row_cells=[feed_row(6, 100, 0, ["a"]), feed_row(6, 100, 1, ["a"])],
    )
    assert rows_of(operations.capture_cadence_gaps(spark, base), "gap_start", "gap_end", "gap_minutes") == [
        (after(20), after(41), 21), (after(41), after(100), 59)]
    fresh = operations.source_freshness(spark, base, after(120))
    assert rows_of(fresh, "source_id", "last_captured_at", "minutes_since", "stale") == [("never", None, None, True), ("s", after(100), 20, False)]
    late = operations.source_freshness(spark, base, after(121).replace(minute=59))
    assert late.where("source_id = 's'").first()["stale"] is False  # a closed board stays as fresh as it was


def test_capture_intake(spark, folder):
    base = folder(
        source_profiles=[GOOD],
        captures=[page(1, 0), page(1, 0), page(2, 0, captured_at=None), page(3, 0, http_status=404), page(4, 0, html=None),
                  page(5, 0, source_id=" S"), page(6, 0, ingested_at=after(90)), page(7, 0, html="<p></html>"), page(8, 0, html="<TABLE>")],
        row_cells=[feed_row(9, 0, 0, ["a"])], observation_history=[],
    )
    for _ in range(2):
        status = rows_of(operations.capture_scan_validate(spark, base), "capture_id", "status")
        assert status == [(1, "ok"), (2, "no_time"), (3, "fetch_failed"), (4, "fetch_failed"), (5, "unknown_source"), (6, "ok"), (7, "ok"), (8, "ok")]
    stored = [spark.read.parquet(operations.input_path(spark, base, name)) for name in ("page_store", "quarantine")]
    assert [rows_of(table, "capture_id") for table in stored] == [[(1,), (6,), (7,), (8,)], [(2,), (3,), (4,), (5,)]]
    assert rows_of(operations.unmatched_source_ids(spark, base), "source_id", "near_profile", "capture_count") == [(" S", "s", 1)]
    assert rows_of(operations.duplicate_delivery_report(spark, base), "table_name", "source_id", "rows", "duplicates") == [("captures", "s", 8, 1)]
    lag = operations.capture_arrival_lag(spark, base).where("source_id = 's'")
    assert rows_of(lag, "captures", "max_lag_s", "late_1h") == [(7, 5400.0, 1)]
    summary = operations.capture_status_summary(spark, base).where("source_id = 's'")
    assert rows_of(summary, "captures", "ok", "failed", "no_table", "truncated") == [(7, 3, 2, 1, 1)]


def test_row_shapes(spark, folder):
    widths = [5, 4, 7]
    base = folder(source_profiles=[GOOD], row_cells=[feed_row(1, 0, i, ["x"] * n) for i, n in enumerate([*widths, 0])] + [
        feed_row(1, 0, 2, ["x"] * 7), feed_row(2, 5, 0, ["x"] * 5), feed_row(2, 5, 1, ["x"] * 9, section="thead")])
    assert rows_of(operations.layout_drift_alert(spark, base), "capture_id", "rows", "unexpected", "share") == [(1, 3, 1, 1 / 3)]
    assert rows_of(operations.row_width_profile(spark, base), "width", "rows", "captures", "share") == [(0, 1, 1, 0.2), (4, 1, 1, 0.2), (5, 2, 2, 0.4), (7, 1, 1, 0.2)]


def test_profile_problems(spark, folder):
    bad = {"source_id": "bad", "layout": "round", "label_columns": ["unit"], "time_zone": "Mars/Olympus", "interval_minutes": 0, "opens_at": after(5), "closes_at": after(5)}
    base = folder(source_profiles=[GOOD, bad, GOOD | {"source_id": "k", "layout": "keyword", "keywords": [" "]}, GOOD | {"source_id": "h", "layout": "heading", "heading_phrase": "x"}])
    assert rows_of(operations.profile_validation(spark, base), "source_id", "problems", "valid") == [
        ("bad", ["layout", "labels", "window", "interval", "zone"], False), ("h", ["heading"], False), ("k", ["keywords"], False), ("s", [], True)]


# page rows, expected records (labels, quota, applicants, ratio), reasons of rejects
LAYOUTS = {
    "standard": ([["Arts", "History", "10", "25", "2.50 : 1"], ["Music", "4", "6", "1.50 : 1"]],
                 [("Arts", "History", "10", "25", "2.50 : 1"), ("Arts", "Music", "4", "6", "1.50 : 1")], []),
    "practical": ([["Talent", "Design", "Drawing", "5", "50", "10.00 : 1"]], [("Talent", "Design (실기: Drawing)", "5", "50", "10.00 : 1")], []),
    "track": ([["T1", "Arts", "History", "10", "25", "2.50 : 1"], ["Chem", "9"]],
              [("T1", "Arts", "History", "10", "25", "2.50 : 1"), ("T1", "Arts", "Chem", "10", "9", "")], []),
    "division": ([["S1", "Arts", "History", "10", "25", "2.50 : 1"], ["Chem", "9"]],
                 [("S1", "Arts", "History", "10", "25", "2.50 : 1"), ("S1", "Arts", "Chem", "10", "9", "2.50 : 1")], []),
    "heading": ([["x", "History", "10", "25", "2.50 : 1"], ["Music", "4", "6", "1.50 : 1"]], [("Main", "History", "10", "25", "2.50 : 1")], ["width"]),
    "keyword": ([["Med", "의예과", "10", "200", "20.00 : 1"], ["Arts", "사학과", "5", "10", "2.00 : 1"]], [("Med", "의예과", "10", "200", "20.00 : 1")], []),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_pages_and_row_feed_give_the_same_records(spark, folder, layout):
    cells, expected, reasons = LAYOUTS[layout]

    def table(heading, rows):
        body = "".join("<tr>" + "".join(f"<td> {cell}" for cell in row) for row in rows)
        return f"<h2>{heading}</h2><table><thead><tr><th>unit</thead>{body}</table>"

    other = [["Other", "Unit", "1", "1", "1.00 : 1"]] if layout == "heading" else []
    profile = GOOD | {"layout": layout, "legacy": False, "heading_phrase": "Early", "constant_college": "Main", "keywords": ["의예과"]}
    base = folder(
        source_profiles=[profile], observation_history=[],
        captures=[page(1, 0, table("Regular", other) + table("<b>Early</b> 2026", cells)), page(2, 5, "<p>closed</p>"), page(3, 9, http_status=500)],
        row_cells=[feed_row(4, 20, i, row, heading="Regular") for i, row in enumerate(other)]
        + [feed_row(4, 20, len(other) + i, [f"{cell} " for cell in row], heading="Early 2026", table_idx=1) for i, row in enumerate(cells)],
    )
    jobs = [getattr(pages, f"{layout}_page_records"), getattr(records, f"{layout}_layout_records")]
    for capture, job in zip((1, 4), jobs, strict=True):
        found = job(spark, base)
        labels = [c for c in ("track", "division", "college", "unit") if c in found.columns]
        got = found.orderBy("row_order").select("capture_id", *labels, "quota", "applicants", "ratio").collect()
        assert [tuple(row) for row in got] == [(capture, *row) for row in expected]
    stored = spark.read.parquet(records.history_path(spark, base))
    assert rows_of(stored, "capture_id", "row_order") == [(capture, i) for capture in (1, 4) for i in range(len(expected))]
    rejects = rows_of(spark.read.parquet(records.rejects_path(spark, base)), "capture_id", "reason")
    assert rejects == sorted([(2, "no_rows"), *[(capture, reason) for capture in (1, 4) for reason in reasons]])
    if layout == "heading":
        assert rows_of(pages.heading_table_rows(spark, base), "capture_id", "cells") == sorted(((1, row) for row in [[], *cells]), key=repr)
        assert rows_of(records.profile_routed_records(spark, base), "capture_id", "layout") == [(4, layout)]
