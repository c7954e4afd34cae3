"""Jobs over the stored tables, checked against SQL and brute-force versions."""

import math

import duckdb
import pandas as pd
import pytest

from boardtrend.plans import analytics, operations, records
from boardtrend.plans.oracles import ORACLES


def py_strip(value):
    """``str.strip`` keeping ``None``: the whitespace rule the jobs apply."""
    return None if value is None else str(value).strip()


TABLES = ["source_profiles", "captures", "row_cells", "observation_history"]
JOBS = {
    "ratio_value_parse": analytics.ratio_value_parse,
    "history_capture_summary": analytics.history_capture_summary,
    "capture_status_summary": operations.capture_status_summary,
    "row_width_profile": operations.row_width_profile,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    out = {}
    for r in rows:
        k = tuple(_norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, medium, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{medium}/{t}.parquet')")
    want = con.execute(ORACLES[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, medium).collect()]
    assert _bag(got) == _bag(want)


def test_first_wins_matches_brute_force(spark, small):
    hist = pd.read_parquet(f"{small}/observation_history.parquet").drop_duplicates(["capture_id", "row_order"])
    prof = pd.read_parquet(f"{small}/source_profiles.parquet")
    hist = hist.merge(prof[["source_id", "label_columns", "time_zone"]], on="source_id")
    want = {}
    groups = {}
    for r in hist.sort_values(["capture_id", "row_order"]).itertuples():
        labels = tuple(py_strip(getattr(r, f)) if f in list(r.label_columns) else None
                       for f in ("track", "division", "college", "unit"))
        q = py_strip(r.quota)
        key = (r.capture_id, labels, q)
        groups[key] = groups.get(key, 0) + 1
        ts = pd.Timestamp(r.captured_at).tz_convert(r.time_zone)
        series = (r.source_id, labels[0], labels[2], labels[3], q, groups[key], ts.strftime("%Y-%m-%d %H:%M"))
        want.setdefault(series, []).append((pd.Timestamp(r.captured_at), r.capture_id, py_strip(r.ratio)))
    expected = {}
    for k, recs in want.items():
        valued = sorted(x for x in recs if x[2])
        expected[k] = valued[0][2] if valued else None
    got = {(r.source_id, r.track, r.college, r.unit, r.quota, r.occurrence, r.label): r.ratio
           for r in analytics.snapshot_first_wins(spark, small).collect()}
    assert got == expected


def test_layout_records_are_dense_and_rerunnable(spark, medium):
    first = records.standard_layout_records(spark, medium)
    rows = first.groupBy("capture_id").agg({"row_order": "max", "*": "count"}).collect()
    assert all(r["max(row_order)"] + 1 == r["count(1)"] for r in rows)
    again = records.standard_layout_records(spark, medium)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    from boardtrend.plans.records import history_path
    stored = spark.read.parquet(history_path(spark, medium))
    assert stored.count() == stored.dropDuplicates(["capture_id", "row_order"]).count()
