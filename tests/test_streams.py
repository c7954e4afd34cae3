"""Streams end equal to the batch jobs, and a restart from the checkpoint changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from boardtrend.plans import analytics, operations
from boardtrend.sources.tables import read_captures, read_profiles
from boardtrend.streaming import jobs


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _same(a, b):
    assert _rows(a, b.columns) == _rows(b, b.columns)


@pytest.mark.parametrize("restart", [False, True])
def test_latest_ratio_stream_equals_batch(spark, small, restart):
    got = jobs.latest_ratio_stream(spark, small)
    if restart:
        got = jobs.latest_ratio_stream(spark, small)
    _same(got, analytics.latest_ratio_per_series(spark, small))


def test_quarantine_stream_equals_batch(spark, small):
    jobs.quarantine_stream(spark, small)
    got = jobs.quarantine_stream(spark, small)
    want = operations.capture_status(read_captures(spark, small), read_profiles(spark, small)).where(
        F.col("status") != "ok")
    _same(got, want)


def _folder(spark, source, target, name, parts):
    """Store table ``name`` of ``source`` in ``target`` as a folder of part files."""
    spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.mode("append").parquet(f"{target}/{name}.parquet")


def test_streams_read_folders_and_later_files(spark, small, tmp_path):
    base = str(tmp_path)
    for name in ("source_profiles", "captures"):
        _folder(spark, small, base, name, 2)
    history_rows = spark.read.parquet(f"{small}/observation_history.parquet")
    early = F.pmod("capture_id", F.lit(2)) == 0
    history_rows.where(early).repartition(2).write.parquet(f"{base}/observation_history.parquet")
    first = jobs.latest_ratio_stream(spark, base).count()
    history_rows.where(~early).write.mode("append").parquet(f"{base}/observation_history.parquet")
    got = jobs.latest_ratio_stream(spark, base)
    assert 0 < first <= got.count()
    _same(got, analytics.latest_ratio_per_series(spark, small))
    assert jobs.quarantine_stream(spark, base).count() == jobs.quarantine_stream(spark, small).count() > 0


def test_page_stream_keeps_no_parsed_pages_in_memory(spark, folder, monkeypatch):
    page = "<table><tr><td>c</td><td>u</td><td>1</td><td>2</td><td>2.00 : 1</td></tr></table>"  # made up
    at = dt.datetime(2026, 9, 9, 1)
    base = folder(
        source_profiles=[{"source_id": "s", "layout": "standard", "label_columns": ["college", "unit"], "time_zone": "UTC"}],
        captures=[{"capture_id": c, "source_id": "s", "captured_at": at, "ingested_at": at, "http_status": 200, "html": page} for c in (1, 1, 2)])
    append, cached = jobs.sinks.append_new_captures, spark.sparkContext._jsc.getPersistentRDDs
    before, during = len(cached()), []

    def watched(*args):
        during.append(len(cached()))
        append(*args)

    monkeypatch.setattr(jobs.sinks, "append_new_captures", watched)
    got = jobs.ratio_capture_stream(spark, base)
    assert during == [before]
    assert _rows(got, ["capture_id", "unit", "ratio"]) == [(1, "u", "2.00 : 1"), (2, "u", "2.00 : 1")]
