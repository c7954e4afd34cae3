"""Operational jobs: capture intake checks, collector health and profile checks.

These jobs watch the feeds rather than the ratios: which captures are
usable, which collectors send unknown source ids, where polling has holes,
how late captures arrive and whether a board's row shapes still fit its
layout.  They read the stored tables from the folder they are given.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardtrend.functions.text import is_blank, strip
from boardtrend.operators.layouts import EXPECTED_WIDTHS, LAYOUTS
from boardtrend.session import input_path, once, prepare, stored
from boardtrend.sources import sinks
from boardtrend.sources.tables import (
    read_captures,
    read_history,
    read_profiles,
    read_row_cells,
)

# Label columns each layout reports, in report order.
LAYOUT_LABEL_COLUMNS = {
    "practical": ["track", "unit"],
    "track": ["track", "college", "unit"],
}
DEFAULT_LABEL_COLUMNS = ["college", "unit"]

# Region-based zone ids known to the tz database, plus UTC.
KNOWN_ZONES = sorted(z for z in zoneinfo.available_timezones() if "/" in z) + ["UTC"]

# End of the admission season the freshness report is measured against.
SEASON_END = dt.datetime(2026, 9, 13, 15, 0, tzinfo=dt.timezone.utc)


def _html_empty() -> Column:
    return F.col("html").isNull() | (F.col("html") == "")


def capture_status(captures: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per capture_id with its intake status and HTML size.

    The HTML itself is reduced to its byte length before the de-duplicating
    exchange, so only a few narrow columns are shuffled.
    """
    known = profiles.select("source_id", F.lit(True).alias("_known"))
    light = captures.select(
        "capture_id", "source_id", "captured_at", "ingested_at", "http_status",
        F.octet_length("html").cast("bigint").alias("html_bytes"),
        _html_empty().alias("_empty"),
    ).dropDuplicates(["capture_id"])
    status = (
        F.when(F.col("_known").isNull(), "unknown_source")
        .when(F.col("captured_at").isNull(), "no_time")
        .when((F.col("http_status") != 200) | F.col("_empty"), "fetch_failed")
        .otherwise("ok")
    )
    return light.join(known, "source_id", "left").select(
        "capture_id", "source_id", "captured_at", "ingested_at", "http_status", "html_bytes",
        status.alias("status"),
    )


def usable_captures(captures: DataFrame, profiles: DataFrame, columns: list[str]) -> DataFrame:
    """Captures that would be classified 'ok', each capture_id once.

    Filters run before the HTML is touched, so a parser downstream only
    sees pages of known sources with a time and a successful fetch.
    """
    known = profiles.select("source_id")
    ok = captures.where(
        (F.col("http_status") == 200) & ~_html_empty() & F.col("captured_at").isNotNull()
    ).join(known, "source_id", "left_semi")
    return ok.select(*columns).transform(once, "capture_id")


def capture_scan_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every capture; store usable pages and quarantine the rest."""
    prepare(spark)
    captures, profiles = read_captures(spark, base_dir), read_profiles(spark, base_dir)
    status = capture_status(captures, profiles).transform(stored)
    route_captures(spark, captures, status, input_path(spark, base_dir, "page_store"),
                   input_path(spark, base_dir, "quarantine"))
    return status


def route_captures(spark: SparkSession, captures: DataFrame, status: DataFrame,
                   store_path: str, quarantine_path: str) -> None:
    """Append new 'ok' pages to the page store and the rest to quarantine."""
    ok_ids = status.where(F.col("status") == "ok").select("capture_id")
    pages = captures.join(ok_ids, "capture_id", "left_semi").transform(once, "capture_id")
    pages = pages.withColumn("capture_date", F.to_date("captured_at"))
    sinks.append_new_keys(spark, pages, store_path, ["capture_id"], partition_by="capture_date")
    bad = status.where(F.col("status") != "ok")
    sinks.append_new_keys(spark, bad, quarantine_path, ["capture_id"])


def capture_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fetch health per source: usable, failed, table-less and truncated pages."""
    prepare(spark)
    caps = read_captures(spark, base_dir)
    lower = F.lower(F.col("html"))
    failed = (F.col("http_status") != 200) | _html_empty()
    no_table = ~failed & ~lower.contains("<table")
    truncated = ~failed & ~no_table & ~lower.contains("</html>")
    flags = caps.select(
        "capture_id", "source_id", F.to_date("ingested_at").alias("day"),
        failed.alias("_f"), no_table.alias("_n"), truncated.alias("_t"),
    ).dropDuplicates(["capture_id"])
    g = flags.groupBy("source_id", "day").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.when(F.col("_f"), 1)).alias("failed"),
        F.count(F.when(F.col("_n"), 1)).alias("no_table"),
        F.count(F.when(F.col("_t"), 1)).alias("truncated"),
    )
    return g.select(
        "source_id", "day", "captures",
        (F.col("captures") - F.col("failed") - F.col("no_table") - F.col("truncated")).alias("ok"),
        "failed", "no_table", "truncated",
    )


def unmatched_source_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture source ids matching no profile, with the profile they most likely mean."""
    prepare(spark)
    caps = read_captures(spark, base_dir).select("capture_id", "source_id", "ingested_at")
    profiles = read_profiles(spark, base_dir).select("source_id")
    unmatched = caps.join(profiles, "source_id", "left_anti").groupBy("source_id").agg(
        F.count_distinct("capture_id").alias("capture_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    near = profiles.groupBy(F.lower(strip("source_id")).alias("_norm")).agg(
        F.min("source_id").alias("near_profile")
    )
    return unmatched.withColumn("_norm", F.lower(strip("source_id"))).join(near, "_norm", "left").drop("_norm")


def profile_problems(profiles: DataFrame) -> DataFrame:
    """Each profile's list of settings its layout cannot work with."""
    layout = F.col("layout")
    expected = F.when(layout == "practical", F.array(*[F.lit(x) for x in LAYOUT_LABEL_COLUMNS["practical"]])) \
        .when(layout == "track", F.array(*[F.lit(x) for x in LAYOUT_LABEL_COLUMNS["track"]])) \
        .otherwise(F.array(*[F.lit(x) for x in DEFAULT_LABEL_COLUMNS]))
    checks = [
        ("layout", ~F.coalesce(layout.isin(list(LAYOUTS)), F.lit(False))),
        ("labels", F.coalesce(F.col("label_columns") != expected, F.lit(True))),
        ("heading", (layout == "heading") & (is_blank("heading_phrase") | is_blank("constant_college"))),
        ("keywords", (layout == "keyword") & (
            F.col("keywords").isNull() | (F.size("keywords") == 0)
            | F.exists("keywords", lambda k: k.isNull() | (strip(k) == ""))
        )),
        ("window", ~F.coalesce(F.col("opens_at") < F.col("closes_at"), F.lit(False))),
        ("interval", ~F.coalesce(F.col("interval_minutes") > 0, F.lit(False))),
        ("zone", ~F.coalesce(F.col("time_zone").isin(KNOWN_ZONES), F.lit(False))),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return profiles.select("source_id", "layout", problems.alias("problems")).withColumn(
        "valid", F.size("problems") == 0
    )


def profile_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every profile before any capture is processed with it."""
    prepare(spark)
    return profile_problems(read_profiles(spark, base_dir))


def known_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable page captures and row-feed captures of profiled sources, once each.

    Columns: capture_id, source_id, captured_at, ingested_at.
    """
    profiles = read_profiles(spark, base_dir)
    cols = ["capture_id", "source_id", "captured_at", "ingested_at"]
    pages = usable_captures(read_captures(spark, base_dir), profiles, cols)
    rows = read_row_cells(spark, base_dir).join(profiles.select("source_id"), "source_id", "left_semi")
    rows = rows.groupBy("capture_id", "source_id").agg(
        F.min("captured_at").alias("captured_at"), F.min("ingested_at").alias("ingested_at")
    )
    return pages.unionByName(rows).dropDuplicates(["capture_id"])


def previous_in_time(df: DataFrame, key: str, ts: str, tiebreak: str, bucket: str = "1 hour") -> DataFrame:
    """Add ``_prev_ts`` / ``_prev_id``: the row before each row of its ``key`` in time.

    A window over a whole key would put a hot source's every capture in one
    task.  Rows are instead ordered inside (key, time bucket) windows; the
    first row of a bucket takes the last row of the key's previous non-empty
    bucket, found in a small per-bucket summary.
    """
    b = F.window(ts, bucket)["start"].alias("_bucket")
    df = df.withColumn("_bucket", b)
    inner = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    df = df.withColumn("_p", F.lag(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"))).over(inner))
    last = df.groupBy(key, "_bucket").agg(
        F.max(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"))).alias("_last")
    )
    last = last.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
    out = df.join(last.select(key, "_bucket", "_before"), [key, "_bucket"])
    prev = F.coalesce(F.col("_p"), F.col("_before"))
    return out.withColumn("_prev_ts", prev["t"]).withColumn("_prev_id", prev["i"]).drop(
        "_p", "_before", "_bucket"
    )


def capture_cadence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches between consecutive captures longer than twice the polling interval."""
    prepare(spark)
    caps = known_captures(spark, base_dir).where(F.col("captured_at").isNotNull())
    paired = previous_in_time(caps, "source_id", "captured_at", "capture_id")
    prof = read_profiles(spark, base_dir).select("source_id", "interval_minutes")
    gaps = paired.where(F.col("_prev_ts").isNotNull()).join(prof, "source_id").select(
        "source_id",
        F.col("_prev_ts").alias("gap_start"),
        F.col("captured_at").alias("gap_end"),
        F.floor(
            (F.unix_micros("captured_at") - F.unix_micros("_prev_ts")) / F.lit(60_000_000)
        ).cast("bigint").alias("gap_minutes"),
        "interval_minutes",
        (F.unix_micros("captured_at") - F.unix_micros("_prev_ts")).alias("_us"),
    )
    return gaps.where(F.col("_us") > F.col("interval_minutes").cast("bigint") * 2 * 60_000_000).drop("_us")


def source_freshness(spark: SparkSession, base_dir: str, as_of: dt.datetime = SEASON_END) -> DataFrame:
    """When each source was last captured and whether it has gone stale."""
    prepare(spark)
    last = known_captures(spark, base_dir).groupBy("source_id").agg(
        F.max("captured_at").alias("last_captured_at")
    )
    prof = read_profiles(spark, base_dir).select("source_id", "closes_at", "interval_minutes")
    r = F.lit(as_of).cast("timestamp")
    j = prof.join(last, "source_id", "left")
    threshold = F.timestamp_micros(
        F.unix_micros(F.least(r, F.col("closes_at")))
        - F.col("interval_minutes").cast("bigint") * 2 * 60_000_000
    )
    return j.select(
        "source_id", "last_captured_at",
        F.floor((F.unix_micros(r) - F.unix_micros("last_captured_at")) / F.lit(60_000_000))
        .cast("bigint").alias("minutes_since"),
        (F.col("last_captured_at").isNull() | (F.col("last_captured_at") < threshold)).alias("stale"),
    )


def capture_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late captures reach the store, per source id as stored."""
    prepare(spark)
    cols = ["capture_id", "source_id", "captured_at", "ingested_at"]
    caps = read_captures(spark, base_dir).where(F.col("captured_at").isNotNull()).select(*cols)
    rows = read_row_cells(spark, base_dir).groupBy("capture_id", "source_id").agg(
        F.min("captured_at").alias("captured_at"), F.min("ingested_at").alias("ingested_at")
    )
    allc = caps.unionByName(rows).dropDuplicates(["capture_id"])
    lag = (F.unix_micros("ingested_at") - F.unix_micros("captured_at")) / F.lit(1_000_000.0)
    g = allc.withColumn("_lag", lag).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.avg("_lag").alias("avg_lag_s"),
        F.max("_lag").alias("max_lag_s"),
        F.count(F.when(F.col("_lag") > 3600, 1)).alias("late_1h"),
    )
    return g.withColumn("late_share", F.col("late_1h") / F.col("captures"))


def _duplicates(df: DataFrame, table_name: str) -> DataFrame:
    g = df.groupBy("source_id").agg(F.count(F.lit(1)).alias("rows"))
    d = df.distinct().groupBy("source_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    both = g.join(d, g["source_id"].eqNullSafe(d["source_id"])).select(
        g["source_id"], "rows", "distinct_rows"
    )
    return both.select(
        F.lit(table_name).alias("table_name"), "source_id", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicates"),
    ).where(F.col("duplicates") > 0)


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed deliveries per feed and source id.

    Page HTML is compared through its SHA-256 digest and NULL flag, so the
    de-duplicating exchange moves digests instead of whole pages.
    """
    prepare(spark)
    caps = read_captures(spark, base_dir)
    caps = caps.select(
        *[c for c in caps.columns if c != "html"],
        F.sha2(F.col("html"), 256).alias("html_sha256"),
    )
    return (
        _duplicates(caps, "captures")
        .unionByName(_duplicates(read_row_cells(spark, base_dir), "row_cells"))
        .unionByName(_duplicates(read_history(spark, base_dir), "observation_history"))
    )


def body_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-body rows of the row feed, each (capture_id, row_idx) once."""
    return read_row_cells(spark, base_dir).where(F.col("section") == "tbody").transform(once, "capture_id", "row_idx")


def row_width_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body rows by cell count per source: the evidence for writing a layout."""
    prepare(spark)
    rows = body_rows(spark, base_dir).select("capture_id", "source_id", F.size("cells").alias("width"))
    g = rows.groupBy("source_id", "width").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("capture_id").alias("captures")
    )
    g = g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("source_id")))
    prof = read_profiles(spark, base_dir).select("source_id", "layout")
    return g.join(prof, "source_id", "left").select("source_id", "layout", "width", "rows", "captures", "share")


def expected_widths(layout: str = "layout") -> Column:
    expr = F.lit(None).cast("array<int>")
    for name, widths in EXPECTED_WIDTHS.items():
        expr = F.when(F.col(layout) == name, F.array(*[F.lit(w) for w in widths])).otherwise(expr)
    return expr


def layout_drift_alert(spark: SparkSession, base_dir: str, threshold: float = 0.2) -> DataFrame:
    """Captures whose row shapes no longer fit their source's layout."""
    prepare(spark)
    prof = read_profiles(spark, base_dir).select("source_id", "layout")
    rows = body_rows(spark, base_dir).where(F.size("cells") > 0).join(prof, "source_id")
    unexpected = ~F.coalesce(F.array_contains(expected_widths(), F.size("cells")), F.lit(False))
    g = rows.groupBy("capture_id", "source_id", "layout").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(unexpected, 1)).alias("unexpected")
    )
    g = g.withColumn("share", F.col("unexpected") / F.col("rows"))
    return g.where((F.col("rows") > 0) & (F.col("share") > threshold))
