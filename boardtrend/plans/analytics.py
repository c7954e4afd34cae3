"""Analytics over the saved history: current standings, movements and rollups.

Every job reads ``observation_history`` (and the profiles where series are
needed) from the folder it is given and returns a DataFrame.  Series jobs
share ``series_snapshots``: one row per series and capture minute after
first-wins resolution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardtrend.functions.text import is_total_row, parse_count, parse_ratio, strip
from boardtrend.functions.time import LABEL_FORMAT, minute_label, utc_hour
from boardtrend.operators import series as S
from boardtrend.session import prepare
from boardtrend.sources.sinks import publish_table
from boardtrend.sources.tables import read_history, read_profiles

# Health-science units watched across institutions, in priority order.
WATCHED_UNITS = ["의예과", "치의예과", "수의예과", "약학과", "약학부", "간호학과"]

def series_order() -> list:
    """Tie-break order of series: labels and quota ascending (NULLs first), then occurrence."""
    return [F.asc_nulls_first(c) for c in ("track", "college", "unit", "quota")] + [F.asc("occurrence")]


def series_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return S.observations(read_history(spark, base_dir), read_profiles(spark, base_dir))


def series_snapshots(spark: SparkSession, base_dir: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """First-wins value of every series at every captured minute.

    ``start`` and ``end`` are label text; captures more than a day outside
    them, which no time zone can bring inside, are not read.
    """
    history = read_history(spark, base_dir)
    if start is not None:
        history = history.where(F.col("captured_at") >= F.lit(start).cast("timestamp") - F.expr("INTERVAL 1 DAY"))
    if end is not None:
        history = history.where(F.col("captured_at") <= F.lit(end).cast("timestamp") + F.expr("INTERVAL 2 DAYS"))
    prepare(spark)
    return S.first_wins(S.observations(history, read_profiles(spark, base_dir)))


def latest_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-wins values at each source's latest minute; only that minute's captures are resolved."""
    prepare(spark)
    history = S.latest_minute(read_history(spark, base_dir))
    return S.at_latest_label(S.first_wins(S.observations(history, read_profiles(spark, base_dir))))


def snapshot_first_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated captures of a series within one minute resolved to one row."""
    return S.snapshot_columns(series_snapshots(spark, base_dir))


def series_occurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrence number and display key of every saved record."""
    obs = series_observations(spark, base_dir)
    label_values = F.transform(
        "label_columns",
        lambda c: F.when(c == "track", F.col("track"))
        .when(c == "division", F.col("division"))
        .when(c == "college", F.col("college"))
        .when(c == "unit", F.col("unit")),
    )
    key = F.array_join(F.concat(label_values, F.array("quota")), "_")
    return obs.select("capture_id", "row_order", "source_id", "occurrence", key.alias("series_key"))


def ratio_value_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric quota, applicants and ratio of every saved record."""
    prepare(spark)
    h = S.dedupe_history(read_history(spark, base_dir))
    return h.select(
        "capture_id", "row_order",
        parse_count("quota").alias("quota_value"),
        parse_count("applicants").alias("applicants_value"),
        parse_ratio("ratio").alias("ratio_value"),
    )


def latest_ratio_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratio of every series: its value at its latest minute with a ratio."""
    return S.latest_per_series(series_snapshots(spark, base_dir))


def top_competitive_units(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most competitive series of each source at its latest minute."""
    snaps = latest_snapshots(spark, base_dir)
    cand = snaps.withColumn("ratio_value", parse_ratio("ratio")).where(
        F.col("ratio_value").isNotNull() & S.not_total()
    )
    w = Window.partitionBy("source_id").orderBy(F.desc("ratio_value"), *series_order())
    ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("source_id", "rank", "track", "college", "unit", "quota", "occurrence",
                         "label", "ratio_value", "applicants")


def _capture_totals(history: DataFrame) -> DataFrame:
    """Per capture: its records and summed parseable applicants (totals excluded)."""
    return history.groupBy("capture_id", "source_id", "captured_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(
            F.sum(F.when(~is_total_row("unit"), parse_count("applicants"))), F.lit(0)
        ).cast("bigint").alias("applicants_total"),
    )


def applicant_growth_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total applicants per source at its last capture of each UTC hour, and the change."""
    prepare(spark)
    caps = _capture_totals(S.dedupe_history(read_history(spark, base_dir)))
    hourly = caps.groupBy("source_id", utc_hour("captured_at").alias("hour")).agg(
        F.max_by(F.struct("capture_id", "applicants_total"), F.struct("captured_at", "capture_id")).alias("_c")
    )
    w = Window.partitionBy("source_id").orderBy("hour")
    return hourly.select(
        "source_id", "hour", F.col("_c.capture_id").alias("capture_id"),
        F.col("_c.applicants_total").alias("applicants_total"),
    ).withColumn("delta", F.col("applicants_total") - F.lag("applicants_total").over(w))


def applicant_decrease_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series whose applicant count fell between consecutive captured minutes."""
    snaps = series_snapshots(spark, base_dir).withColumn("_a", parse_count("applicants")).where(
        F.col("_a").isNotNull()
    )
    w = Window.partitionBy(*S.SERIES_KEY).orderBy("label")
    lagged = snaps.select(
        *S.SERIES_KEY, "label", F.col("_a").alias("applicants"),
        F.lag("label").over(w).alias("prev_label"), F.lag("_a").over(w).alias("prev_applicants"),
    )
    return lagged.where(F.col("applicants") < F.col("prev_applicants"))


def series_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last minute of each series and the source minutes it misses between."""
    snaps = series_snapshots(spark, base_dir)
    ordinals = (
        S.source_minutes(read_history(spark, base_dir), read_profiles(spark, base_dir))
        .withColumn("_i", F.row_number().over(Window.partitionBy("source_id").orderBy("label")))
    )
    spans = snaps.groupBy(*S.SERIES_KEY).agg(
        F.min("label").alias("first_label"), F.max("label").alias("last_label"),
        F.count(F.lit(1)).cast("int").alias("labels_present"),
    )
    first = ordinals.select("source_id", F.col("label").alias("first_label"), F.col("_i").alias("_fi"))
    last = ordinals.select("source_id", F.col("label").alias("last_label"), F.col("_i").alias("_li"))
    return (
        spans.join(first, ["source_id", "first_label"]).join(last, ["source_id", "last_label"])
        .withColumn("labels_missing", (F.col("_li") - F.col("_fi") + 1 - F.col("labels_present")).cast("int"))
        .select(*S.SERIES_KEY, "first_label", "last_label", "labels_present", "labels_missing")
    )


def quota_change_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units whose displayed quota changed during the season."""
    obs = series_observations(spark, base_dir)
    per_quota = obs.groupBy("source_id", *S.SERIES_LABELS, "quota").agg(F.min("captured_at").alias("_at"))
    grouped = per_quota.groupBy("source_id", *S.SERIES_LABELS).agg(
        F.sort_array(F.collect_list(F.struct("_at", "quota"))).alias("_q")
    )
    return grouped.where(F.size("_q") >= 2).select(
        "source_id", *S.SERIES_LABELS,
        F.transform("_q", lambda x: x["quota"]).alias("quotas"),
        F.col("_q")[1]["_at"].alias("change_at"),
    )


def _rollup(spark: SparkSession, base_dir: str, field: str) -> DataFrame:
    snaps = series_snapshots(spark, base_dir)
    prof = read_profiles(spark, base_dir).where(F.array_contains("label_columns", field)).select("source_id")
    rows = snaps.join(prof, "source_id").where(S.not_total())
    return S.counts_totals(rows, "source_id", field, "label")


def college_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places, applicants and overall ratio per source, college and minute."""
    return _rollup(spark, base_dir, "college")


def track_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places, applicants and overall ratio per source, admission track and minute."""
    return _rollup(spark, base_dir, "track")


def ratio_display_consistency(spark: SparkSession, base_dir: str, tolerance: float = 0.006) -> DataFrame:
    """Saved records whose displayed ratio disagrees with applicants / quota."""
    prepare(spark)
    h = S.dedupe_history(read_history(spark, base_dir)).select(
        "capture_id", "row_order", "source_id", "ratio",
        parse_count("quota").alias("_q"), parse_count("applicants").alias("_a"),
        parse_ratio("ratio").alias("ratio_value"),
    )
    checked = h.where((F.col("_q") > 0) & F.col("_a").isNotNull() & F.col("ratio_value").isNotNull())
    out = checked.withColumn("expected", F.col("_a") / F.col("_q"))
    return out.where(F.abs(F.col("ratio_value") - F.col("expected")) > tolerance).select(
        "capture_id", "row_order", "source_id", "ratio", "ratio_value", "expected"
    )


def _ceil_hour(c):
    t = F.date_trunc("hour", c)
    return F.when(t == c, t).otherwise(t + F.expr("INTERVAL 1 HOUR"))


def hourly_asof_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series' last known ratio at every whole UTC hour of its source's span.

    An as-of join without a cross product.  Records first collapse to the
    latest one per series and *visible-from hour* (the first grid hour at or
    after the record), since only that one can ever be chosen; each survivor
    then owns the hours up to the next survivor's, and only those hours are
    generated.  The per-series window is bounded by the hours of a season.
    """
    obs = series_observations(spark, base_dir)
    span = obs.groupBy("source_id").agg(F.date_trunc("hour", F.max("captured_at")).alias("_grid_end"))
    valued = obs.where(S.has_ratio("ratio")).withColumn("_from", _ceil_hour(F.col("captured_at")))
    slots = valued.groupBy(*S.SERIES_KEY, "_from").agg(
        F.max_by(F.struct(F.col("ratio"), F.col("captured_at").alias("as_of")),
                 F.struct("captured_at", "capture_id")).alias("_r")
    )
    w = Window.partitionBy(*S.SERIES_KEY).orderBy("_from")
    owned = slots.select(
        *S.SERIES_KEY, "_from", F.col("_r.ratio").alias("ratio"), F.col("_r.as_of").alias("as_of"),
        F.lead("_from").over(w).alias("_next"),
    ).join(span, "source_id")
    until = F.least(
        F.coalesce(F.col("_next") - F.expr("INTERVAL 1 HOUR"), F.col("_grid_end")), F.col("_grid_end")
    )
    owned = owned.where(F.col("_from") <= until)
    return owned.select(
        *S.SERIES_KEY,
        F.explode(F.sequence(F.col("_from"), until, F.expr("INTERVAL 1 HOUR"))).alias("hour"),
        "ratio", "as_of",
    )


def season_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each series' ratio moved from its first posted value to its latest."""
    snaps = series_snapshots(spark, base_dir).where(F.col("ratio").isNotNull())
    g = snaps.groupBy(*S.SERIES_KEY).agg(
        F.min_by(F.struct("label", "ratio"), "label").alias("_f"),
        F.max_by(F.struct("label", "ratio"), "label").alias("_l"),
    )
    return g.select(
        *S.SERIES_KEY,
        F.col("_f.label").alias("first_label"), F.col("_f.ratio").alias("first_ratio"),
        F.col("_l.label").alias("last_label"), F.col("_l.ratio").alias("last_ratio"),
        (parse_ratio("_l.ratio") - parse_ratio("_f.ratio")).alias("change"),
    )


def watched_keyword(unit: str = "unit", words: list[str] = WATCHED_UNITS):
    """The first watched word the unit contains, else NULL."""
    expr = None
    for w in reversed(words):
        hit = F.when(F.col(unit).contains(w), F.lit(w))
        expr = hit if expr is None else hit.otherwise(expr)
    return expr


def keyword_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest ratios of watched health-science units across all sources."""
    latest = S.latest_per_series(series_snapshots(spark, base_dir))
    tagged = latest.withColumn("keyword", watched_keyword())
    return tagged.where(F.col("keyword").isNotNull()).select(
        *S.SERIES_KEY, "keyword", "latest_label", "ratio", "ratio_value"
    )


def daily_source_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and local day: captures, and totals at the day's last capture."""
    prepare(spark)
    prof = read_profiles(spark, base_dir).select("source_id", "time_zone")
    h = S.dedupe_history(read_history(spark, base_dir).join(prof, "source_id"))
    caps = h.groupBy("capture_id", "source_id", "captured_at", "time_zone").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(
            F.sum(F.when(~is_total_row("unit"), parse_count("applicants"))), F.lit(0)
        ).cast("bigint").alias("applicants_total"),
    )
    day = F.to_date(F.from_utc_timestamp("captured_at", F.col("time_zone"))).alias("day")
    g = caps.groupBy("source_id", day).agg(
        F.count(F.lit(1)).alias("captures"),
        F.max_by(F.struct("capture_id", "captured_at", "records", "applicants_total"),
                 F.struct("captured_at", "capture_id")).alias("_l"),
    )
    return g.select(
        "source_id", "day", "captures",
        F.col("_l.capture_id").alias("last_capture_id"), F.col("_l.captured_at").alias("last_captured_at"),
        F.col("_l.records").alias("records"), F.col("_l.applicants_total").alias("applicants_total"),
    )


def unit_rank_per_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of every series within its source at every minute, by ratio."""
    cand = series_snapshots(spark, base_dir).withColumn("ratio_value", parse_ratio("ratio")).where(
        F.col("ratio_value").isNotNull() & S.not_total()
    )
    part = Window.partitionBy("source_id", "label")
    return cand.select(
        *S.SERIES_KEY, "label", "ratio_value",
        F.dense_rank().over(part.orderBy(F.desc("ratio_value"))).cast("int").alias("rank"),
        F.count(F.lit(1)).over(part).cast("int").alias("candidates"),
    )


def unit_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same unit name across institutions at their latest captures."""
    snaps = latest_snapshots(spark, base_dir)
    cand = snaps.withColumn("ratio_value", parse_ratio("ratio")).where(
        F.col("ratio_value").isNotNull() & S.not_total()
    )
    return cand.groupBy("unit").agg(
        F.count_distinct("source_id").alias("sources"),
        F.count(F.lit(1)).alias("series"),
        F.min("ratio_value").alias("min_ratio"),
        F.max("ratio_value").alias("max_ratio"),
        F.avg("ratio_value").alias("avg_ratio"),
    )


def ratio_movers_24h(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` series per source whose ratio rose most over its last 24 hours.

    Compares a source's latest minute with its greatest minute at least 24
    hours before; only the captures of those two are resolved.
    """
    prepare(spark)
    history, profiles = read_history(spark, base_dir), read_profiles(spark, base_dir)
    minutes = S.source_minutes(history, profiles)
    latest = minutes.groupBy("source_id").agg(F.max("label").alias("_now"))
    cutoff = F.date_format(F.to_timestamp("_now", LABEL_FORMAT) - F.expr("INTERVAL 24 HOURS"), LABEL_FORMAT)
    compared = minutes.join(latest, "source_id").where(F.col("label") <= cutoff).groupBy("source_id").agg(
        F.max("label").alias("_then"), F.first("_now").alias("_now"))
    zones = profiles.select("source_id", "time_zone")
    wanted = history.join(zones, "source_id").join(compared, "source_id").where(
        minute_label("captured_at", "time_zone").isin(F.col("_then"), F.col("_now"))).select(*history.columns)
    both = S.first_wins(S.observations(wanted, profiles)).groupBy(*S.SERIES_KEY).agg(
        parse_ratio(F.min_by("ratio", "label")).alias("then_value"),
        parse_ratio(F.max_by("ratio", "label")).alias("now_value"), F.count(F.lit(1)).alias("_minutes"),
    ).where((F.col("_minutes") == 2) & F.col("now_value").isNotNull() & F.col("then_value").isNotNull() & S.not_total())
    both = both.withColumn("rise", F.col("now_value") - F.col("then_value"))
    w = Window.partitionBy("source_id").orderBy(F.desc("rise"), *series_order())
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("source_id", "rank", "track", "college", "unit", "quota", "occurrence",
                         "then_value", "now_value", "rise")


def source_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series, places, applicants and overall ratio of each source at its latest minute."""
    snaps = latest_snapshots(spark, base_dir)
    return S.counts_totals(snaps, "source_id", "latest_label").select(
        "source_id", "latest_label", "series", "quota_total", "applicants_total", "ratio"
    )


def ratio_intervals(snapshots: DataFrame) -> DataFrame:
    """Runs of successive minutes in which a series showed the same ratio.

    A run holds until the next one begins (``valid_to``); minutes without a
    ratio end nothing.
    """
    series = Window.partitionBy(*S.SERIES_KEY)
    changed = F.coalesce(F.lag("ratio").over(series.orderBy("label")) != F.col("ratio"), F.lit(True))
    shown = snapshots.where(F.col("ratio").isNotNull()).select(*S.SERIES_KEY, "label", "ratio", changed.alias("_new"))
    runs = shown.withColumn("_run", F.count_if("_new").over(series.orderBy("label"))).groupBy(*S.SERIES_KEY, "_run").agg(
        F.min("label").alias("valid_from"), F.max("label").alias("last_seen"), F.first("ratio").alias("ratio"),
        F.count(F.lit(1)).alias("labels"),
    )
    return runs.select(*S.SERIES_KEY, "valid_from", F.lead("valid_from").over(series.orderBy("_run")).alias("valid_to"),
                       "last_seen", "ratio", "labels")


def ratio_change_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history as intervals of unchanged ratio, stored as table ``ratio_intervals``."""
    rows = ratio_intervals(series_snapshots(spark, base_dir))
    path = publish_table(spark, rows.repartitionByRange("source_id", "college", "unit", "valid_from"), "ratio_intervals")
    return spark.read.schema(rows.schema).parquet(path)


def same_minute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series captured more than once in a minute whose captures disagree."""
    obs = series_observations(spark, base_dir)
    when_ratio = F.when(S.has_ratio("ratio"), F.struct("captured_at", "capture_id"))
    g = obs.groupBy(*S.SERIES_KEY, "label").agg(
        F.count_distinct("capture_id").cast("int").alias("captures"),
        F.array_sort(F.collect_set(F.when(S.has_ratio("ratio"), F.col("ratio")))).alias("ratios"),
        F.min_by("ratio", when_ratio).alias("kept"),
    )
    return g.where((F.col("captures") >= 2) & (F.size("ratios") >= 2)).select(
        *S.SERIES_KEY, "label", "captures", "ratios", "kept"
    )


def history_capture_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, repeated label sets, empty ratios and total rows of each saved capture."""
    prepare(spark)
    h = S.dedupe_history(read_history(spark, base_dir))
    keys = [strip(c).alias(c) for c in ("track", "division", "college", "unit", "quota")]
    h = h.select("capture_id", "source_id", "captured_at", "row_order", "ratio", *keys)
    same = Window.partitionBy("capture_id", "track", "division", "college", "unit", "quota").orderBy("row_order")
    h = h.withColumn("_n", F.row_number().over(same))
    r = strip("ratio")
    return h.groupBy("capture_id", "source_id", "captured_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated"),
        F.count(F.when(r.isNull() | (r == "") | (r == "-"), 1)).alias("empty_ratio"),
        F.count(F.when(is_total_row("unit"), 1)).alias("total_rows"),
        F.min("row_order").alias("first_row_order"),
        F.max("row_order").alias("last_row_order"),
    )


def approx_distinct_series(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each source's distinct series, with exact record counts.

    ``rsd`` 0.01 keeps the estimate well inside a 5% error bound while the
    sketch stays a few kilobytes per source, so it merges map-side.
    """
    obs = series_observations(spark, base_dir)
    key = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in S.SERIES_KEY[1:]],
                     *[F.col(c).isNull() for c in S.SERIES_KEY[1:]])
    return obs.groupBy("source_id").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("series_estimate"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_ratio_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each source's ratios."""
    prepare(spark)
    h = S.dedupe_history(read_history(spark, base_dir)).select(
        "source_id", parse_ratio("ratio").alias("v")
    ).where(F.col("v").isNotNull())
    g = h.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return g.select("source_id", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99"))
