"""Series identity and snapshot resolution over the saved history.

A *series* is one line of a board followed through time: its source, the
profile's label values, its quota and its *occurrence* (the how-many-th
record with those values on the same page, so equal-looking rows stay
apart).  A *snapshot* is identified by its minute label in the source's time
zone.  When a minute was captured more than once, the earliest capture with a
non-empty ratio wins, so a rerun within the same minute never overwrites it.

Shuffle plan: ``observations`` hash-partitions the history by ``capture_id``
once; de-duplication and the occurrence window reuse that partitioning.
``first_wins`` is one aggregation keyed by series and minute with map-side
partial aggregation, which keeps a hot source spread over its many series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardtrend.functions.text import is_total_row, parse_count, parse_ratio, strip
from boardtrend.functions.time import minute_label
from boardtrend.session import once, stored

LABEL_FIELDS = ["track", "division", "college", "unit"]
SERIES_KEY = ["source_id", "track", "college", "unit", "quota", "occurrence"]
SERIES_LABELS = ["track", "college", "unit"]


def dedupe_history(history: DataFrame) -> DataFrame:
    """History rows with replayed copies removed, partitioned by capture.

    Copies share ``(capture_id, row_order)``, so de-duplicating on that key
    equals removing identical rows, and the hash exchange on ``capture_id``
    is the one later per-capture windows need.
    """
    return once(history, "capture_id", "row_order")


def _label_value(field: str) -> Column:
    return F.when(F.array_contains(F.col("label_columns"), F.lit(field)), strip(field))


def observations(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cleaned history of profiled sources with occurrence and minute label.

    Text is stripped; label fields outside the profile's ``label_columns``
    become NULL.  Columns: capture_id, source_id, captured_at, row_order,
    track, division, college, unit, quota, applicants, ratio, occurrence,
    label, label_columns, time_zone.
    """
    prof = profiles.select("source_id", "label_columns", "time_zone")
    h = dedupe_history(history.join(prof, "source_id"))
    h = h.select(
        "capture_id", "source_id", "captured_at", "row_order",
        *[_label_value(f).alias(f) for f in LABEL_FIELDS],
        strip("quota").alias("quota"),
        strip("applicants").alias("applicants"),
        strip("ratio").alias("ratio"),
        "label_columns", "time_zone",
    )
    same = Window.partitionBy("capture_id", *LABEL_FIELDS, "quota").orderBy("row_order")
    return h.withColumn("occurrence", F.row_number().over(same).cast("int")).withColumn(
        "label", minute_label("captured_at", "time_zone")
    )


def has_ratio(c: Column | str = "ratio") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != F.lit(""))


def first_wins(obs: DataFrame) -> DataFrame:
    """One row per series and minute label, resolving repeated captures.

    ratio: from the earliest capture (captured_at, then capture_id) with a
    non-empty ratio, else NULL.  applicants: from that capture, else from the
    earliest capture.  row_order: from the latest capture.  captures: the
    number of captures of the series in that minute.
    """
    when_ratio = F.when(has_ratio("ratio"), F.struct("captured_at", "capture_id"))
    order = F.struct("captured_at", "capture_id")
    return (
        obs.groupBy(*SERIES_KEY, "label")
        .agg(
            F.min_by("ratio", when_ratio).alias("ratio"),
            F.min_by("applicants", when_ratio).alias("_app_ratio"),
            F.max(has_ratio("ratio")).alias("_has_ratio"),
            F.min_by("applicants", order).alias("_app_first"),
            F.max_by("row_order", order).alias("row_order"),
            # A series has at most one record per capture (occurrence keeps
            # equal rows apart), so counting records counts distinct captures.
            F.count(F.lit(1)).cast("int").alias("captures"),
        )
        .withColumn("applicants", F.when(F.col("_has_ratio"), F.col("_app_ratio")).otherwise(F.col("_app_first")))
        .drop("_app_ratio", "_has_ratio", "_app_first")
    )


def snapshot_columns(df: DataFrame) -> DataFrame:
    return df.select(*SERIES_KEY, "label", "ratio", "applicants", "row_order", "captures")


def latest_per_series(snapshots: DataFrame) -> DataFrame:
    """Each series' value at its latest minute with a non-NULL ratio."""
    latest = (
        snapshots.where(F.col("ratio").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(F.max_by(F.struct("label", "ratio", "applicants"), "label").alias("_l"))
    )
    return latest.select(
        *SERIES_KEY,
        F.col("_l.label").alias("latest_label"),
        F.col("_l.ratio").alias("ratio"),
        F.col("_l.applicants").alias("applicants"),
        parse_ratio("_l.ratio").alias("ratio_value"),
    )


def source_latest_label(snapshots: DataFrame) -> DataFrame:
    """Each source's greatest minute label (one small row per source)."""
    return snapshots.groupBy("source_id").agg(F.max("label").alias("latest_label"))


def source_minutes(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """The distinct minute labels of each profiled source, from its capture times alone."""
    zones = profiles.select("source_id", "time_zone")
    return history.select("source_id", "captured_at").join(zones, "source_id").select(
        "source_id", minute_label("captured_at", "time_zone").alias("label")).distinct()


def latest_minute(history: DataFrame) -> DataFrame:
    """History rows of the captures in each source's latest minute."""
    last = history.groupBy("source_id").agg(F.max("captured_at").alias("_last"))
    minute = F.date_trunc("minute", "captured_at") == F.date_trunc("minute", "_last")
    return history.join(last, "source_id").where(minute).drop("_last")


def at_latest_label(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows taken at their source's latest minute label."""
    latest = source_latest_label(snapshots)
    return snapshots.join(latest, "source_id").where(F.col("label") == F.col("latest_label"))


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   keys: tuple[str, ...] = ("source_id",)) -> DataFrame:
    """Number the rows of each group of ``keys`` from 1 in ``order``, as column ``name``.

    Rows are range-partitioned by keys and order, so that a large group
    spreads over many tasks; a row's number is its place in its own part plus
    the rows of the group's earlier parts.  Null keys are equal.
    """
    part = [*keys, "_part"]
    rows = df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).transform(stored)
    sizes = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part")) - F.col("_rows")
    place = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
    sizes = sizes.select(*[F.col(c).alias(f"_of_{c}") for c in part], before.alias("_before"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in part]
    return rows.withColumn("_place", place).join(sizes, same).select(
        *df.columns, (F.col("_before") + F.col("_place")).cast("bigint").alias(name))


def not_total(unit: str = "unit") -> Column:
    """True unless the unit is a board's total row (NULL units count as not total)."""
    return ~is_total_row(unit)


def counts_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Series count, summed parseable quota and applicants, and overall ratio.

    Total rows of a board add nothing, but keep their group in the result.
    """
    own = not_total()
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.when(own, 1)).alias("series"),
            F.coalesce(F.sum(F.when(own, parse_count("quota"))), F.lit(0)).cast("bigint").alias("quota_total"),
            F.coalesce(F.sum(F.when(own, parse_count("applicants"))), F.lit(0)).cast("bigint").alias("applicants_total"),
        )
        .withColumn(
            "ratio",
            F.when(F.col("quota_total") != 0, F.col("applicants_total") / F.col("quota_total")),
        )
    )
