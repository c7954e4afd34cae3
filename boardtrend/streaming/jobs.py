"""Structured Streaming jobs over the stored feeds.

Each job reads one table folder as a file stream, so new files dropped into
it are picked up as they arrive, and keeps its progress in a checkpoint
folder: a stopped job resumes where it left off and never reads a file
twice.  Work that needs whole captures or ordered windows (which streaming
DataFrames reject) runs per micro-batch in ``foreachBatch`` with the batch
library functions; every write is keyed so a replayed batch changes nothing.

Each job runs with an ``availableNow`` trigger by default (process what has
arrived, then stop), which suits scheduled runs; pass another trigger for a
continuously running query.  Results live in tables below the checkpoint
root, namespaced by the input folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardtrend.operators import records as R
from boardtrend.operators import series as S
from boardtrend.plans.history import parsed_records, upsert
from boardtrend.plans.operations import capture_status, usable_captures
from boardtrend.session import once, prepare, stored, work_path
from boardtrend.sources import sinks, versions
from boardtrend.sources.tables import (
    CAPTURES_SCHEMA,
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    ROW_CELLS_SCHEMA,
    read_history,
    read_profiles,
)
from boardtrend.plans import pages as P

AVAILABLE_NOW = {"availableNow": True}
STAGED_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("capture_date", T.DateType())])


def stream_table(spark: SparkSession, base_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name``: a single file, or a folder that may get more of them.

    The path is written as a pattern that only the table's own name fits,
    since a file stream takes a plain path for a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base_dir}/{name}.parque[t]")


def job_path(spark: SparkSession, base_dir: str, job: str, *parts: str) -> str:
    """Work folder of one streaming job over one input folder."""
    tag = hashlib.sha1(base_dir.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "streams", job, tag, *parts)


def run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None) -> None:
    """Run a ``foreachBatch`` query and wait for it when the trigger is finite."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or AVAILABLE_NOW)).start())
    if (trigger or AVAILABLE_NOW).get("availableNow") or (trigger or {}).get("once"):
        q.awaitTermination()


def quarantine_stream(spark: SparkSession, base_dir: str, trigger: dict | None = None) -> DataFrame:
    """Route arriving captures: usable pages to the page store, the rest to quarantine.

    Replays are removed within a batch and against everything already
    routed, so the quarantine holds each unusable capture once.
    """
    prepare(spark)
    profiles = read_profiles(spark, base_dir)
    store, quarantine = job_path(spark, base_dir, "quarantine", "page_store"), job_path(
        spark, base_dir, "quarantine", "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = capture_status(batch, profiles).persist()
        ok = batch.join(status.where(F.col("status") == "ok").select("capture_id"), "capture_id", "left_semi")
        ok = once(ok, "capture_id").withColumn("capture_date", F.to_date("captured_at"))
        sinks.append_new_keys(spark, ok, store, ["capture_id"], partition_by="capture_date")
        sinks.append_new_keys(spark, status.where(F.col("status") != "ok"), quarantine, ["capture_id"])
        status.unpersist()

    stream = stream_table(spark, base_dir, "captures", CAPTURES_SCHEMA)
    run(stream, handle, job_path(spark, base_dir, "quarantine", "checkpoint"), trigger)
    out = sinks.try_read(spark, quarantine)
    if out is None:
        return capture_status(spark.createDataFrame([], CAPTURES_SCHEMA), profiles)
    return out


def latest_ratio_stream(spark: SparkSession, base_dir: str, trigger: dict | None = None) -> DataFrame:
    """Each series' current ratio, kept up to date as history rows arrive.

    State across micro-batches is the staged history and one resolved row per
    series and minute.  A batch resolves only the minutes that it has rows
    for, from all their staged rows, and writes them as a new version; late
    rows, replays and restarts so leave the same result as a batch run over
    the whole table.
    """
    prepare(spark)
    profiles = read_profiles(spark, base_dir)
    staged, minutes = job_path(spark, base_dir, "latest", "staged"), job_path(spark, base_dir, "latest", "minutes")
    minute = F.date_trunc("minute", "captured_at").alias("minute")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_rows(sinks.with_capture_date(batch), staged, partition_by="capture_date")
        touched = batch.select("source_id", minute).distinct()
        dates = [r[0] for r in touched.select(F.to_date("minute")).distinct().collect()]  # the days of a season at most
        rows = spark.read.schema(STAGED_SCHEMA).parquet(staged).where(
            F.col("capture_date").isin(dates))
        rows = rows.select(*HISTORY_COLUMNS, minute).join(touched, ["source_id", "minute"], "left_semi")
        (S.first_wins(S.observations(rows, profiles)).withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").partitionBy("batch_id").parquet(minutes))

    stream = stream_table(spark, base_dir, "observation_history", HISTORY_SCHEMA)
    run(stream, handle, job_path(spark, base_dir, "latest", "checkpoint"), trigger)
    built = sinks.try_read(spark, minutes)
    if built is None:
        return S.latest_per_series(S.first_wins(S.observations(spark.createDataFrame([], HISTORY_SCHEMA), profiles)))
    newest = F.max("batch_id").over(Window.partitionBy("source_id", "label"))
    return S.latest_per_series(built.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")))


def compare_latest(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Current ratios of the stream beside those of the batch job, and whether they agree."""
    fields = {"latest_label": "label", "ratio": "ratio", "applicants": "applicants"}

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*S.SERIES_KEY, *[F.col(c).alias(f"{name}_{short}") for c, short in fields.items()],
                         F.lit(1).alias(f"in_{name}"))

    both = side(streamed, "stream").unionByName(side(batch, "batch"), allowMissingColumns=True)
    values = [f"{name}_{short}" for name in ("stream", "batch") for short in fields.values()]
    both = both.groupBy(*S.SERIES_KEY).agg(*[F.max(v).alias(v) for v in values],
                                           F.count("in_stream").alias("s"), F.count("in_batch").alias("b"))
    same = (F.col("s") == 1) & (F.col("b") == 1)
    for short in fields.values():
        same = same & F.col(f"stream_{short}").eqNullSafe(F.col(f"batch_{short}"))
    return both.select(*S.SERIES_KEY, *values, same.alias("same"))


def row_feed_records(spark: SparkSession, base_dir: str, job: str, trigger: dict | None = None) -> DataFrame:
    """History rows of the row feed, read as a stream by ``job``.

    Rows of one capture may arrive in several batches; every batch stages
    its new rows and rebuilds the captures it touched from all their staged
    rows, writing them as a new version.  A batch that runs again after a stop
    writes the same version again.  Returns each capture's latest version.
    """
    profiles = read_profiles(spark, base_dir)
    staged = job_path(spark, base_dir, job, "staged")
    versions = job_path(spark, base_dir, job, "records")
    rejects = job_path(spark, base_dir, job, "rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = sinks.try_read(spark, staged, ROW_CELLS_SCHEMA)
        fresh = once(batch, "capture_id", "row_idx")
        if before is not None:
            fresh = fresh.join(before.select("capture_id", "row_idx").hint("merge"), ["capture_id", "row_idx"], "left_anti")
        sinks.append_rows(fresh, staged)
        touched = batch.select("capture_id").distinct()  # also what a stopped run has staged already
        rows = spark.read.schema(ROW_CELLS_SCHEMA).parquet(staged).join(touched, "capture_id", "left_semi")
        records, rej = R.records_from_row_cells(rows, profiles)
        (R.history_rows(records).withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").partitionBy("batch_id").parquet(versions))
        sinks.append_new_keys(spark, rej, rejects, ["capture_id", "row_idx", "reason"])

    stream = stream_table(spark, base_dir, "row_cells", ROW_CELLS_SCHEMA)
    run(stream, handle, job_path(spark, base_dir, job, "checkpoint"), trigger)
    built = sinks.try_read(spark, versions)
    if built is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    newest = F.max("batch_id").over(Window.partitionBy("capture_id"))
    return built.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).select(*HISTORY_COLUMNS)


def stored_history(spark: SparkSession, history: DataFrame, base_dir: str, job: str) -> DataFrame:
    """``history`` as the latest version of the history that ``job`` keeps; only changed capture dates are written."""
    return versions.update(spark, job_path(spark, base_dir, job, "history"), history)


def late_capture_reconcile_stream(spark: SparkSession, base_dir: str, trigger: dict | None = None) -> DataFrame:
    """Extracted rows streamed into records and merged into the saved history.

    The final history has each capture once, keeps the old rows of captures
    already in the starting history, and is stored as a table of its own.
    """
    prepare(spark)
    records = row_feed_records(spark, base_dir, "reconcile", trigger)
    return stored_history(spark, upsert(read_history(spark, base_dir), records), base_dir, "reconcile")


def capture_counts_windowed_stream(spark: SparkSession, base_dir: str, trigger: dict | None = None,
                                   lateness: str = "36 hours") -> DataFrame:
    """Captures per source in ten-minute windows of capture time.

    The watermark follows capture time with a lateness allowance longer
    than the latest deliveries seen (about 30 hours), and replays are
    dropped within that allowance.  Window counts are emitted in update
    mode and kept per batch; the latest emission of each window is its count.
    """
    prepare(spark)
    out = job_path(spark, base_dir, "windowed", "counts")
    stream = stream_table(spark, base_dir, "captures", CAPTURES_SCHEMA).select(
        "capture_id", "source_id", "captured_at").where(F.col("captured_at").isNotNull())
    counts = (stream.withWatermark("captured_at", lateness)
              .dropDuplicatesWithinWatermark(["capture_id"])
              .groupBy("source_id", F.window("captured_at", "10 minutes").alias("w"))
              .agg(F.count(F.lit(1)).alias("captures")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("source_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "captures", F.lit(batch_id).alias("batch_id")).write.mode("append").parquet(out)

    q = (counts.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", job_path(spark, base_dir, "windowed", "checkpoint"))
         .trigger(**(trigger or AVAILABLE_NOW)).start())
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        q.awaitTermination()
    res = sinks.try_read(spark, out)
    if res is None:
        return spark.createDataFrame([], "source_id string, window_start timestamp, window_end timestamp, "
                                         "captures bigint")
    return res.groupBy("source_id", "window_start", "window_end").agg(
        F.max_by("captures", "batch_id").alias("captures"))


def page_records(spark: SparkSession, base_dir: str, job: str, trigger: dict | None = None) -> DataFrame:
    """History rows of stored pages, read as a stream by ``job``.

    Each batch runs the batch pipeline on its captures only; history appends
    skip captures already stored, so restarts and replays neither lose nor
    double a capture.  Unusable captures go to quarantine.
    """
    profiles = read_profiles(spark, base_dir)
    history = job_path(spark, base_dir, job, "history")
    rejects = job_path(spark, base_dir, job, "rejects")
    quarantine = job_path(spark, base_dir, job, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = capture_status(batch, profiles)
        sinks.append_new_keys(spark, status.where(F.col("status") != "ok"), quarantine, ["capture_id"])
        ok = usable_captures(batch, profiles, ["capture_id", "source_id", "captured_at", "html"])
        records, rej = parsed_records(P.parse_pages(ok.join(R.profiles_for(profiles), "source_id")))
        sinks.append_new_captures(spark, R.history_rows(records).transform(stored), history)
        sinks.append_new_keys(spark, rej, rejects, ["capture_id", "row_idx", "reason"])

    stream = stream_table(spark, base_dir, "captures", CAPTURES_SCHEMA)
    run(stream, handle, job_path(spark, base_dir, job, "checkpoint"), trigger)
    out = sinks.try_read(spark, history)
    if out is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return out.select(*HISTORY_COLUMNS)


def ratio_capture_stream(spark: SparkSession, base_dir: str, trigger: dict | None = None) -> DataFrame:
    """Captures ingested as they arrive; returns the history written by this stream."""
    prepare(spark)
    return page_records(spark, base_dir, "capture", trigger)


def live_ratio_stream(spark: SparkSession, base_dir: str, trigger: dict | None = None) -> DataFrame:
    """Every series' current ratio over the saved history and all pages and row feeds that have arrived.

    Each feed keeps its own progress, so a stop in one costs the other
    nothing.  What both have brought so far extends the saved history, which
    is stored before the ratios are read from it.
    """
    prepare(spark)
    feed = row_feed_records(spark, base_dir, "live-rows", trigger)
    pages = page_records(spark, base_dir, "live-pages", trigger)
    season = stored_history(spark, upsert(read_history(spark, base_dir), feed, pages), base_dir, "live-rows")
    return S.latest_per_series(S.first_wins(S.observations(season, read_profiles(spark, base_dir))))
