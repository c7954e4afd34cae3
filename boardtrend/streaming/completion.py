"""Records of captures whose rows arrive in parts: built once when the rows have stopped, and again after late ones.

How a capture's rows fall into versions depends on their arrival times alone, not on how
the stream delivers them.  The stream's clock is the greatest arrival time it has seen.
A capture waits until the clock is past its last row by the quiet time; then all of its
versions are built from its staged rows.  Rows that come later, however late, make it
wait again.  What still waits when the stream ends is built for the result, and stays on
the waiting list for the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardtrend.operators import layouts as L
from boardtrend.operators import records as R
from boardtrend.operators.rules import LAYOUT_RULES, RECORD_FIELDS, RECORDS_TYPE, apply_rules
from boardtrend.session import prepare, stored
from boardtrend.sources import sinks, versions
from boardtrend.sources.tables import HISTORY_COLUMNS, ROW_CELLS_SCHEMA, read_profiles
from boardtrend.streaming.jobs import job_path, run, stream_table

QUIET_MINUTES = 10
SUMMARY = ["capture_id", "version", "source_id", "completed_at", "rows", "records"]
BUILT = ("capture_id long, version int, source_id string, captured_at timestamp, completed_at timestamp, rows long, records long, "
         f"built {RECORDS_TYPE}, batch_id int")
WAITING = "capture_id long, capture_date date, last_at timestamp, batch_id int"


def capture_versions(rows: DataFrame, profiles: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Every version of the captures that ``rows`` (all rows of some captures) belong to.

    A row that arrives more than ``quiet_minutes`` after the one before starts a
    version, which also holds the rows of all earlier ones.  ``built`` are the records
    of a capture's last version, null for the others.  Rows of sources without a
    profile are left out; a repeated row counts from its first arrival.
    """
    capture = Window.partitionBy("capture_id")
    arrival = capture.orderBy("ingested_at", "row_idx")
    copy = F.row_number().over(Window.partitionBy("capture_id", "row_idx").orderBy("ingested_at"))
    once = rows.join(R.profiles_for(profiles), "source_id").repartition("capture_id").withColumn("_copy", copy).where("_copy = 1")
    pause = F.col("ingested_at") - F.lag("ingested_at").over(arrival) > F.make_dt_interval(mins=F.lit(quiet_minutes))
    numbered = once.withColumn("_pause", F.coalesce(pause, F.lit(False)).cast("int")).withColumn(
        "_version", (F.sum("_pause").over(arrival) + 1).cast("int")).withColumn("_last", F.max("_version").over(capture))
    # From here on each version is a page of its own to the layout rules.
    held = numbered.withColumn("version", F.explode(F.sequence("_version", "_last"))).withColumn(
        "capture_id", F.struct("capture_id", "version", (F.col("version") == F.col("_last")).alias("last"))).drop("_copy", "_pause", "_version", "_last", "version")
    held = stored(held)
    pages = held.groupBy("capture_id").agg(
        F.first("source_id").alias("source_id"), F.min("captured_at").alias("captured_at"), F.max("ingested_at").alias("completed_at"), F.count("*").alias("rows"))
    emitted = apply_rules(L.select_rows(R.readable_rows(held)), LAYOUT_RULES).groupBy("capture_id").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("row_idx", "emit")))["emit"]).alias("built"))  # a page has few rows
    found = pages.join(emitted, "capture_id", "left").withColumn("built", F.coalesce("built", F.array().cast(RECORDS_TYPE)))
    return found.select("capture_id.capture_id", "capture_id.version", "source_id", "captured_at", "completed_at", "rows",
                        F.size("built").cast("bigint").alias("records"), F.when(F.col("capture_id.last"), F.col("built")).alias("built"))


def version_records(built: DataFrame) -> DataFrame:
    """History rows of each capture's last version."""
    rows = built.select("capture_id", "source_id", "captured_at", F.posexplode("built").alias("row_order", "record"))
    return rows.withColumn("row_order", F.col("row_order").cast("bigint")).select(
        "capture_id", "source_id", "captured_at", "row_order", *[f"record.{name}" for name in RECORD_FIELDS]).select(*HISTORY_COLUMNS)


def capture_completion_stream(spark: SparkSession, base_dir: str, trigger: dict | None = None,
                              quiet_minutes: int = QUIET_MINUTES, max_files: int | None = None) -> DataFrame:
    """Every version of every capture in the row feed; the records of the last ones are stored as a history.

    A batch that runs again after a stop writes the same rows again, and readers take them once.
    """
    prepare(spark)
    profiles = read_profiles(spark, base_dir)
    staged, waiting, built = (job_path(spark, base_dir, "completion", name) for name in ("staged", "waiting", "built"))

    def build(captures: DataFrame) -> DataFrame | None:
        """All versions of some captures, from their staged rows."""
        dates = [row[0] for row in captures.select("capture_date").distinct().collect()]  # the days of a season at most
        if not dates:
            return None
        on_dates = F.col("capture_date").isin([date for date in dates if date]) | (F.col("capture_date").isNull() & F.lit(None in dates))
        rows = spark.read.parquet(staged).where(on_dates).select(*ROW_CELLS_SCHEMA.names)
        return capture_versions(rows.join(captures.select("capture_id"), "capture_id", "left_semi"), profiles, quiet_minutes)

    def keep(rows: DataFrame, path: str, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = sinks.with_capture_date(batch)
        sinks.append_rows(batch, staged, partition_by="capture_date")
        arrived = batch.select("capture_id", "capture_date", F.col("ingested_at").alias("last_at"))
        before = sinks.try_read(spark, waiting, WAITING)
        if before is not None:
            arrived = arrived.unionByName(before.where(F.col("batch_id") == batch_id - 1).drop("batch_id"))
        open_captures = stored(arrived.groupBy("capture_id").agg(F.max("capture_date").alias("capture_date"), F.max("last_at").alias("last_at")))
        clock = open_captures.agg(F.max("last_at")).first()[0]
        quiet = F.coalesce(F.lit(clock).cast("timestamp") - F.col("last_at") > F.make_dt_interval(mins=F.lit(quiet_minutes)), F.lit(False))
        finished = build(open_captures.where(quiet))
        if finished is not None:
            keep(finished, built, batch_id)
        keep(open_captures.where(~quiet), waiting, batch_id)

    stream = stream_table(spark, base_dir, "row_cells", ROW_CELLS_SCHEMA, max_files)
    run(stream, handle, job_path(spark, base_dir, "completion", "checkpoint"), trigger)

    done, left = sinks.try_read(spark, built, BUILT), sinks.try_read(spark, waiting, WAITING)
    done = spark.createDataFrame([], BUILT) if done is None else done
    newest = F.max("batch_id").over(Window.partitionBy("capture_id"))
    done = done.withColumn("_newest", newest).where("batch_id = _newest").drop("batch_id", "_newest").dropDuplicates(["capture_id", "version"])
    if left is not None:
        left = left.where(F.col("batch_id") == (left.agg(F.max("batch_id")).first()[0] or 0))
        rest = build(left)
        if rest is not None:
            done = done.join(left.select("capture_id"), "capture_id", "left_anti").unionByName(rest)
    done = stored(done)
    versions.update(spark, job_path(spark, base_dir, "completion", "history"), version_records(done))
    return done.select(*SUMMARY)
