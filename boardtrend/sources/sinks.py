"""Writers for the history, rejects, quarantine and report tables.

The history is long and append-only, partitioned by capture date, so a new
capture never rewrites what is stored.  A capture already present is never
appended again, which makes every writer safe to rerun.  No writer overwrites
a path that its own input reads from.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.session import work_path
from boardtrend.sources.tables import HISTORY_SCHEMA


NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")  # no folder yet, or one without files


def try_read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolve the listing now so a missing path fails here
        return df
    except AnalysisException as error:
        if error.getCondition() in NOT_WRITTEN:
            return None
        raise


def with_capture_date(df: DataFrame) -> DataFrame:
    return df.withColumn("capture_date", F.to_date("captured_at"))


def append_new_captures(spark: SparkSession, records: DataFrame, path: str,
                        saved: DataFrame | None = None) -> None:
    """Append records of captures that neither the table at ``path`` nor ``saved`` holds.

    Existing captures are left as they are, so a replayed or re-run capture
    is never written twice.  Only the capture dates that ``records`` have are
    read from the table.
    """
    new = with_capture_date(records.select(*[f.name for f in HISTORY_SCHEMA.fields]))
    existing = try_read(spark, path)
    if existing is not None:
        dates = [r[0] for r in new.select("capture_date").distinct().collect()]  # the days of a season at most
        known = existing.where(F.col("capture_date").isin(dates) | F.col("capture_date").isNull())
        new = new.join(known.select("capture_id").distinct(), "capture_id", "left_anti")
    if saved is not None:
        new = new.join(saved.select("capture_id").distinct(), "capture_id", "left_anti")
    keys = ["capture_date", "source_id", "captured_at", "row_order"]
    new = new.repartitionByRange(*keys).sortWithinPartitions(*keys)
    new.write.mode("append").partitionBy("capture_date").parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to a table (rejects, quarantine), optionally partitioned."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    partition_by: str | None = None) -> None:
    """Append rows whose ``keys`` (NULLs equal) the table at ``path`` does not hold yet."""
    existing = try_read(spark, path)
    new = df
    if existing is not None:
        old = existing.select(*[existing[k].alias(f"_old_{k}") for k in keys]).distinct()
        cond = [df[k].eqNullSafe(old[f"_old_{k}"]) for k in keys]
        new = df.join(old, cond, "left_anti")
    append_rows(new, path, partition_by)


def publish_table(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None,
                  source: str = "parquet") -> str:
    """Write ``df`` as a new version and point catalog table ``name`` at it.

    The catalog is switched only after the write has succeeded.
    """
    path = work_path(spark, "tables", name, f"v-{uuid.uuid4().hex[:12]}")
    writer = df.write.format(source).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=source)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return path
