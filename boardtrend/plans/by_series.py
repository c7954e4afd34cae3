"""The history stored by series, so that questions about series need not move it again.

Records go to a bucketed table with their cleaned labels, occurrence and minute.
All records of a series lie in one bucket, next to each other; Spark knows that, and
aggregates and joins by series where the data is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from boardtrend.operators import series as S
from boardtrend.plans.trend import trend
from boardtrend.session import prepare, work_path
from boardtrend.sources.tables import read_history, read_profiles

TABLE = "history_by_series"
BUCKETS = 64
STORED = [*S.SERIES_KEY, "label", "captured_at", "capture_id", "row_order", "applicants", "ratio"]


def store_by_series(observations: DataFrame, table: str = TABLE, buckets: int = BUCKETS) -> DataFrame:
    """Write observations as bucketed catalog table ``table`` and return it.

    ``buckets`` should grow with the history: a bucket is read by one task, and a
    file of some hundred MB suits it well.
    """
    spark = observations.sparkSession
    path = work_path(spark, "tables", table, f"v-{uuid.uuid4().hex[:12]}")
    rows = observations.select(*STORED).repartition(buckets, *S.SERIES_KEY)  # one file for each bucket
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    rows.write.bucketBy(buckets, *S.SERIES_KEY).sortBy(*S.SERIES_KEY).option("path", path).saveAsTable(table)
    return spark.table(table)


def history_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend of every series, from the saved history stored by series."""
    prepare(spark)
    observations = S.observations(read_history(spark, base_dir), read_profiles(spark, base_dir))
    return trend(S.first_wins(store_by_series(observations)))
