"""Where hourly reports gave outdated ratios, because captures already taken arrived only later.

A report at a full hour knows the records that have arrived by then.  Set beside all
records captured by then, it may show an older ratio or none.  Both views only change
when a record is captured or arrives, so each series gets one row per hour with a
change, and only stretches in which the views differ are written out hour by hour.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardtrend.functions.time import local_time
from boardtrend.operators import series as S
from boardtrend.plans.season import arrival_times, season_history
from boardtrend.session import prepare
from boardtrend.sources.tables import read_history, read_profiles


def next_full_hour(local: Column) -> Column:
    """The first full hour that is not before ``local``."""
    almost = F.make_dt_interval(mins=F.lit(59), secs=F.lit(Decimal("59.999999")))
    return F.date_trunc("hour", local + almost)


def restatements(observed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Full hours of each source's window at which a series' latest ratio was another than that known then.

    ``observed`` are observations with ``known_at``, the time at which a record
    reached the store; a record without one is known from its capture on.
    """
    hour = F.make_dt_interval(hours=F.lit(1))
    # The latest minute counts, and in it the earliest capture with a ratio.
    shown = F.struct("label", (-F.unix_micros("captured_at")).alias("earlier"), (-F.col("capture_id")).alias("smaller"), "ratio")
    known = F.greatest("captured_at", "known_at")
    changes = F.array(*[F.struct(next_full_hour(local_time(at, "time_zone")).alias("hour"), F.lit(view).alias("view"))
                        for at, view in ((F.col("captured_at"), "actual"), (known, "shown"))])
    with_ratio = observed.where(S.has_ratio() & F.col("captured_at").isNotNull())
    hours = with_ratio.select(*S.SERIES_KEY, shown.alias("record"), F.inline(changes)).groupBy(*S.SERIES_KEY, "hour").agg(
        *[F.max(F.when(F.col("view") == view, F.col("record"))).alias(view) for view in ("shown", "actual")])
    upto = Window.partitionBy(*S.SERIES_KEY).orderBy("hour")
    views = hours.select(*S.SERIES_KEY, "hour", F.lead("hour").over(upto).alias("until"),
                         *[F.max(view).over(upto).alias(view) for view in ("shown", "actual")])
    same = F.col("shown.label").eqNullSafe(F.col("actual.label")) & F.col("shown.ratio").eqNullSafe(F.col("actual.ratio"))

    window = profiles.where(F.col("opens_at").isNotNull() & F.col("closes_at").isNotNull()).select(
        "source_id", "time_zone", (F.date_trunc("hour", local_time("opens_at", "time_zone")) + hour).alias("first"),
        F.date_trunc("hour", local_time("closes_at", "time_zone")).alias("last"))
    apart = views.where(~same).join(window, "source_id").withColumns({
        "first": F.greatest("first", "hour"), "last": F.least("last", F.col("until") - hour)})
    return apart.where(F.col("first") <= F.col("last")).withColumn("at", F.explode(F.sequence("first", "last", hour))).select(
        *S.SERIES_KEY, F.to_utc_timestamp("at", F.col("time_zone")).alias("check_at"),
        F.col("shown.label").alias("shown_label"), F.col("shown.ratio").alias("shown_ratio"),
        F.col("actual.label").alias("actual_label"), F.col("actual.ratio").alias("actual_ratio"))


def report_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly reports over the season history that late captures prove outdated.

    Saved records are known from their capture on, those of the feeds from the
    arrival of their capture's last row.
    """
    prepare(spark)
    profiles, key = read_profiles(spark, base_dir), ["capture_id", "row_order"]
    observed = S.observations(season_history(spark, base_dir), profiles)
    saved = read_history(spark, base_dir).select(*key, F.lit(True).alias("saved")).distinct().hint("merge")  # too many to broadcast
    observed = observed.join(saved, key, "left").join(arrival_times(spark, base_dir), "capture_id", "left")
    return restatements(observed.withColumn("known_at", F.when(F.col("saved"), F.col("captured_at")).otherwise(F.col("known_at"))), profiles)
