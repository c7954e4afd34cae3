from pyspark.sql import functions as F

from boardtrend.functions.text import parse_count, parse_ratio, strip
from boardtrend.functions.time import minute_label


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_removes_unicode_spaces(spark):
    assert _one(spark, strip, " \t 학과 　\n") == "학과"
    assert _one(spark, strip, None) is None


def test_parse_ratio(spark):
    for text, want in [("12.40 : 1", 12.4), ("12.40:1", 12.4), (" 3 : 1 ", 3.0), ("", None),
                       ("-", None), ("note", None), (None, None), ("1.5 : 2", None)]:
        assert _one(spark, parse_ratio, text) == want, text


def test_parse_count(spark):
    for text, want in [("1,204", 1204), (" 37 ", 37), ("", None), ("-", None), ("1.5", None), (None, None)]:
        assert _one(spark, parse_count, text) == want, text


def test_minute_label_in_zone(spark):
    df = spark.createDataFrame([("2026-09-08 15:00:59",)], "t string").select(
        F.to_timestamp("t").alias("ts"), F.lit("Asia/Seoul").alias("tz"))
    assert df.select(minute_label("ts", "tz")).first()[0] == "2026-09-09 00:00"
