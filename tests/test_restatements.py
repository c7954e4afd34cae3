"""Reports that late captures prove outdated, against a plain look at every hour."""

import datetime as dt
import random

from boardtrend.plans.restatements import restatements

OPENS, CLOSES = dt.datetime(2026, 9, 9, 0, 20), dt.datetime(2026, 9, 10, 9, 0)
FIELDS = "capture_id long, source_id string, captured_at timestamp, known_at timestamp, track string, college string, unit string, quota string, occurrence int, label string, ratio string, time_zone string"


def plain(records, unit, at):
    """Latest minute with a ratio and the ratio of its earliest capture, among records of one unit up to ``at``."""
    seen = [r for r in records if r[6] == unit and r[10] and r[2] <= at]
    if not seen:
        return None, None
    label = max(r[9] for r in seen)
    return label, min((r[2], r[0], r[10]) for r in seen if r[9] == label)[2]


def test_every_hour_equals_a_plain_search(spark):
    """Made-up records of two units: some arrive hours late, some have no ratio, some share a minute."""
    chance = random.Random(3)
    records = []
    for capture in range(150):
        captured = OPENS - dt.timedelta(hours=3) + dt.timedelta(minutes=chance.randrange(0, 2400, 5), seconds=chance.choice([0, 0, 30]))
        known = captured + dt.timedelta(minutes=chance.choice([0, 0, 2, 90, 400]))
        for unit in chance.choice(["a", "b", "ab"]):
            label = (captured + dt.timedelta(hours=9)).strftime("%Y-%m-%d %H:%M")
            records.append((capture, "s", captured, known, None, "c", unit, "5", 1, label, chance.choice(["", None, "-", f"{capture} : 1"]), "Asia/Seoul"))
    profiles = spark.createDataFrame([("s", "Asia/Seoul", OPENS, CLOSES)], "source_id string, time_zone string, opens_at timestamp, closes_at timestamp")

    expected, at = set(), dt.datetime(2026, 9, 9, 1)
    while at <= CLOSES:
        for unit in "ab":
            shown, actual = plain([r for r in records if r[3] <= at], unit, at), plain(records, unit, at)
            if shown != actual:
                expected.add((unit, at, *shown, *actual))
        at += dt.timedelta(hours=1)
    got = restatements(spark.createDataFrame(records, FIELDS), profiles).drop("source_id", "track", "college", "quota", "occurrence").collect()
    assert {tuple(row) for row in got} == expected
    assert len(got) == len(expected) > 10


def test_nothing_to_restate(spark):
    """Made-up record that arrived at once."""
    profiles = spark.createDataFrame([("s", "UTC", OPENS, CLOSES)], "source_id string, time_zone string, opens_at timestamp, closes_at timestamp")
    record = (1, "s", OPENS, None, None, "c", "a", "5", 1, "2026-09-09 00:20", "1 : 1", "UTC")
    assert restatements(spark.createDataFrame([record], FIELDS), profiles).count() == 0
    assert restatements(spark.createDataFrame([], FIELDS), profiles).count() == 0
