"""Captures completed in a stream, against a plain reading of their rows' arrival times."""

import datetime as dt
import random

from boardtrend.operators.records import records_from_row_cells
from boardtrend.streaming.completion import capture_completion_stream

START = dt.datetime(2026, 9, 9, 23, 0)


def made_up_rows(chance):
    """Rows of 25 made-up captures that arrive in one to three parts; some are delivered twice."""
    rows = []
    for capture in range(25):
        captured = START + dt.timedelta(minutes=7 * capture)
        source = "nobody" if capture == 7 else "s"
        for row in range(chance.randrange(1, 12)):
            late = chance.choice([0, 0, 3, 9, 45, 300])
            cells = chance.choice([["Arts ", f"u{row}", "5", "10", "2 : 1"], [f"u{row}", "5", "5", "1 : 1"], []])
            rows.append((capture, source, captured, captured + dt.timedelta(minutes=late), 0, row, chance.choice(["tbody", "tbody", "thead"]), None, cells))
    return rows + chance.sample(rows, 20)


def plain_versions(rows):
    """(capture, version) to completion time and row numbers."""
    found = {}
    for capture in {r[0] for r in rows if r[1] == "s"}:
        held, version, before = set(), 1, None
        for at, row in sorted({(r[3], r[5]) for r in rows if r[0] == capture}):
            if before and at - before > dt.timedelta(minutes=10):
                version += 1
            held.add(row)
            before = at
            found[capture, version] = at, frozenset(held)
    return found


def test_no_rows(spark, folder):
    path = folder(source_profiles=[], row_cells=[])
    assert capture_completion_stream(spark, path).count() == 0
