"""Time labels for snapshots.

A snapshot is named after the minute it was taken, written
``yyyy-MM-dd HH:mm`` in the source's own time zone.  The session time zone
must be UTC (see ``boardtrend.session``), so that shifting an instant with
``from_utc_timestamp`` and formatting it gives the local wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_FORMAT = "yyyy-MM-dd HH:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str, tz: Column | str) -> Column:
    """Wall-clock time of instant ``ts`` in zone ``tz`` (a column of zone ids)."""
    return F.from_utc_timestamp(_col(ts), _col(tz))


def minute_label(ts: Column | str, tz: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` label of the minute that contains ``ts`` in ``tz``."""
    return F.date_format(local_time(ts, tz), LABEL_FORMAT)


def label_to_local(label: Column | str) -> Column:
    """Parse a minute label back to a (wall-clock) timestamp."""
    return F.to_timestamp(_col(label), LABEL_FORMAT)


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``."""
    return F.to_date(local_time(ts, tz))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the whole UTC hour."""
    return F.date_trunc("hour", _col(ts))
