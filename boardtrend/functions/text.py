"""Column expressions for the text that ratio boards display.

Every value scraped from a board is text.  These helpers clean it, build
display keys from it and turn it into numbers, all as built-in Spark
expressions so that they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts: the set that
# str.strip() removes, the cleaning rule for every cell text.
UNICODE_SPACES = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# A displayed competition ratio such as "12.40 : 1" or "12.40:1".
RATIO_PATTERN = r"^([0-9]+(\.[0-9]+)?) *: *1$"

# Unit name that boards use for their total rows.
TOTAL_ROW_UNIT = "합계"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode whitespace (tab, newline, NBSP, U+3000, ...) from both ends.

    ``F.trim`` only removes ASCII spaces, so the full set is passed explicitly.
    NULL stays NULL.
    """
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def spaces_to_blank(c: Column | str) -> Column:
    """Replace every Unicode whitespace character by an ASCII space."""
    return F.translate(_col(c), UNICODE_SPACES, " " * len(UNICODE_SPACES))


def clean_text(c: Column | str) -> Column:
    """NULL becomes ``""``; the value is cast to text and stripped."""
    return strip(F.coalesce(_col(c).cast("string"), F.lit("")))


def strip_cells(c: Column | str) -> Column:
    """Strip every element of an array of cell texts."""
    return F.transform(_col(c), lambda x: strip(x))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only whitespace."""
    s = strip(c)
    return s.isNull() | (s == F.lit(""))


def parse_ratio(c: Column | str) -> Column:
    """Numeric value of a displayed ratio ``"<number> : 1"``; NULL otherwise.

    Any Unicode whitespace counts as a space around the colon.
    """
    s = strip(spaces_to_blank(c))
    return F.when(s.rlike(RATIO_PATTERN), F.regexp_extract(s, RATIO_PATTERN, 1).try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """Integer value of a displayed count such as ``"1,204"``; NULL otherwise."""
    s = F.regexp_replace(strip(c), ",", "")
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))


def series_key(*cols: Column | str, sep: str = "_") -> Column:
    """Display key of a series: the values joined by ``sep``, NULLs skipped."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def is_total_row(unit: Column | str) -> Column:
    """True for a board's total row (its stripped unit is the total label)."""
    return F.coalesce(strip(unit) == F.lit(TOTAL_ROW_UNIT), F.lit(False))
