"""Parsing and calendar expressions for the sales day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable day: YYYY-MM-DD, alone or followed by a midnight time.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"


# White space removed around texts: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, newlines) around a string."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_day(raw: Column) -> Column:
    """Day of a raw ``dt`` text, or NULL when it is not a valid calendar date.

    Valid texts are ``YYYY-MM-DD`` optionally followed by `` 00:00:00``, with
    surrounding white space ignored.  Impossible dates (such as February 30)
    and every other format give NULL.
    """
    s = strip_ws(raw)
    return F.when(
        s.rlike(DAY_PATTERN), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    )


def quarantine_reason(raw: Column) -> Column:
    """Why a raw ``dt`` was rejected: 'missing_dt' for NULL or blank, else 'bad_dt'."""
    return F.when(raw.isNull() | (strip_ws(raw) == ""), F.lit("missing_dt")).otherwise(
        F.lit("bad_dt")
    )


def day_of_week(d: Column) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(d).cast("int")


def is_weekend(d: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.weekday(d) >= 5, 1).otherwise(0).cast("int")


def month(d: Column) -> Column:
    return F.month(d).cast("int")
