"""Helpers for date strings. Each validates only as much of the format as its jobs require."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(date: Column | str) -> Column:
    """Extract the year as an int, or null unless the text up to the first space or hyphen is exactly four digits."""
    return F.regexp_extract(date, r"^([0-9]{4})(?:[ -]|\z)", 1).try_cast("int")


def day_of(date: Column | str) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, or return null if they are not a valid date."""
    return F.regexp_extract(date, "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def recency(date: Column | str) -> Column:
    """Return a chronological string sort key. Values that do not start with ``yyyy-`` all tie as the oldest."""
    return F.coalesce(F.regexp_extract(date, "(?s)^[0-9]{4}-.*", 0), F.lit(""))


def is_pos_date_format(date: Column | str) -> Column:
    """Check whether the string matches ``digits/digits/digits``."""
    return F.regexp_like(date, F.lit(r"^[0-9]+/[0-9]+/[0-9]+\z"))


def parse_pos_date(date: Column | str) -> Column:
    """Parse an ``M/d/yyyy`` date with optional zero padding, or return null if it is not a valid date."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
    return F.regexp_replace(
        F.regexp_substr(date, F.lit(pattern)), pattern, "$3-$1-$2"
    ).try_cast("date")


def shorten_date(date: Column | str) -> Column:
    """Shorten the year to two digits (``11/1/2000`` to ``11/1/00``), preserving month and day padding."""
    return F.regexp_replace(date, r"/[0-9]+([0-9]{2})\z", "/$1")


def sales_month(basket_id: Column | str) -> Column:
    """Extract the month as ``yy-MM`` from a customer-day basket key such as ``1/2/20-12``."""
    padded = F.regexp_replace(basket_id, "^(?=[0-9]/)", "0")
    return F.regexp_replace(padded, "(?s)^([0-9]+)/[0-9]+/([0-9]+)-.*", "$2-$1")
