"""Strict UTC time parsing for payload timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted payload time format: yyyy-MM-dd HH:mm:ss, read as UTC.
_STRICT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; null when invalid.

    The shape is checked exactly (no ISO ``T``/``Z``, no bare times, no
    fractions) and impossible dates such as February 30 give null. The result
    does not depend on the session time zone.
    """
    return F.when(text.rlike(_STRICT), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def is_valid_utc_text(text: Column) -> Column:
    return F.coalesce(parse_utc(text).isNotNull(), F.lit(False))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session is pinned to UTC)."""
    return F.to_date(ts)
