"""Date expressions: month keys, English month names and day differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import _col


def to_date_lit(value: dt.date | str | None) -> Column:
    """A date literal; ``None`` means the session's current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_key(d: Column | str) -> Column:
    """Calendar month written ``yyyy-MM`` (zero-padded month); NULL date gives NULL."""
    return F.date_format(_col(d), "yyyy-MM")


def month_name(d: Column | str) -> Column:
    """Full English month name (``January`` ... ``December``)."""
    return F.date_format(_col(d), "MMMM")


def month_index(d: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), for calendar month arithmetic."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c) - 1


def days_between(start: Column | str, end: Column | str | dt.date | None) -> Column:
    """Signed day count from ``start`` to ``end`` (midnights crossed); NULL if either is NULL."""
    if end is None or isinstance(end, (dt.date, str)) and not isinstance(end, Column):
        if isinstance(end, str) and not _looks_like_date(end):
            return F.datediff(F.col(end), _col(start))
        return F.datediff(to_date_lit(end), _col(start))
    return F.datediff(_col(end), _col(start))


def _looks_like_date(text: str) -> bool:
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False
