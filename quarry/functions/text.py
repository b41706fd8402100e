"""Text expressions: status matching, name building and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import _col


def status_norm(status: Column | str) -> Column:
    """Status lower-cased with trailing spaces removed; leading spaces stay, NULL stays NULL."""
    return F.lower(F.rtrim(_col(status)))


def status_is(status: Column | str, value: str) -> Column:
    """True when the status equals ``value`` ignoring case and trailing spaces.

    Leading spaces and NULL never match (NULL compares to NULL, which filters out).
    The comparison is a plain equality on a normalised value, so it stays inside
    whole-stage codegen.
    """
    return status_norm(status) == F.lit(value.lower().rstrip(" "))


def concat_strict(*parts: Column | str) -> Column:
    """Concatenation that is NULL when any part is NULL (the ``a + b`` form)."""
    return F.concat(*[_col(p) for p in parts])


def concat_lenient(*parts: Column | str) -> Column:
    """Concatenation that reads NULL parts as empty text (the ``CONCAT(a, b)`` form)."""
    return F.concat(*[F.coalesce(_col(p), F.lit("")) for p in parts])


def full_name(first: Column | str = "first_name", last: Column | str = "last_name", *, strict: bool = False) -> Column:
    """First name, one space, last name; strict makes it NULL when either part is NULL."""
    if strict:
        return concat_strict(first, F.lit(" "), last)
    return concat_lenient(first, F.lit(" "), last)


def label_order(label: Column | str, labels: Sequence[str]) -> Column:
    """Position of a label in a business order, for sorting; unknown labels sort last."""
    expr = None
    for i, name in enumerate(labels):
        expr = (F.when(_col(label) == name, F.lit(i))) if expr is None else expr.when(_col(label) == name, F.lit(i))
    return expr.otherwise(F.lit(len(labels)))
