"""Packed sort keys: several ordered fields in one number, so min/max stay hash aggregates.

``min(struct(a, b))`` orders correctly but its buffer cannot live in Spark's
hash map, which turns the whole aggregation into a sort-based one. Packing a
date and a 64-bit id into one ``decimal(38,0)`` (days x 2^64 + id + 2^63) keeps
the same order and a mutable buffer, so the aggregation stays a partial
``HashAggregate`` that absorbs hot keys on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import _col


def _two_64() -> Column:
    return F.lit(str(2 ** 64)).cast("decimal(38,0)")


def _two_63() -> Column:
    return F.lit(str(2 ** 63)).cast("decimal(38,0)")


def date_id_key(date: Column | str, ident: Column | str) -> Column:
    """One number ordered like (date, id); NULL when either part is NULL."""
    days = F.unix_date(_col(date)).cast("decimal(38,0)")
    return (days * _two_64() + (_col(ident).cast("decimal(38,0)") + _two_63())).cast("decimal(38,0)")


def key_id(key: Column | str) -> Column:
    """The id packed by ``date_id_key``."""
    return (F.pmod(_col(key), _two_64()) - _two_63()).cast("bigint")


def key_date(key: Column | str) -> Column:
    """The date packed by ``date_id_key``."""
    whole = _col(key) - F.pmod(_col(key), _two_64())
    days = (whole / _two_64()).cast("int")
    return F.date_from_unix_date(days)


def date_score_key(date: Column | str, score: Column | str) -> Column:
    """One bigint ordered like (date, score) for scores of type decimal(3,2).

    A NULL score packs as 0, below every real score (1..1999), so the latest
    date still wins when its score is missing; ``key_score`` turns it back
    into NULL. The key is NULL only when the date is.
    """
    cents = F.coalesce((_col(score) * 100).cast("bigint") + 1000, F.lit(0).cast("bigint"))
    return F.unix_date(_col(date)).cast("bigint") * 10000 + cents


def key_score(key: Column | str) -> Column:
    """The decimal(3,2) score packed by ``date_score_key`` (NULL where it was NULL)."""
    cents = F.pmod(_col(key), F.lit(10000))
    return F.when(cents > 0, ((cents - 1000) / 100).cast("decimal(3,2)"))
