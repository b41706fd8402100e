"""Removing repeated rows.

Raw tables arrive with rows sent twice. Where a table promises that rows equal
in their key are copies, de-duplicating on the key alone is the same as
``distinct()`` on whole rows, and it is cheaper: the shuffle is hash-partitioned
on the key, which a later join or window on that key reuses without a second
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def parted_by(df: DataFrame, *keys: str) -> DataFrame:
    """The rows hash-partitioned by ``keys`` into all of ``spark.sql.shuffle.partitions``.

    Without a number, adaptive execution unites small partitions until few are left per core. A task that then removes
    copies or joins holds a share of the table that grows with it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_by_key(df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of the projection ``key + columns``, hash-partitioned on ``key``.

    For tables whose rows equal in the key are copies this is one row per key.
    The shuffle on the key alone satisfies the distinct aggregation (which
    groups on a superset of it), keeps a plain ``HashAggregate`` even for text
    columns, and leaves the rows partitioned for a later join or window on the
    key. ``columns`` projects before the shuffle so only needed columns move.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = list(dict.fromkeys(keys + list(columns if columns is not None else df.columns)))
    return parted_by(df.select(*wanted), *keys).distinct()


def distinct_rows_by(df: DataFrame, key: str) -> DataFrame:
    """Distinct whole rows after one shuffle on ``key``.

    The distinct groups on every column, a superset of ``key``, so the key
    shuffle satisfies it and also serves a following join on the key.
    """
    return parted_by(df, key).distinct()
