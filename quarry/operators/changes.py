"""Comparing two versions of a table row by row, repeated rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """One row per distinct row that the versions hold in different numbers: its columns, change and copies.

    ``copies`` is its number in the later version minus that in the earlier one. ``change`` is 'added' or 'removed' if
    only one version has rows with its key, else 'changed'; so a changed value shows as two rows. Rows are equal if all
    their columns are, missing values included. Both versions are dealt out once, by key, which serves counting too.
    Columns called change or copies would clash with these and raise an error.
    """
    if {"change", "copies"} & set(earlier.columns):
        raise ValueError("columns called change or copies can't be compared")
    names = [F.col(f"`{c}`") for c in earlier.columns]
    both = earlier.select(*names, F.lit(-1).alias("copies")).unionByName(later.select(*names, F.lit(1).alias("copies")))
    held = both.repartition(F.col(f"`{key}`")).groupBy(*names).agg(
        F.sum("copies").alias("copies"),
        F.struct(F.min("copies").alias("first"), F.max("copies").alias("last")).alias("change"))
    same_key = Window.partitionBy(F.col(f"`{key}`"))
    before, after = F.min("change.first").over(same_key) < 0, F.max("change.last").over(same_key) > 0
    named = F.when(before & after, "changed").when(after, "added").otherwise("removed")
    return held.select(*names, named.alias("change"), "copies").where("copies <> 0")
