"""Intermediate results that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import checkpoint_root


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
