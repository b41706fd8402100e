"""Table scans and schema conformance.

Tables are stored one Parquet dataset per table, ``<root>/<name>.parquet``.
Scans are lazy: Catalyst prunes columns and pushes filters into the Parquet
reader, so a report that needs three columns reads three columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.schemas import TableSpec, spec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table and give it its declared column names, order and types."""
    return conform_schema(spark.read.parquet(table_path(root, name)), spec(name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Scan several tables into a dict keyed by table name."""
    return {n: read_table(spark, root, n) for n in names}


def conform_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types.

    Casts that are already satisfied are removed by the optimizer, so a conforming
    input costs nothing. A missing column takes the default that the spec
    declares for it, or is an error without one.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in table.columns:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in table.defaults:
            cols.append(F.lit(table.defaults[name]).cast(dtype).alias(name))
        else:
            raise ValueError(f"{table.name}: column {name!r} is missing and has no default")
    return df.select(*cols)
