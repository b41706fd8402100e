"""Named tables in a catalog namespace, replaced atomically on every load.

Each load writes a fresh folder (``<location>/<table>/load-<id>``) and only
then points the catalog table at it, so a load that stops half-way leaves the
previous table untouched and a rerun replaces it whole: never partial, never
doubled. Earlier load folders are left in place for the caller's retention
policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def save_table(spark: SparkSession, df: DataFrame, namespace: str, name: str, location: str) -> str:
    """Write ``df`` as Parquet into a new folder and make ``namespace.name`` point at it."""
    create_namespace(spark, namespace)
    path = f"{location.rstrip('/')}/{name}/load-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    point_table_at(spark, namespace, name, path)
    return path


def point_table_at(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Make ``namespace.name`` read the Parquet folder ``path``.

    An existing table with the same columns only changes its location, so it is
    there at every moment; one with other columns is created anew.
    """
    table = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(table) and spark.table(table).dtypes == spark.read.parquet(path).dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def rows_loaded(spark: SparkSession, namespace: str, names: Mapping[str, str] | list[str]) -> DataFrame:
    """One row per stored table: ``table_name`` and the rows it holds (read back from the catalog)."""
    frames = [spark.table(f"`{namespace}`.`{n}`").agg(F.count(F.lit(1)).alias("rows_loaded"))
              .select(F.lit(n).alias("table_name"), "rows_loaded") for n in names]
    return reduce(lambda a, b: a.unionByName(b), frames)
