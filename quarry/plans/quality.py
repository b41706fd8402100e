"""Data-quality jobs: the declared keys, references, required columns and bounds, checked at scale.

The tables are stored without enforcement, so each declaration becomes a job
that returns its violations as rows. Every job is one scan per table plus, for
references, a pre-aggregated anti join: child values are counted per value
first, so a hot value (a guest customer, a staple product) is one row by the
time it meets the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.schemas import SALES_TABLES, TABLES, WORKFORCE_TABLES, spec
from quarry.sources.tables import read_tables

ALL_TABLES = SALES_TABLES + WORKFORCE_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or held by two or more rows (copies included), per table."""
    frames = []
    for name, df in tables.items():
        key = spec(name).key
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        bad = counted.filter(F.col(key).isNull() | (F.col("row_count") >= 2))
        frames.append(bad.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                                 "row_count"))
    return _union(frames).orderBy("table_name", F.asc_nulls_first("key_value"))


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL reference values without a parent row, for every declared reference among ``tables``."""
    frames = []
    for child, df in tables.items():
        for column, parent, parent_key in spec(child).references:
            if parent not in tables:
                continue
            counted = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
                F.count(F.lit(1)).alias("row_count"))
            keys = tables[parent].select(F.col(parent_key).alias(column))
            missing = counted.join(keys, column, "left_anti")
            frames.append(missing.select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"), F.col(column).cast("bigint").alias("missing_value"),
                "row_count"))
    return _union(frames).orderBy("child_table", "child_column", "missing_value")


def not_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column, zero counts included; one scan per table."""
    frames = []
    for name, df in tables.items():
        required = spec(name).required
        if not required:
            continue
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        long = counts.unpivot([], list(required), "column_name", "null_count")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                  F.col("null_count").cast("bigint").alias("null_count")))
    return _union(frames).orderBy("table_name", "column_name")


def type_bound_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text longer than its declared length (in characters) and values outside documented ranges.

    One aggregate per table counts every (column, rule) at once; only pairs with
    violations are returned.
    """
    frames = []
    for name, df in tables.items():
        s = spec(name)
        checks = {}
        for column, limit in s.max_length.items():
            checks[f"{column}|max_length"] = F.count_if(F.length(column) > limit)
        for column, (lo, hi) in s.ranges.items():
            checks[f"{column}|range"] = F.count_if((F.col(column) < lo) | (F.col(column) > hi))
        if not checks:
            continue
        names = list(checks)
        aliases = [f"c{i}" for i in range(len(names))]
        counts = df.agg(*[checks[n].alias(a) for n, a in zip(names, aliases)])
        long = counts.unpivot([], aliases, "_check", "violations")
        label = F.create_map(*[x for n, a in zip(names, aliases) for x in (F.lit(a), F.lit(n))])[F.col("_check")]
        parts = F.split(label, r"\|")
        frames.append(long.filter(F.col("violations") > 0).select(
            F.lit(name).alias("table_name"), parts[0].alias("column_name"), parts[1].alias("rule"),
            F.col("violations").cast("bigint").alias("violations")))
    return _union(frames).orderBy("table_name", "column_name", "rule")


# -- jobs over a folder of tables -------------------------------------------------------------


def run_dq_primary_key(spark: SparkSession, tables: str) -> DataFrame:
    return primary_key_violations(read_tables(spark, tables, ALL_TABLES))


def run_dq_foreign_key(spark: SparkSession, tables: str) -> DataFrame:
    return foreign_key_violations(read_tables(spark, tables, ALL_TABLES))


def run_dq_not_null(spark: SparkSession, tables: str) -> DataFrame:
    return not_null_counts(read_tables(spark, tables, ["hr_performance_reviews", "hr_employee_training"]))


def run_dq_type_bounds(spark: SparkSession, tables: str) -> DataFrame:
    names = [n for n in ALL_TABLES if TABLES[n].max_length or TABLES[n].ranges]
    return type_bound_violations(read_tables(spark, tables, names))
