"""Group statistics: spread, exact medians and approximate quantiles.

The exact median avoids collecting a group's values into one buffer: it first
counts each distinct value per group (a partial aggregation, so a hot group is
summed on the map side), then walks the per-group value histogram with a
running count. A group's work is bounded by its number of distinct values, not
its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import exact_mean


def salary_spread(df: DataFrame, keys: Sequence[str], value: str = "salary") -> DataFrame:
    """Per group: row count, minimum, maximum, exact mean (2 dp) and sample deviation (2 dp, double)."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_n"),
        F.stddev_samp(value).alias("_sd"),
    )
    return out.select(
        *keys,
        "employee_count",
        f"min_{value}",
        f"max_{value}",
        exact_mean("_sum", "_n", 2).alias(f"avg_{value}"),
        F.round("_sd", 2).alias(f"{value}_std_dev"),
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, *, count_alias: str = "employee_count",
                 median_alias: str = "median") -> DataFrame:
    """Per group: row count and the exact median of non-NULL ``value`` (mean of the two middles), as double.

    Rows with a NULL value count toward ``count_alias`` but not toward the median.
    """
    keys = list(keys)
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    valued = F.when(F.col(value).isNotNull(), F.col("_cnt"))
    h = hist.select(
        *keys,
        value,
        "_cnt",
        F.sum("_cnt").over(by_group).alias("_rows"),
        F.sum(valued).over(by_group).alias("_n"),
        F.sum(valued).over(running).alias("_cum"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    start = F.col("_cum") - F.col("_cnt")

    def covers(rank: Column) -> Column:
        return F.col(value).isNotNull() & (start < rank) & (F.col("_cum") >= rank)

    agg = h.groupBy(*keys).agg(
        F.max("_rows").alias(count_alias),
        F.max(F.when(covers(lo), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("_hi"),
    )
    med: Column = ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2)
    return agg.select(*keys, count_alias, med.alias(median_alias))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, values at the given quantiles from a mergeable sketch (``percentile_approx``).

    The rank error is at most ``n / accuracy``; sketches merge across partitions,
    so no group is gathered in one place.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return out.select(*keys, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
