"""Buyers per category over any range of days, from stored daily summaries.

A summary is a theta sketch: a few thousand hashes that stand for all of a day's buyers of a category. Sketches can be
united and intersected later, so questions about weeks or years never read the orders again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedupe import distinct_by_key
from quarry.operators.joins import completed_lines, frequent_keys, join_spread
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

#: 2^14 hashes in a sketch: a standard error of 0.8 %.
_SIZE = 14


def daily_buyers(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """(order_date, category, buyers): a sketch of each day's buyers per category, case and trailing spaces ignored.

    Only lines of completed orders with a customer and a date count.
    """
    lines = completed_lines(order_items, orders, order_columns=("customer_id", "order_date"), line_columns=("product_id",))
    known = lines.where("customer_id is not null and order_date is not null")
    placed = join_spread(known, distinct_by_key(products, "product_id", ["category"]), "product_id", "order_id",
                         frequent_keys(order_items, "product_id"))
    return placed.groupBy("order_date", F.lower(F.rtrim("category")).alias("category")).agg(
        F.theta_sketch_agg("customer_id", _SIZE).alias("buyers"))


def shared_buyers(summaries: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Estimated buyers of every two categories in a range of days, both days included, and of both at once.

    There is one sketch per category after uniting the days, so pairs are as few as categories allow.
    """
    days = F.col("order_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    united = summaries.where(days).groupBy("category").agg(F.theta_union_agg("buyers", _SIZE).alias("buyers"))
    pairs = united.alias("a").join(united.alias("b"), F.col("a.category") < F.col("b.category"))
    return pairs.select(F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b"),
                        F.theta_sketch_estimate("a.buyers").alias("buyers_a"),
                        F.theta_sketch_estimate("b.buyers").alias("buyers_b"),
                        F.theta_sketch_estimate(F.theta_intersection("a.buyers", "b.buyers")).alias("shared"))


def run_shared_buyers(spark: SparkSession, tables: str, first_day: str = "2024-11-15", last_day: str = "2024-12-24"
                      ) -> DataFrame:
    """Stores the daily summaries in the work folder and answers for the weeks before Christmas from them."""
    path = f"{new_work_dir(spark, 'buyers')}/daily"
    daily_buyers(*(read_table(spark, tables, t) for t in ("ec_orders", "ec_order_items", "ec_products"))).write.parquet(path)
    return shared_buyers(spark.read.parquet(path), first_day, last_day)
