"""Sales reports over customers, products, orders and order lines.

Every report takes raw DataFrames and returns a lazy, ordered DataFrame. Shared
rules:

* an order is completed when its status equals ``completed`` ignoring case and
  trailing spaces;
* rows sent twice count once (orders and lines de-duplicate on their keys,
  whose repeated rows are copies);
* money stays exact ``decimal``; means and ratios are rounded once, half away
  from zero.

Plans aggregate before they join wherever the result allows it: orders are
summed per customer before meeting the customer table and lines per product
before meeting the catalogue, so hot keys (a guest account, a staple product)
are absorbed by map-side partial aggregation rather than landing in one join
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import (
    days_between,
    exact_mean,
    full_name,
    label_order,
    ladder,
    month_key,
    month_name,
    percent_ratio,
    truncated_mean,
)
from quarry.operators.dedupe import distinct_by_key, distinct_rows_by
from quarry.operators.joins import completed_lines, completed_orders
from quarry.sources.tables import read_table

REPORT_DATE = dt.date(2025, 1, 1)
"""Default reporting date for ages: the day after the last order date in the history."""

# Order-count segments, highest first: at least 10 VIP, at least 5 Loyal, at least 2 Regular, else New.
SEGMENT_TIERS = ((10, "VIP"), (5, "Loyal"), (2, "Regular"))
SEGMENT_DEFAULT = "New"
SEGMENT_ORDER = ("VIP", "Loyal", "Regular", "New")


def _monthly_completed(orders: DataFrame) -> DataFrame:
    """Completed orders per ``yyyy-MM`` month: count, exact revenue and non-NULL amount count."""
    done = completed_orders(orders, ["order_date", "total_amount"])
    return done.groupBy(month_key("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count("total_amount").alias("amounts"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Completed orders per month with the revenue change from the previous month that has sales.

    Months without completed orders have no row, so the previous row may lie
    several months back; completed orders without a date form a NULL month that
    sorts first. The window runs over one row per month after the aggregation.
    """
    m = _monthly_completed(orders)
    w = Window.orderBy(F.asc_nulls_first("month"))
    return m.select(
        "month",
        "total_orders",
        "revenue",
        exact_mean("revenue", "amounts", 6).alias("avg_order_value"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast("decimal(20,2)").alias("revenue_growth"),
    ).orderBy(F.asc_nulls_first("month"))


def monthly_growth_pct(orders: DataFrame) -> DataFrame:
    """Monthly revenue at 2 decimals with growth as an amount and as a percent label.

    The percent is NULL when the previous revenue is NULL or 0; otherwise it is
    written as plain digits with two decimals and ``%`` (``-3.50%``), however large.
    """
    m = _monthly_completed(orders)
    w = Window.orderBy(F.asc_nulls_first("month"))
    prev = F.lag("revenue").over(w)
    growth = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(20,2)")
    pct = percent_ratio(F.col("revenue") - F.col("prev_revenue"), "prev_revenue", 2, precision=38)
    return (
        m.withColumn("prev_revenue", prev)
        .select(
            "month",
            "total_orders",
            "revenue",
            exact_mean("revenue", "amounts", 2).alias("avg_order_value"),
            growth.alias("revenue_growth"),
            F.concat(pct.cast("string"), F.lit("%")).alias("revenue_growth_pct"),
        )
        .orderBy(F.asc_nulls_first("month"))
    )


def _product_line_totals(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product over completed lines: units, revenue and the units of priced lines.

    ``priced_units`` sums quantity over lines whose quantity and unit price are
    both set; with the product's cost it gives profit without a per-line join to
    the catalogue (profit = revenue - cost x priced_units).
    """
    lines = completed_lines(order_items, orders)
    term = F.col("quantity") * F.col("unit_price")
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum(term).alias("line_revenue"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("quantity"))).cast("bigint").alias("priced_units"),
    )


def top_products(products: DataFrame, order_items: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest line revenue in completed orders.

    Profit sums ``quantity x (unit_price - cost)`` per line, so a NULL cost makes
    the product's profit NULL. Ties go to the lower ``product_id``; the plan ends
    in a bounded top-k (``TakeOrderedAndProject``), not a full sort.
    """
    per = _product_line_totals(order_items, orders)
    cat = distinct_by_key(products, "product_id", ["product_name", "category", "cost"])
    revenue = F.col("line_revenue").cast("decimal(20,2)")
    profit = (F.col("line_revenue") - F.col("cost") * F.col("priced_units")).cast("decimal(20,2)")
    out = per.join(cat, "product_id").select(
        "product_id",
        "product_name",
        "category",
        "units_sold",
        revenue.alias("total_revenue"),
        profit.alias("profit"),
    )
    out = out.withColumn("profit_margin_percent", percent_ratio("profit", "total_revenue", 2))
    return (
        out.orderBy(F.desc_nulls_last("total_revenue"), F.asc("product_id"))
        .limit(n)
        .select("product_name", "category", "units_sold", "total_revenue", "profit", "profit_margin_percent")
    )


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    """Distinct completed orders with a customer, summed per customer (count, exact sum, amounts)."""
    done = completed_orders(orders, ["customer_id", "total_amount"]).filter(F.col("customer_id").isNotNull())
    return done.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("lifetime_value"),
        F.count("total_amount").alias("amounts"),
    )


def customer_segment(order_count: str = "total_orders", tiers=SEGMENT_TIERS, default: str = SEGMENT_DEFAULT):
    """Segment label from an order count by an inclusive threshold ladder."""
    return ladder(order_count, tiers, default)


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, as_of: dt.date | str | None = REPORT_DATE,
                            tiers=SEGMENT_TIERS) -> DataFrame:
    """Every customer's completed orders, lifetime value, mean order, age and segment.

    One row per distinct (customer_id, first_name, last_name, registration_date).
    Orders are aggregated per customer before the join, so a guest account that
    holds a large share of orders is one row on the join's build side.
    """
    cust = distinct_rows_by(customers.select("customer_id", "first_name", "last_name", "registration_date"),
                            "customer_id")
    per = _orders_per_customer(orders)
    joined = cust.join(per, "customer_id", "left")
    total = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        full_name(strict=True).alias("customer_name"),
        "registration_date",
        total.alias("total_orders"),
        "lifetime_value",
        exact_mean("lifetime_value", "amounts", 6).alias("avg_order_value"),
        days_between("registration_date", as_of).alias("days_since_registration"),
        ladder(total, tiers, SEGMENT_DEFAULT).alias("customer_segment"),
    ).orderBy(F.desc_nulls_last("lifetime_value"), F.asc("customer_id"))


def customer_segments(customers: DataFrame, orders: DataFrame, tiers=SEGMENT_TIERS) -> DataFrame:
    """Number of distinct customers in each order-count segment, in business order."""
    ids = customers.select("customer_id").distinct()
    per = _orders_per_customer(orders).select("customer_id", "total_orders")
    seg = ladder(F.coalesce(F.col("total_orders"), F.lit(0)), tiers, SEGMENT_DEFAULT)
    out = ids.join(per, "customer_id", "left").groupBy(seg.alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    return out.orderBy(label_order("customer_segment", SEGMENT_ORDER))


def category_performance(products: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category as stored: products sold, units, revenue, profit, margin and revenue rank.

    Cost sums ``quantity x cost`` ignoring NULL terms, so a line with NULL cost
    adds revenue but no cost. The rank has gaps after ties and puts a NULL
    revenue last; it runs over one row per category.
    """
    per = _product_line_totals(order_items, orders)
    cat = distinct_by_key(products, "product_id", ["category", "cost"])
    joined = per.join(cat, "product_id")
    by_cat = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("line_revenue").alias("revenue_raw"),
        F.sum(F.col("units_sold") * F.col("cost")).alias("cost_raw"),
    )
    revenue = F.col("revenue_raw").cast("decimal(20,2)")
    profit = (F.col("revenue_raw") - F.col("cost_raw")).cast("decimal(20,2)")
    w = Window.orderBy(F.desc_nulls_last("revenue"))
    return (
        by_cat.select("category", "product_count", "units_sold", revenue.alias("revenue"), profit.alias("profit"))
        .withColumn("profit_margin", percent_ratio("profit", "revenue", 2))
        .withColumn("revenue_rank", F.rank().over(w).cast("int"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc("category"))
    )


def customer_retention(orders: DataFrame, max_order: int = 5) -> DataFrame:
    """For order positions 1..max_order: customers reaching it and the truncated mean gap in days.

    Orders of one customer are numbered by date (NULL first), ties by order id;
    orders without a customer form one sequence. The first window only ranks,
    so Spark keeps the first ``max_order`` rows per customer on the map side
    (``WindowGroupLimit``) before the exchange: a customer holding a large share
    of orders ships at most ``max_order`` rows per partition. The gap is then
    taken over those few rows.
    """
    done = completed_orders(orders, ["customer_id", "order_date"])
    w = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("order_date"), F.asc("order_id"))
    first = done.withColumn("order_number", F.row_number().over(w)).filter(F.col("order_number") <= max_order)
    w2 = Window.partitionBy("customer_id").orderBy("order_number")
    gaps = first.withColumn("gap", days_between(F.lag("order_date").over(w2), F.col("order_date")))
    out = gaps.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("gap").alias("gap_sum"),
        F.count("gap").alias("gap_count"),
    )
    return out.select(
        F.col("order_number").cast("int").alias("order_number"),
        "customer_count",
        truncated_mean("gap_sum", "gap_count").alias("avg_days_between_orders"),
    ).orderBy("order_number")


def seasonal_sales(orders: DataFrame) -> DataFrame:
    """Completed orders per month of the year, all years pooled, with the English month name."""
    done = completed_orders(orders, ["order_date", "total_amount"])
    out = done.groupBy(F.month("order_date").alias("month"), month_name("order_date").alias("month_name")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count("total_amount").alias("amounts"),
    )
    return out.select(
        F.col("month").cast("int").alias("month"),
        "month_name",
        "total_orders",
        "revenue",
        exact_mean("revenue", "amounts", 6).alias("avg_order_value"),
    ).orderBy(F.asc_nulls_first("month"))


def geographic_sales(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed orders per customer state and country as stored.

    Orders are summed per customer first; a customer id with several distinct
    rows joins through each. Buyers are counted by a second aggregation over
    (state, country, customer_id) instead of a distinct aggregate, which avoids
    the row expansion of ``countDistinct`` next to plain sums.
    """
    cust = distinct_rows_by(customers, "customer_id").select("customer_id", "state", "country")
    per = _orders_per_customer(orders)
    joined = cust.join(per, "customer_id")
    per_buyer = joined.groupBy("state", "country", "customer_id").agg(
        F.sum("total_orders").alias("orders"),
        F.sum("lifetime_value").alias("revenue"),
        F.sum("amounts").alias("amounts"),
    )
    out = per_buyer.groupBy("state", "country").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("amounts").alias("amounts"),
    )
    return out.select(
        "state",
        "country",
        "customer_count",
        "total_orders",
        "revenue",
        exact_mean("revenue", "amounts", 6).alias("avg_order_value"),
        exact_mean("revenue", "customer_count", 6).alias("revenue_per_customer"),
    ).orderBy(F.desc_nulls_last("revenue"), "state", "country")


# -- jobs over a folder of tables -------------------------------------------------------------


def run_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_revenue(read_table(spark, tables, "ec_orders"))


def run_monthly_growth_pct(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_growth_pct(read_table(spark, tables, "ec_orders"))


def run_top_products(spark: SparkSession, tables: str) -> DataFrame:
    return top_products(read_table(spark, tables, "ec_products"), read_table(spark, tables, "ec_order_items"),
                        read_table(spark, tables, "ec_orders"))


def run_customer_lifetime_value(spark: SparkSession, tables: str) -> DataFrame:
    return customer_lifetime_value(read_table(spark, tables, "ec_customers"), read_table(spark, tables, "ec_orders"))


def run_customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    return customer_segments(read_table(spark, tables, "ec_customers"), read_table(spark, tables, "ec_orders"))


def run_category_performance(spark: SparkSession, tables: str) -> DataFrame:
    return category_performance(read_table(spark, tables, "ec_products"),
                                read_table(spark, tables, "ec_order_items"), read_table(spark, tables, "ec_orders"))


def run_customer_retention(spark: SparkSession, tables: str) -> DataFrame:
    return customer_retention(read_table(spark, tables, "ec_orders"))


def run_seasonal_sales(spark: SparkSession, tables: str) -> DataFrame:
    return seasonal_sales(read_table(spark, tables, "ec_orders"))


def run_geographic_sales(spark: SparkSession, tables: str) -> DataFrame:
    return geographic_sales(read_table(spark, tables, "ec_customers"), read_table(spark, tables, "ec_orders"))
