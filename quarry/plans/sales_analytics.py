"""Further sales analyses: customer behaviour, baskets, prices, suppliers, reconciliation and sketches.

Same rules as the core sales reports: completed means the status equals
``completed`` ignoring case and trailing spaces, repeated rows count once and
money stays exact. Approximate queries use mergeable sketches
(``approx_count_distinct``, ``percentile_approx``) so per-month answers never
gather a month's rows in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import (
    days_between,
    exact_mean,
    month_index,
    month_key,
    percent_of,
    percent_ratio,
    status_norm,
    to_date_lit,
)
from quarry.functions.keys import date_id_key, key_id
from quarry.operators.dedupe import distinct_by_key, distinct_rows_by, parted_by
from quarry.operators.joins import completed_lines, completed_orders, frequent_keys, join_spread
from quarry.plans.sales import REPORT_DATE, _product_line_totals
from quarry.sources.tables import read_table


def _lines_by_order(order_items: DataFrame, *columns: str) -> DataFrame:
    """Distinct lines, hash-partitioned by ``order_id``.

    Copies of a line share its order, so de-duplicating on (order_id,
    order_item_id) after one shuffle on ``order_id`` serves both the
    de-duplication and any later aggregation or join on the order.
    """
    lines = order_items.select("order_item_id", "order_id", *columns)
    return parted_by(lines, "order_id").dropDuplicates(["order_id", "order_item_id"])


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    """Monthly completed revenue split between customers' first orders and their repeat orders.

    A customer's first order is found by an aggregate (earliest date, then
    lowest id) and marked by a join on ``order_id``, which is evenly spread, so
    a customer with a huge order history never gathers in one task.
    """
    done = completed_orders(orders, ["customer_id", "order_date", "total_amount"]).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    firsts = done.groupBy("customer_id").agg(F.min(date_id_key("order_date", "order_id")).alias("f")).select(
        key_id("f").alias("order_id"), F.lit(True).alias("is_first"))
    flagged = done.join(firsts, "order_id", "left")
    first = F.col("is_first").isNotNull()
    out = flagged.groupBy(month_key("order_date").alias("month")).agg(
        F.count_if(first).alias("new_orders"),
        F.sum(F.when(first, F.col("total_amount"))).cast("decimal(20,2)").alias("new_revenue"),
        F.count_if(~first).alias("repeat_orders"),
        F.sum(F.when(~first, F.col("total_amount"))).cast("decimal(20,2)").alias("repeat_revenue"),
    )
    return out.orderBy("month")


def basket_size_by_month(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Mean lines and units per completed order with at least one line, per month."""
    per_order = _lines_by_order(order_items, "quantity").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    done = completed_orders(orders, ["order_date"]).filter(F.col("order_date").isNotNull())
    joined = done.join(per_order, "order_id")
    out = joined.groupBy(month_key("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("_lines"), F.sum("units").alias("_units"))
    return out.select(
        "month", "orders",
        exact_mean("_lines", "orders", 6, total_type="decimal(20,0)").alias("lines_per_order"),
        exact_mean("_units", "orders", 6, total_type="decimal(20,0)").alias("units_per_order"),
    ).orderBy("month")


def monthly_category_revenue(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and line revenue of completed orders per month and category as stored."""
    lines = completed_lines(order_items, orders, order_columns=("order_date",))
    joined = join_spread(lines, distinct_by_key(products, "product_id", ["category"]), "product_id", "order_id",
                         frequent_keys(order_items, "product_id"))
    per_order = parted_by(joined, "order_id").groupBy(month_key("order_date").alias("month"), "category", "order_id").agg(
        F.sum("quantity").alias("_u"), F.sum(F.col("quantity") * F.col("unit_price")).alias("_r"))
    out = per_order.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_u").cast("bigint").alias("units_sold"),
        F.sum("_r").cast("decimal(20,2)").alias("revenue"),
    )
    return out.orderBy(F.asc_nulls_first("month"), "category")


def monthly_country_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per month and customer country as stored.

    Orders are summed per (customer, month) before the join to customers.
    """
    done = completed_orders(orders, ["customer_id", "order_date", "total_amount"]).filter(
        F.col("customer_id").isNotNull())
    per = done.groupBy("customer_id", month_key("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_r"))
    cust = distinct_rows_by(customers, "customer_id").select("customer_id", "country")
    joined = per.join(cust, "customer_id")
    by_buyer = joined.groupBy("month", "country", "customer_id").agg(
        F.sum("_n").alias("_n"), F.sum("_r").alias("_r"))
    out = by_buyer.groupBy("month", "country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_n").cast("bigint").alias("total_orders"),
        F.sum("_r").cast("decimal(20,2)").alias("revenue"),
    )
    return out.orderBy(F.asc_nulls_first("month"), "country")


def running_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue with the running total and the same month one year earlier."""
    done = completed_orders(orders, ["order_date", "total_amount"]).filter(F.col("order_date").isNotNull())
    m = done.groupBy(month_index("order_date").alias("idx"), month_key("order_date").alias("month")).agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    prior = m.select((F.col("idx") + 12).alias("idx"), F.col("revenue").alias("revenue_prior_year"))
    out = m.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast("decimal(22,2)")).join(prior, "idx", "left")
    return out.orderBy("idx").select("month", "revenue", "cumulative_revenue", "revenue_prior_year")


def top_products_per_category(products: DataFrame, order_items: DataFrame, orders: DataFrame, n: int = 5
                              ) -> DataFrame:
    """The ``n`` highest-revenue products of each category, ties to the lower product id.

    Lines are summed per product first; the rank-only window over one row per
    product lets Spark keep at most ``n`` rows per category before the exchange.
    """
    per = _product_line_totals(order_items, orders).select("product_id", "line_revenue")
    joined = per.join(distinct_by_key(products, "product_id", ["product_name", "category"]), "product_id")
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("line_revenue"), F.asc("product_id"))
    ranked = joined.withColumn("rank_in_category", F.row_number().over(w)).filter(F.col("rank_in_category") <= n)
    return ranked.select(
        "category", "product_id", "product_name", F.col("line_revenue").cast("decimal(20,2)").alias("revenue"),
        F.col("rank_in_category").cast("int").alias("rank_in_category"),
    ).orderBy("category", "rank_in_category")


def order_total_reconciliation(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders (any status) whose total is missing, has no lines, or differs from lines plus shipping."""
    per_order = _lines_by_order(order_items, "quantity", "unit_price").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("quantity") * F.col("unit_price")).alias("_value"))
    o = distinct_by_key(orders, "order_id", ["total_amount", "shipping_cost"])
    j = o.join(per_order, "order_id", "left")
    line_count = F.coalesce("_lines", F.lit(0)).cast("bigint")
    line_value = F.coalesce("_value", F.lit(0)).cast("decimal(20,2)")
    out = j.select("order_id", line_count.alias("line_count"), line_value.alias("line_value"),
                   "total_amount", "shipping_cost")
    expected = (F.col("line_value") + F.coalesce("shipping_cost", F.lit(0))).cast("decimal(20,2)")
    out = out.withColumn("expected_total", expected).withColumn(
        "difference", (F.col("total_amount") - F.col("expected_total")).cast("decimal(20,2)"))
    bad = F.col("difference").isNull() | (F.col("difference") != 0) | (F.col("line_count") == 0)
    return out.filter(bad).select("order_id", "line_count", "line_value", "expected_total", "total_amount",
                                  "difference").orderBy("order_id")


def customer_rfm(orders: DataFrame, as_of: dt.date | str | None = REPORT_DATE) -> DataFrame:
    """Recency, frequency and monetary value per customer id with completed orders."""
    done = completed_orders(orders, ["customer_id", "order_date", "total_amount"]).filter(
        F.col("customer_id").isNotNull())
    out = done.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast("decimal(20,2)").alias("monetary"),
    )
    return out.select("customer_id", "first_order_date", "last_order_date",
                      days_between("last_order_date", as_of).alias("recency_days"), "frequency", "monetary"
                      ).orderBy("customer_id")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by month of first completed order, and how many order in each later month.

    Orders are first reduced to distinct (customer, month) pairs, so the
    per-customer window sees at most one row per calendar month.
    """
    done = completed_orders(orders, ["customer_id", "order_date"]).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = done.select("customer_id", month_index("order_date").alias("idx")).dropDuplicates()
    w = Window.partitionBy("customer_id")
    offsets = active.withColumn("cohort", F.min("idx").over(w)).withColumn("month_offset", F.col("idx") - F.col("cohort"))
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    size = counts.filter(F.col("month_offset") == 0).select("cohort", F.col("active_customers").alias("cohort_size"))
    out = counts.join(size, "cohort")
    label = F.date_format(F.make_date(F.floor(F.col("cohort") / 12).cast("int"),
                                      (F.col("cohort") % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
    return out.select(label.alias("cohort_month"), F.col("month_offset").cast("int").alias("month_offset"),
                      "cohort_size", "active_customers").orderBy("cohort_month", "month_offset")


def product_pairs(orders: DataFrame, order_items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` completed orders.

    Only products that are themselves in ``min_orders`` orders can form such a
    pair, so lines of rarer products are dropped (a join with the
    frequent set) before the self-join on ``order_id`` builds pairs within each
    order. Pair counts are partially aggregated before their shuffle.
    """
    lines = completed_lines(order_items, orders, line_columns=("product_id",))
    contains = lines.select("order_id", "product_id").dropDuplicates(["order_id", "product_id"])
    counts = contains.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = counts.filter(F.col("orders") >= min_orders).select("product_id")
    kept = parted_by(join_spread(contains, frequent, "product_id", "order_id", frequent_keys(order_items, "product_id")),
                     "order_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")).filter(
        F.col("orders_together") >= min_orders)
    ca = counts.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    cb = counts.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return together.join(ca, "product_a").join(cb, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b").orderBy("product_a", "product_b")


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders and order value per month and normalised status, for every status."""
    o = distinct_by_key(orders, "order_id", ["order_date", "status", "total_amount"])
    out = o.groupBy(month_key("order_date").alias("month"), status_norm("status").alias("status_norm")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("order_value"))
    return out.orderBy(F.asc_nulls_first("month"), F.asc_nulls_first("status_norm"))


def supplier_performance(products: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per supplier: products sold, units, line revenue and profit in completed orders."""
    per = _product_line_totals(order_items, orders)
    joined = per.join(distinct_by_key(products, "product_id", ["supplier_id", "cost"]), "product_id")
    profit = F.col("line_revenue") - F.col("cost") * F.col("priced_units")
    out = joined.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("line_revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum(profit).cast("decimal(20,2)").alias("profit"),
    )
    return out.orderBy(F.asc_nulls_first("supplier_id"))


def price_realization(products: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product sold: list price against the unit-weighted mean price charged, and the discount."""
    lines = completed_lines(order_items, orders).filter(
        (F.col("quantity") > 0) & F.col("unit_price").isNotNull())
    per = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_value"))
    joined = per.join(distinct_by_key(products, "product_id", ["price"]).withColumnRenamed("price", "list_price"), "product_id")
    realized = exact_mean("_value", "units", 6, total_type="decimal(28,2)")
    out = joined.select("product_id", "list_price", "units", realized.alias("realized_price"))
    gap = (F.col("list_price") - F.col("realized_price")) * F.lit(100).cast("decimal(3,0)")
    discount = F.try_divide(gap, F.col("list_price")).cast("decimal(18,2)")
    return out.withColumn("discount_pct", discount).orderBy("product_id")


def email_key(email: str) -> Column:
    """An email address in lower case without surrounding white space."""
    return F.lower(F.regexp_replace(F.col(email), r"(?U)^\s+|\s+$", ""))


def shared_emails(customers: DataFrame) -> DataFrame:
    """Email addresses held by two or more customer ids, ignoring case and surrounding white space."""
    pairs = customers.select(email_key("email").alias("email_key"), "customer_id").filter(
        F.col("email_key").isNotNull() & (F.col("email_key") != "")).dropDuplicates()
    out = pairs.groupBy("email_key").agg(F.count(F.lit(1)).alias("customer_count")).filter(
        F.col("customer_count") >= 2)
    return out.orderBy(F.desc("customer_count"), "email_key")


def distinct_buyers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers of completed orders per month (HyperLogLog++, relative error ``rsd``).

    Sketches are duplicate-insensitive, so repeated rows need no shuffle to remove.
    """
    done = orders.filter(F.lower(F.rtrim("status")) == "completed").filter(F.col("customer_id").isNotNull())
    out = done.groupBy(month_key("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_buyers"))
    return out.orderBy(F.asc_nulls_first("month"))


def order_value_quantiles_approx(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order totals per month."""
    done = completed_orders(orders, ["order_date", "total_amount"]).filter(
        F.col("total_amount").isNotNull() & F.col("order_date").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    out = done.groupBy(month_key("order_date").alias("month")).agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select("month", "orders", *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))]).orderBy("month")


def heavy_hitter_products(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all distinct order lines, with their line counts.

    Counting per product is a partially aggregated ``groupBy``; the total line
    count enters as a scalar subquery, so no join against a one-row table is needed.
    """
    lines = distinct_by_key(order_items, "order_item_id", ["product_id"])
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.filter(F.col("approx_lines") >= total * F.lit(share)).orderBy(F.desc("approx_lines"), "product_id")


def category_margin_trend(products: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly profit margin per category as stored, with its change from the category's previous month.

    The all-time category report hides margin erosion; this splits it by month.
    Lines of completed orders are summed per (product, month) before meeting the
    catalogue, so a staple product is one row per month on that join. Cost is
    quantity x the product's cost and skips lines whose cost is NULL, as in the
    all-time report. The previous margin is the category's last earlier month
    with sales; the window runs over one row per category and month. Orders
    without a date have no month and stay out.
    """
    lines = completed_lines(order_items, orders, order_columns=("order_date",)).filter(
        F.col("order_date").isNotNull())
    per = lines.groupBy("product_id", month_key("order_date").alias("month")).agg(
        F.sum("quantity").alias("_units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"))
    by_cat = per.join(distinct_by_key(products, "product_id", ["category", "cost"]), "product_id").groupBy(
        "month", "category").agg(
        F.sum("_units").cast("bigint").alias("units_sold"),
        F.sum("_revenue").alias("_revenue"),
        F.sum(F.col("_units") * F.col("cost")).alias("_cost"),
    )
    out = by_cat.select(
        "month", "category", "units_sold",
        F.col("_revenue").cast("decimal(20,2)").alias("revenue"),
        F.col("_cost").cast("decimal(20,2)").alias("cost"),
        (F.col("_revenue") - F.col("_cost")).cast("decimal(20,2)").alias("profit"),
    ).withColumn("profit_margin", percent_ratio("profit", "revenue", 2))
    w = Window.partitionBy("category").orderBy("month")
    out = out.withColumn("previous_margin", F.lag("profit_margin").over(w))
    return out.withColumn(
        "margin_change", (F.col("profit_margin") - F.col("previous_margin")).cast("decimal(18,2)")
    ).orderBy(F.asc_nulls_first("category"), "month")


def customer_churn(orders: DataFrame, as_of: dt.date | str | None = REPORT_DATE, factor: int = 3) -> DataFrame:
    """Customers whose time since their last completed order exceeds ``factor`` times their usual gap.

    The usual gap is the mean number of days between consecutive completed
    orders known on ``as_of``. Consecutive gaps telescope, so the mean is
    (last date - first date) / (orders - 1): a plain aggregation with map-side
    partial results and no per-customer window, so a guest account holding a
    large share of all orders is combined before the shuffle like any other
    key. A gap needs two orders on different days. The flag compares whole
    days exactly: days since x (orders - 1) > factor x (last - first).
    """
    cutoff = to_date_lit(as_of)
    done = completed_orders(orders, ["customer_id", "order_date"]).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") <= cutoff))
    per = done.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    span = F.datediff("last_order_date", "first_order_date")
    since = F.datediff(cutoff, F.col("last_order_date"))
    gaps = F.col("order_count") - 1
    return per.filter(span > 0).select(
        "customer_id", "order_count", "first_order_date", "last_order_date",
        exact_mean(span, gaps, 2, total_type="decimal(20,0)").alias("mean_gap_days"),
        since.alias("days_since_last_order"),
        (since.cast("bigint") * gaps > F.lit(factor) * span.cast("bigint")).alias("churned"),
    ).orderBy("customer_id")


def category_return_rate(products: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of sold units and line revenue per category that came back in returned orders.

    Sold means lines of orders whose status is ``completed`` or ``returned``
    (ignoring case and trailing spaces); returned orders were sold first. Lines
    are summed per (product, returned) before meeting the catalogue, so a
    staple product is two rows on that join. Returned amounts with no returned
    line are 0. Rates are percents at 2 dp, NULL when nothing was sold.
    """
    o = distinct_by_key(orders, "order_id", ["status"]).select(
        "order_id", status_norm("status").alias("_s")).filter(F.col("_s").isin("completed", "returned"))
    lines = order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price").join(
        o, "order_id").dropDuplicates(["order_id", "order_item_id"])
    per = lines.groupBy("product_id", (F.col("_s") == "returned").alias("_returned")).agg(
        F.sum("quantity").alias("_units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"))
    joined = per.join(distinct_by_key(products, "product_id", ["category"]), "product_id")
    returned = F.col("_returned")
    by_cat = joined.groupBy("category").agg(
        F.sum("_units").cast("bigint").alias("gross_units"),
        F.coalesce(F.sum(F.when(returned, F.col("_units"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.sum("_revenue").cast("decimal(20,2)").alias("gross_revenue"),
        F.coalesce(F.sum(F.when(returned, F.col("_revenue"))), F.lit(0)).cast("decimal(20,2)")
        .alias("returned_revenue"),
    )
    return by_cat.select(
        "category", "gross_units", "returned_units", "gross_revenue", "returned_revenue",
        percent_ratio("returned_revenue", "gross_revenue", 2).alias("revenue_return_rate"),
        percent_of("returned_units", "gross_units", 2).alias("unit_return_rate"),
    ).orderBy(F.asc_nulls_first("category"))


def shipping_cost_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Shipping cost as a percent of completed order value per month and customer country as stored.

    Shows where delivery eats into revenue. Orders are summed per (customer,
    month) before meeting customers, so a guest account is one row per month
    on that join; customers are de-duplicated on (customer_id, country), so a
    customer registered again with another email or city still counts each
    order once. The share compares shipping with order value over orders where
    both are known; the plain sums skip only their own NULLs.
    """
    done = completed_orders(orders, ["customer_id", "order_date", "total_amount", "shipping_cost"]).filter(
        F.col("customer_id").isNotNull())
    both = F.col("total_amount").isNotNull() & F.col("shipping_cost").isNotNull()
    per = done.groupBy("customer_id", month_key("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_amount").alias("_value"),
        F.sum("shipping_cost").alias("_ship"),
        F.sum(F.when(both, F.col("total_amount"))).alias("_value_k"),
        F.sum(F.when(both, F.col("shipping_cost"))).alias("_ship_k"),
    )
    cust = customers.select("customer_id", "country").repartition("customer_id").distinct()
    out = per.join(cust, "customer_id").groupBy("month", "country").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        F.sum("_value").cast("decimal(20,2)").alias("order_value"),
        F.sum("_ship").cast("decimal(20,2)").alias("shipping_cost"),
        F.sum("_value_k").alias("_value_k"),
        F.sum("_ship_k").alias("_ship_k"),
    )
    return out.select(
        "month", "country", "orders", "order_value", "shipping_cost",
        percent_ratio("_ship_k", "_value_k", 2).alias("shipping_share"),
    ).orderBy(F.asc_nulls_first("month"), F.asc_nulls_first("country"))


def weekday_sales(orders: DataFrame) -> DataFrame:
    """Completed orders per day of the week, all weeks pooled: ISO day number (1 = Monday) and English name.

    The day-of-week companion of the month-of-year seasonal report, with the
    same exact mean of the known totals. Orders without a date form one group
    with no day.
    """
    done = completed_orders(orders, ["order_date", "total_amount"])
    out = done.groupBy((F.weekday("order_date") + 1).alias("weekday"),
                       F.date_format("order_date", "EEEE").alias("weekday_name")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count("total_amount").alias("amounts"),
    )
    return out.select(
        F.col("weekday").cast("int").alias("weekday"), "weekday_name", "total_orders", "revenue",
        exact_mean("revenue", "amounts", 6).alias("avg_order_value"),
    ).orderBy(F.asc_nulls_first("weekday"))


def repeat_rate_by_first_category(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                                  as_of: dt.date | str | None = REPORT_DATE, days: int = 90) -> DataFrame:
    """Per category of a customer's first completed order: buyers, and how many order again within ``days``.

    Shows which first purchases bring customers back. Orders are taken by date,
    ties by order id, up to ``as_of``; a customer repeats when their second order
    is at most ``days`` days after the first (the same day counts). Only first
    orders at least ``days`` days before ``as_of`` are judged, so every window is
    fully observed. The rank-only window keeps two rows per customer on the map
    side (``WindowGroupLimit``), so a guest account with a huge history ships two
    rows per partition; the first order's categories come from a join on
    ``order_id``, which is evenly spread. A first order with several categories
    counts once in each.
    """
    cutoff = to_date_lit(as_of)
    done = completed_orders(orders, ["customer_id", "order_date"]).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") <= cutoff))
    w = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    top = done.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    per = top.groupBy("customer_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("order_id"))).alias("order_id"),
        F.max(F.when(F.col("_rn") == 1, F.col("order_date"))).alias("_first"),
        F.max(F.when(F.col("_rn") == 2, F.col("order_date"))).alias("_second"),
    ).filter(F.datediff(cutoff, F.col("_first")) >= days)
    repeated = F.coalesce(F.datediff("_second", "_first") <= days, F.lit(False))
    firsts = per.select("order_id", "customer_id", repeated.alias("_repeat"))
    lines = order_items.select("order_id", "product_id").join(firsts, "order_id")
    cats = join_spread(lines, distinct_by_key(products, "product_id", ["category"]), "product_id", "order_id",
                       frequent_keys(order_items, "product_id")).select(
        "customer_id", "category", "_repeat").distinct()
    out = cats.groupBy("category").agg(
        F.count(F.lit(1)).alias("first_buyers"), F.count_if("_repeat").alias("repeat_buyers"))
    return out.withColumn("repeat_rate", percent_of("repeat_buyers", "first_buyers", 2)).orderBy(
        F.asc_nulls_first("category"))


def product_launch_cohorts(orders: DataFrame, order_items: DataFrame, months: int = 3) -> DataFrame:
    """Products per month of their first completed sale, with what they sold in their first ``months`` months.

    Shows whether newer products start stronger or weaker than earlier ones.
    Lines of completed orders with a date are summed per (product, calendar
    month) first, so a staple product is one row per month; the first month
    per product comes from a window over these rows, which reads the lines only
    once, and the launch window is the first month and the ``months - 1`` after
    it. Products whose first sale falls in the first months of the history may
    be older products.
    """
    lines = completed_lines(order_items, orders, order_columns=("order_date",),
                            line_columns=("product_id", "quantity", "unit_price")).filter(
        F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    per = lines.groupBy("product_id", month_index("order_date").alias("idx")).agg(
        F.min("order_date").alias("_first_day"),
        F.sum("quantity").alias("_units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"),
    )
    w = Window.partitionBy("product_id")
    dated = per.withColumns({"_launch_idx": F.min("idx").over(w), "_launch_day": F.min("_first_day").over(w)})
    launch = dated.filter(F.col("idx") < F.col("_launch_idx") + months)
    per_product = launch.groupBy("product_id", month_key("_launch_day").alias("launch_month")).agg(
        F.sum("_units").alias("_units"), F.sum("_revenue").alias("_revenue"))
    out = per_product.groupBy("launch_month").agg(
        F.count(F.lit(1)).alias("products_launched"),
        F.sum("_units").cast("bigint").alias("launch_units"),
        F.sum("_revenue").cast("decimal(20,2)").alias("launch_revenue"),
    )
    return out.withColumn("revenue_per_product", exact_mean("launch_revenue", "products_launched", 2)).orderBy(
        "launch_month")


# -- jobs over a folder of tables -------------------------------------------------------------


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def run_new_vs_returning_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return new_vs_returning_revenue(_t(spark, tables, "ec_orders"))


def run_basket_size_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return basket_size_by_month(_t(spark, tables, "ec_orders"), _t(spark, tables, "ec_order_items"))


def run_monthly_category_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_category_revenue(_t(spark, tables, "ec_orders"), _t(spark, tables, "ec_order_items"),
                                    _t(spark, tables, "ec_products"))


def run_monthly_country_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_country_revenue(_t(spark, tables, "ec_orders"), _t(spark, tables, "ec_customers"))


def run_running_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return running_revenue(_t(spark, tables, "ec_orders"))


def run_top_products_per_category(spark: SparkSession, tables: str) -> DataFrame:
    return top_products_per_category(_t(spark, tables, "ec_products"), _t(spark, tables, "ec_order_items"),
                                     _t(spark, tables, "ec_orders"))


def run_order_total_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return order_total_reconciliation(_t(spark, tables, "ec_orders"), _t(spark, tables, "ec_order_items"))


def run_customer_rfm(spark: SparkSession, tables: str) -> DataFrame:
    return customer_rfm(_t(spark, tables, "ec_orders"))


def run_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return cohort_retention(_t(spark, tables, "ec_orders"))


def run_product_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return product_pairs(_t(spark, tables, "ec_orders"), _t(spark, tables, "ec_order_items"))


def run_order_status_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return order_status_by_month(_t(spark, tables, "ec_orders"))


def run_supplier_performance(spark: SparkSession, tables: str) -> DataFrame:
    return supplier_performance(_t(spark, tables, "ec_products"), _t(spark, tables, "ec_order_items"),
                                _t(spark, tables, "ec_orders"))


def run_price_realization(spark: SparkSession, tables: str) -> DataFrame:
    return price_realization(_t(spark, tables, "ec_products"), _t(spark, tables, "ec_order_items"),
                             _t(spark, tables, "ec_orders"))


def run_shared_emails(spark: SparkSession, tables: str) -> DataFrame:
    return shared_emails(_t(spark, tables, "ec_customers"))


def run_distinct_buyers_approx(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_buyers_approx(_t(spark, tables, "ec_orders"))


def run_order_value_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return order_value_quantiles_approx(_t(spark, tables, "ec_orders"))


def run_heavy_hitter_products_approx(spark: SparkSession, tables: str) -> DataFrame:
    return heavy_hitter_products(_t(spark, tables, "ec_order_items"))


def run_category_margin_trend(spark: SparkSession, tables: str) -> DataFrame:
    return category_margin_trend(_t(spark, tables, "ec_products"), _t(spark, tables, "ec_order_items"),
                                 _t(spark, tables, "ec_orders"))


def run_customer_churn(spark: SparkSession, tables: str) -> DataFrame:
    return customer_churn(_t(spark, tables, "ec_orders"))


def run_category_return_rate(spark: SparkSession, tables: str) -> DataFrame:
    return category_return_rate(_t(spark, tables, "ec_products"), _t(spark, tables, "ec_order_items"),
                                _t(spark, tables, "ec_orders"))


def run_shipping_cost_share(spark: SparkSession, tables: str) -> DataFrame:
    return shipping_cost_share(_t(spark, tables, "ec_orders"), _t(spark, tables, "ec_customers"))


def run_weekday_sales(spark: SparkSession, tables: str) -> DataFrame:
    return weekday_sales(_t(spark, tables, "ec_orders"))


def run_repeat_rate_by_first_category(spark: SparkSession, tables: str) -> DataFrame:
    return repeat_rate_by_first_category(_t(spark, tables, "ec_orders"), _t(spark, tables, "ec_order_items"),
                                         _t(spark, tables, "ec_products"))


def run_product_launch_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    return product_launch_cohorts(_t(spark, tables, "ec_orders"), _t(spark, tables, "ec_order_items"))
