"""What sales consist of: net amounts per order line, drivers of yearly revenue, and the people behind customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import month_key
from quarry.operators.components import component_roots
from quarry.operators.dedupe import distinct_by_key
from quarry.operators.joins import completed_lines, completed_orders, frequent_keys, join_spread
from quarry.plans.sales_analytics import email_key
from quarry.sources.tables import read_table


def _cents(amount: Column, digits: int) -> Column:
    return (amount * 100).cast(f"decimal({digits},0)")


def net_sales(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """What each line of a completed order brought in: its part of the order's total without shipping, and its profit.

    An order's amount is divided in proportion to the lines' values, or equally if none has any, and in whole cents:
    shares are rounded down, and the cents left go to the lines that lost most. So the lines of an order always add up
    to its amount. An order without lines keeps one row with the whole amount.
    """
    done = completed_orders(orders, ["customer_id", "order_date", "total_amount", "shipping_cost"])
    amount = _cents(F.col("total_amount") - F.coalesce("shipping_cost", F.lit(0)), 12)
    lines = distinct_by_key(order_items, ["order_id"], ["order_item_id", "product_id", "quantity", "unit_price"])
    value = F.greatest(_cents(F.col("quantity") * F.col("unit_price"), 20), F.lit(0).cast("decimal(20,0)"))
    valued = done.select("order_id", "customer_id", "order_date", amount.alias("_amount")).join(
        lines.withColumn("_value", F.coalesce(value, F.lit(0))), "order_id", "left")

    order = Window.partitionBy("order_id")
    any_value = F.max("_value").over(order) > 0
    weighed = valued.withColumn("_weight", F.when(any_value, F.col("_value")).otherwise(1).cast("decimal(20,0)"))
    whole = F.sum("_weight").over(order).cast("decimal(24,0)")
    portion = (F.col("_amount") * F.col("_weight")).cast("decimal(36,0)")
    split = weighed.withColumns({"_whole": whole, "_portion": portion}).withColumn("_lost", F.expr("pmod(_portion, _whole)"))
    shared = split.withColumn("_share", F.expr("(_portion - _lost) div _whole"))
    left = F.col("_amount") - F.sum("_share").over(order)
    place = F.row_number().over(order.orderBy(F.desc("_lost"), "order_item_id"))
    cents = F.col("_share") + F.when(place <= left, 1).otherwise(0)
    net = shared.withColumn("net_amount", (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)"))

    costs = distinct_by_key(products, "product_id", ["cost"])
    priced = join_spread(net, costs, "product_id", "order_id", frequent_keys(order_items, "product_id"), "left")
    profit = (F.col("net_amount") - F.col("quantity") * F.col("cost")).cast("decimal(20,2)")
    return priced.select("order_id", "order_item_id", "customer_id", "order_date", "product_id", "net_amount",
                         profit.alias("profit"))


def revenue_drivers(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's yearly change in revenue, split into new and dropped products, sales volume and prices.

    Lines are summed per product and year before they meet the catalogue. Each sum then counts twice: as its own year's
    and as the year before of the next one. Volume is valued at the earlier year's mean price; the rest of the change
    in a continued product's revenue is due to its price.
    """
    lines = completed_lines(order_items, orders, order_columns=("order_date",)).where(
        "order_date is not null and quantity > 0 and unit_price is not null")
    yearly = lines.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.sum("quantity").alias("u"), F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)").alias("r"))
    known = yearly.join(distinct_by_key(products, "product_id", ["category"]), "product_id").withColumn(
        "category", F.lower(F.rtrim("category")))
    twice = known.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
    now, before = F.col("_later") == 0, F.col("_later") == 1
    products_by_year = twice.groupBy("product_id", "category", (F.col("year") + F.col("_later")).alias("year")).agg(
        F.max(F.when(before, F.col("u"))).alias("u0"), F.max(F.when(before, F.col("r"))).alias("r0"),
        F.max(F.when(now, F.col("u"))).alias("u1"), F.max(F.when(now, F.col("r"))).alias("r1"))

    # What a continued product would have brought in at the earlier price; 14 decimals are kept until the sum.
    at_old_price = (F.col("u1").cast("decimal(10,0)") * F.col("r0").cast("decimal(15,2)")).cast("decimal(26,2)") / F.col(
        "u0").cast("decimal(11,0)")
    stayed = F.col("u0").isNotNull() & F.col("u1").isNotNull()
    sums = products_by_year.groupBy("year", "category").agg(
        F.sum("r0").alias("_r0"), F.sum("r1").alias("_r1"),
        F.sum(F.when(F.col("u0").isNull(), F.col("r1"))).alias("_new"),
        F.sum(F.when(F.col("u1").isNull(), -F.col("r0"))).alias("_dropped"),
        F.sum(F.when(stayed, at_old_price - F.col("r0"))).alias("_volume"),
        F.sum(F.when(stayed, F.col("r1") - at_old_price)).alias("_price"))
    years = sums.groupBy("year").agg(F.sum("_r0").alias("a"), F.sum("_r1").alias("b")).where(
        "a is not null and b is not null").select("year")
    named = {"previous_revenue": "_r0", "revenue": "_r1", "new_products": "_new", "dropped_products": "_dropped",
             "volume_effect": "_volume", "price_effect": "_price"}
    return sums.join(years, "year").select("year", "category", *[
        F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)").alias(name) for name, c in named.items()]).orderBy(
        "year", "category")


def customer_identities(customers: DataFrame) -> DataFrame:
    """The person behind each customer id: ids that share an email address, directly or through others, are one.

    A person is named by their lowest id. Every id is linked to the lowest one with the same address, never to all.
    """
    held = customers.select("customer_id", email_key("email").alias("email_key")).distinct()
    keyed = held.where("email_key <> ''")
    lowest = keyed.groupBy("email_key").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = join_spread(keyed, lowest, "email_key", "customer_id", frequent_keys(keyed, "email_key"))
    roots = component_roots(links.select(F.col("customer_id").alias("a"), "b")).withColumnRenamed("node", "customer_id")
    people = held.select("customer_id").distinct().join(roots, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("account_count"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "account_count")


def sales_subtotals(orders: DataFrame, order_items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct buyers by month, country and category, with every subtotal.

    A column that is totalled is missing and marked so. Lines are first summed per full combination, with a sketch of
    their buyers. Only these sums and sketches are repeated for the eight ways to total, so the subtotals never count
    lines again. Buyer numbers are estimates with a standard error below 1 %.
    """
    countries = customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    lines = completed_lines(order_items, orders, order_columns=("customer_id", "order_date"))
    priced = join_spread(lines, distinct_by_key(products, "product_id", ["category"]), "product_id", "order_id",
                         frequent_keys(order_items, "product_id"))
    # One row per customer, month and category meets the customers, however many orders a shared account has.
    bought = priced.groupBy("customer_id", month_key("order_date").alias("month"), "category").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"))
    single = bought.join(countries, "customer_id", "left").groupBy("month", "country", "category").agg(
        F.sum("_revenue").alias("_revenue"), F.hll_sketch_agg("customer_id", 14).alias("_buyers"))
    totals = single.cube("month", "country", "category").agg(
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"), F.hll_union_agg("_buyers").alias("_buyers"),
        *[(F.grouping(c) == 1).alias(name) for c, name in
          (("month", "all_months"), ("country", "all_countries"), ("category", "all_categories"))])
    return totals.select("month", "country", "category", "all_months", "all_countries", "all_categories", "revenue",
                         F.coalesce(F.hll_sketch_estimate("_buyers"), F.lit(0)).alias("buyers"))


def run_net_sales(spark: SparkSession, tables: str) -> DataFrame:
    return net_sales(*(read_table(spark, tables, t) for t in ("ec_orders", "ec_order_items", "ec_products")))


def run_revenue_drivers(spark: SparkSession, tables: str) -> DataFrame:
    return revenue_drivers(*(read_table(spark, tables, t) for t in ("ec_orders", "ec_order_items", "ec_products")))


def run_customer_identities(spark: SparkSession, tables: str) -> DataFrame:
    return customer_identities(read_table(spark, tables, "ec_customers"))


def run_sales_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    names = ("ec_orders", "ec_order_items", "ec_products", "ec_customers")
    return sales_subtotals(*(read_table(spark, tables, t) for t in names))
