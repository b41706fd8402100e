"""Sales models: customer clusters, a monthly revenue forecast, and each customer's spend in the coming year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import month_index, to_date_lit
from quarry.operators.clustering import kmeans_fixed_point, standardise
from quarry.operators.joins import completed_orders
from quarry.plans.sales_analytics import customer_rfm
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

REPORT_DATE = dt.date(2025, 1, 1)
FEATURES = ("recency_days", "frequency", "monetary")
FORECAST_DATE = dt.date(2024, 1, 1)


def customer_clusters(spark: SparkSession, orders: DataFrame, k: int = 5,
                      as_of: dt.date | str | None = REPORT_DATE) -> DataFrame:
    """Five clusters of customers by standardised recency, frequency and spend of completed orders.

    Customers without a dated order (NULL recency) are left out; a NULL spend
    counts as 0. Each customer gets its cluster and the Euclidean distance to
    the cluster centre, the mean of its members' standardised features.
    """
    checkpoint_root(spark)
    rfm = customer_rfm(orders, as_of).filter(F.col("recency_days").isNotNull()).select(
        "customer_id",
        F.col("recency_days").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("double").alias("monetary"))
    z = standardise(rfm, FEATURES).checkpoint(eager=True)
    out = kmeans_fixed_point(z, FEATURES, k)
    return out.select("customer_id", F.col("cluster").cast("int").alias("cluster"), "distance").orderBy("customer_id")


def revenue_forecast(orders: DataFrame, horizon: int = 12) -> DataFrame:
    """Monthly completed-order revenue for the ``horizon`` months after the history ends.

    Fits log revenue on a linear trend plus a month-of-year effect (Spark ML
    linear regression over the monthly series) and returns the months ahead
    with their forecast. The series is aggregated on the cluster first; the
    model sees one row per month.
    """
    done = completed_orders(orders, ["order_date", "total_amount"]).filter(F.col("order_date").isNotNull())
    monthly = done.groupBy(month_index("order_date").alias("idx")).agg(
        F.sum("total_amount").cast("double").alias("revenue")).filter(F.col("revenue") > 0)

    def featurise(df: DataFrame) -> DataFrame:
        dummies = [(F.col("idx") % 12 == m).cast("double").alias(f"m{m}") for m in range(1, 12)]
        return df.select("*", F.col("idx").cast("double").alias("t"), *dummies)

    assembler = VectorAssembler(inputCols=["t", *[f"m{m}" for m in range(1, 12)]], outputCol="features")
    train = assembler.transform(featurise(monthly).withColumn("label", F.log("revenue")))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(train)
    last = monthly.agg(F.max("idx").alias("last"))
    future = last.select(F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("idx"))
    pred = model.transform(assembler.transform(featurise(future)))
    label = F.date_format(F.make_date(F.floor(F.col("idx") / 12).cast("int"), (F.col("idx") % 12 + 1).cast("int"),
                                      F.lit(1)), "yyyy-MM")
    return pred.select(label.alias("month"), F.exp("prediction").cast("decimal(20,2)").alias("forecast_revenue")
                       ).orderBy("month")


HABITS = ("spent_year", "spent_year_before", "spent_per_year", "orders_year")


def _spending_habits(done: DataFrame, day: dt.date) -> DataFrame:
    """Per customer with an order before ``day``: what they spent in the last two years and per year since the first."""
    ago = F.datediff(to_date_lit(day), "order_date")
    spent = F.coalesce(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0)), F.lit(0.0))
    return done.where(ago > 0).groupBy("customer_id").agg(
        F.sum(F.when(ago <= 365, spent).otherwise(0)).alias("spent_year"),
        F.sum(F.when(ago.between(366, 730), spent).otherwise(0)).alias("spent_year_before"),
        (F.sum(spent) / F.greatest(F.max(ago) / 365, F.lit(1))).alias("spent_per_year"),
        F.count_if(ago <= 365).cast("double").alias("orders_year"))


def customer_value_forecast(orders: DataFrame, day: dt.date = FORECAST_DATE) -> DataFrame:
    """What each customer with an earlier order will spend in the year from ``day`` on; later orders are never read.

    A linear model learns from the customers of one year earlier: their habits up to then and what they spent in the
    year that followed. Large accounts weigh less in it, since they vary more. Forecasts are scaled so that they add up
    to what the learned-from customers really spent. Where nobody had ordered a year earlier, or nobody did afterwards,
    the forecast is what the customer spent in the last year.
    """
    done = completed_orders(orders.where(F.col("order_date") < to_date_lit(day)),
                            ["customer_id", "order_date", "total_amount"]).where("customer_id is not null")
    year_before = day - dt.timedelta(days=365)
    followed = done.where(F.col("order_date") >= to_date_lit(year_before)).groupBy("customer_id").agg(
        F.sum("total_amount").cast("double").alias("label"))
    known = _spending_habits(done, year_before).join(followed, "customer_id", "left").fillna(0.0, ["label"])
    now = _spending_habits(done, day)
    mean = known.agg(F.avg("spent_per_year")).first()[0]
    if not mean:
        return now.select("customer_id", F.col("spent_year").alias("predicted_spend"))

    assembler = VectorAssembler(inputCols=list(HABITS), outputCol="features")
    weighted = assembler.transform(known.withColumn("weight", 1 / (F.col("spent_per_year") + mean)))
    model = LinearRegression(weightCol="weight", regParam=1e-3).fit(weighted)
    expected = F.greatest("prediction", F.lit(0.0))
    spent, fitted = model.transform(weighted).agg(F.sum("label"), F.sum(expected)).first()
    if not fitted or spent <= 0:
        return now.select("customer_id", F.col("spent_year").alias("predicted_spend"))
    return model.transform(assembler.transform(now)).select(
        "customer_id", (expected * (spent / fitted)).alias("predicted_spend"))


def run_customer_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return customer_clusters(spark, read_table(spark, tables, "ec_orders"))


def run_revenue_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return revenue_forecast(read_table(spark, tables, "ec_orders"))


def run_customer_value_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return customer_value_forecast(read_table(spark, tables, "ec_orders"))
