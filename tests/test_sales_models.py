"""Clusters reach a Lloyd fixed point; the forecast beats a flat guess on months it did not see."""

import math

from quarry.plans import sales_models
from quarry.plans.sales_analytics import customer_rfm


def test_clusters_are_a_fixed_point(spark, sf_dir):
    out = sales_models.run_customer_clusters(spark, sf_dir)
    rows = out.collect()
    rfm = customer_rfm(spark.read.parquet(f"{sf_dir}/ec_orders.parquet")).filter("recency_days IS NOT NULL").collect()
    assert {r["customer_id"] for r in rows} == {r["customer_id"] for r in rfm}
    feats = {r["customer_id"]: [float(r["recency_days"]), float(r["frequency"]), float(r["monetary"] or 0)] for r in rfm}
    n = len(feats)
    cols = list(zip(*feats.values()))
    mean = [sum(c) / n for c in cols]
    sd = [math.sqrt(sum((x - m) ** 2 for x in c) / n) or 1.0 for c, m in zip(cols, mean)]
    z = {k: [(x - m) / s for x, m, s in zip(v, mean, sd)] for k, v in feats.items()}
    members = {}
    for r in rows:
        members.setdefault(r["cluster"], []).append(r["customer_id"])
    assert sorted(members) == [0, 1, 2, 3, 4]
    centre = {c: [sum(z[i][d] for i in ids) / len(ids) for d in range(3)] for c, ids in members.items()}
    for r in rows:
        own = math.dist(z[r["customer_id"]], centre[r["cluster"]])
        assert abs(own - r["distance"]) < 1e-6
        for c in centre:
            assert math.dist(z[r["customer_id"]], centre[c]) >= own - 1e-6


def test_forecast_beats_flat_guess_on_held_back_year(spark, sf_dir):
    from pyspark.sql import functions as F

    orders = spark.read.parquet(f"{sf_dir}/ec_orders.parquet")
    history = orders.filter(F.col("order_date") < "2024-01-01")
    got = {r["month"]: float(r["forecast_revenue"]) for r in sales_models.revenue_forecast(history).collect()}
    assert sorted(got) == [f"2024-{m:02d}" for m in range(1, 13)]
    actual = {r["month"]: float(r["revenue"]) for r in
              spark.read.parquet(f"{sf_dir}/ec_orders.parquet").distinct()
              .filter(F.lower(F.rtrim("status")) == "completed").filter(F.year("order_date") == 2024)
              .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
              .agg(F.sum("total_amount").alias("revenue")).collect()}
    last_year = (history.distinct().filter(F.lower(F.rtrim("status")) == "completed")
                 .filter(F.year("order_date") == 2023).agg(F.sum("total_amount")).first()[0])
    flat = float(last_year) / 12
    err_model = sum(abs(got[m] - actual[m]) for m in actual)
    err_flat = sum(abs(flat - actual[m]) for m in actual)
    assert err_model < err_flat


def test_customer_forecast_finds_the_big_spenders_without_later_orders(spark, sf_dir):
    orders = spark.read.parquet(f"{sf_dir}/ec_orders.parquet")
    got = {r[0]: r[1] for r in sales_models.customer_value_forecast(orders).collect()}
    before = orders.where("order_date < '2024-01-01'")
    again = {r[0]: r[1] for r in sales_models.customer_value_forecast(before).collect()}
    assert got.keys() == again.keys() and all(math.isclose(got[c], again[c], rel_tol=1e-6, abs_tol=1e-6) for c in got)
    spent = {r[0]: float(r[1] or 0) for r in orders.distinct().where(
        "lower(rtrim(status)) = 'completed' and year(order_date) = 2024").groupBy("customer_id").sum("total_amount").collect()}
    real = [spent.get(c, 0.0) for c in sorted(got, key=lambda c: (-got[c], c))]
    top = real[: math.ceil(len(real) / 10)]
    assert sum(top) / len(top) >= 2 * sum(real) / len(real)
    assert 0.7 * sum(real) <= sum(got.values()) <= 1.3 * sum(real)
    assert min(got.values()) >= 0


def test_customer_forecast_without_an_earlier_year(spark, sf_dir):
    orders = spark.read.parquet(f"{sf_dir}/ec_orders.parquet")
    assert sales_models.customer_value_forecast(orders.limit(0)).count() == 0
    assert sales_models.customer_value_forecast(orders.where("year(order_date) = 2023")).where(
        "predicted_spend is null or predicted_spend < 0").isEmpty()
