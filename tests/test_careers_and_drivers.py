"""Job histories, net sales and customer identities on small made-up tables, and the joins that deal out frequent keys."""

import datetime as dt
from decimal import Decimal

from quarry.operators.joins import frequent_keys, join_spread
from quarry.plans import careers, sales_drivers
from tests.builders import table


def _day(text):
    return dt.date.fromisoformat(text)


def test_job_periods_follow_the_last_change_of_a_day(spark):
    history = table(spark, "hr_job_history", [
        {"change_id": 1, "employee_id": 7, "effective_date": "2020-01-01", "job_title": "Clerk", "salary": 100},
        {"change_id": 4, "employee_id": 7, "effective_date": "2021-01-01", "salary": 210},
        {"change_id": 2, "employee_id": 7, "effective_date": "2021-01-01", "job_title": "Lead", "salary": 120},
        {"change_id": 3, "employee_id": 7, "effective_date": "2020-06-01", "job_title": "Clerk"},
        {"change_id": 5, "employee_id": 7, "effective_date": "2022-01-01", "dept_id": 3},
        {"change_id": 5, "employee_id": 7, "effective_date": "2022-01-01", "dept_id": 3},
    ])
    rows = careers.job_periods(history).orderBy("valid_from").collect()
    assert [tuple(r) for r in rows] == [
        (7, _day("2020-01-01"), _day("2020-12-31"), "Clerk", None, None, Decimal("100.00")),
        (7, _day("2021-01-01"), _day("2021-12-31"), "Lead", None, None, Decimal("210.00")),
        (7, _day("2022-01-01"), None, "Lead", 3, None, Decimal("210.00"))]
    assert [tuple(r) for r in careers.internal_moves(history).collect()] == [(2021, None, 1, 0, 1, Decimal("110.00"))]


def test_reviews_on_the_day_of_an_attempt_count_for_neither_side(spark):
    training = table(spark, "hr_employee_training", [
        {"training_id": t, "employee_id": t, "program_id": 1, "completion_date": "2020-05-05", "passed": True}
        for t in (1, 2)])
    reviews = table(spark, "hr_performance_reviews", [
        {"review_id": 1, "employee_id": 1, "review_date": "2020-01-01", "performance_score": 2},
        {"review_id": 2, "employee_id": 1, "review_date": "2020-05-05", "performance_score": 5},
        {"review_id": 4, "employee_id": 1, "review_date": "2020-09-01", "performance_score": 4},
        {"review_id": 3, "employee_id": 1, "review_date": "2020-09-01", "performance_score": 3},
        {"review_id": 5, "employee_id": 2, "review_date": "2020-05-05", "performance_score": 1}])
    assert [tuple(r) for r in careers.training_impact(training, reviews).collect()] == [
        (1, True, 2, 1, Decimal("2.000000"), Decimal("3.000000"), Decimal("1.000000"))]


def test_net_sales_add_up_to_the_cent(spark):
    order = {"customer_id": 1, "order_date": "2024-01-01", "status": "completed "}
    orders = table(spark, "ec_orders", [
        order | {"order_id": 1, "total_amount": 10.00}, order | {"order_id": 2, "total_amount": 1, "shipping_cost": 1.05},
        order | {"order_id": 3, "total_amount": 5}, order | {"order_id": 4}])
    items = table(spark, "ec_order_items", [
        {"order_item_id": 10 * o + k, "order_id": o, "product_id": 5, "quantity": 1 if o == 1 else None, "unit_price": 3}
        for o in (1, 2, 4) for k in range(3)])
    products = table(spark, "ec_products", [{"product_id": 5, "cost": 2}])
    rows = sales_drivers.net_sales(orders, items, products).orderBy("order_id", "order_item_id").collect()
    assert [(r["order_item_id"], r["net_amount"] and str(r["net_amount"])) for r in rows] == [
        (10, "3.34"), (11, "3.33"), (12, "3.33"), (20, "-0.01"), (21, "-0.02"), (22, "-0.02"), (None, "5.00"),
        (40, None), (41, None), (42, None)]
    assert [r["profit"] for r in rows[:4]] == [Decimal("1.34"), Decimal("1.33"), Decimal("1.33"), None]


def test_identities_follow_chains_of_addresses(spark):
    # Made-up addresses: 1 and 3 share one, 3 and 2 another; blank and missing ones link nobody.
    held = [(3, "A@x.test "), (1, "a@x.test"), (3, "b@x.test"), (2, " B@X.test"), (4, " "), (5, ""), (6, None), (6, None)]
    customers = table(spark, "ec_customers", [{"customer_id": c, "email": e} for c, e in held])
    rows = sales_drivers.customer_identities(customers).orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_spread_join_equals_the_plain_join(spark):
    rows = spark.range(3000).selectExpr("id", "case when id % 3 = 0 then 7 when id % 500 = 1 then null else id end k")
    reference = spark.range(0, 2000, 2).selectExpr("id k", "id * 2 v").union(spark.sql("select 7L, 1L"))
    frequent = frequent_keys(rows, "k")
    assert frequent == [7]
    for how in ("inner", "left"):
        spread = join_spread(rows, reference, "k", "id", frequent, how)
        plain = rows.join(reference, "k", how)
        assert sorted(map(str, spread.collect())) == sorted(map(str, plain.collect()))
