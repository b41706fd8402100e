"""Hand-computed cases for the trend, churn, span, return, repeat, launch, pay and shipping analyses."""

from decimal import Decimal

from quarry.plans import sales_analytics, workforce, workforce_analytics
from tests.builders import table


def D(x):
    return Decimal(x)


def test_margin_trend_skips_empty_months_and_counts_copies_once(spark):
    products = table(spark, "ec_products", [
        {"product_id": 1, "category": "A", "cost": 4},
        {"product_id": 2, "category": "A", "cost": None},
        {"product_id": 3, "category": "B", "cost": 1}])
    orders = table(spark, "ec_orders", [
        {"order_id": 1, "status": "Completed", "order_date": "2024-01-05"},
        {"order_id": 2, "status": "completed ", "order_date": "2024-03-07"},
        {"order_id": 3, "status": "Pending", "order_date": "2024-02-01"},
        {"order_id": 4, "status": "Completed", "order_date": None}])
    lines = table(spark, "ec_order_items", [
        {"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 1, "unit_price": 10},
        {"order_item_id": 2, "order_id": 1, "product_id": 2, "quantity": 1, "unit_price": 10},
        {"order_item_id": 3, "order_id": 1, "product_id": 3, "quantity": 2, "unit_price": 10},
        {"order_item_id": 4, "order_id": 2, "product_id": 1, "quantity": 2, "unit_price": 5},
        {"order_item_id": 4, "order_id": 2, "product_id": 1, "quantity": 2, "unit_price": 5},
        {"order_item_id": 5, "order_id": 3, "product_id": 3, "quantity": 9, "unit_price": 9},
        {"order_item_id": 6, "order_id": 4, "product_id": 3, "quantity": 9, "unit_price": 9}])
    got = [tuple(r) for r in sales_analytics.category_margin_trend(products, lines, orders).collect()]
    # February has no completed sales in A, so March compares with January.
    assert got == [
        ("2024-01", "A", 2, D("20.00"), D("4.00"), D("16.00"), D("80.00"), None, None),
        ("2024-03", "A", 2, D("10.00"), D("8.00"), D("2.00"), D("20.00"), D("80.00"), D("-60.00")),
        ("2024-01", "B", 2, D("20.00"), D("2.00"), D("18.00"), D("90.00"), None, None),
    ]


def _churn_orders(spark):
    rows = [
        # Customer 1: gaps of 10 days.
        (1, 1, "2024-01-01"), (2, 1, "2024-01-11"), (3, 1, "2024-01-21"),
        # Customer 2: two orders on one day give no gap.
        (4, 2, "2024-01-05"), (5, 2, "2024-01-05"),
        # Customer 4: the first order is sent twice and counts once.
        (6, 4, "2024-01-01"), (6, 4, "2024-01-01"), (7, 4, "2024-01-04"),
        # Customer 5: the March order lies after the report date.
        (8, 5, "2024-01-01"), (9, 5, "2024-01-03"), (10, 5, "2024-03-01"),
        # Customer 6: mean gap 4 / 3 days.
        (11, 6, "2024-01-01"), (12, 6, "2024-01-02"), (13, 6, "2024-01-04"), (14, 6, "2024-01-05"),
        # No customer, or no date.
        (15, None, "2024-01-01"), (16, 6, None),
    ]
    data = [{"order_id": o, "customer_id": c, "order_date": d, "status": "Completed"} for o, c, d in rows]
    # Customer 3: one completed order; the other is cancelled or has a leading space.
    data += [{"order_id": 17, "customer_id": 3, "order_date": "2024-01-01", "status": "Completed"},
             {"order_id": 18, "customer_id": 3, "order_date": "2024-01-09", "status": "Cancelled"},
             {"order_id": 19, "customer_id": 3, "order_date": "2024-01-19", "status": " Completed"}]
    return table(spark, "ec_orders", data)


def test_churn_uses_mean_gap_and_a_strict_threshold(spark):
    orders = _churn_orders(spark)
    got = {r["customer_id"]: tuple(r)[1:] for r in
           sales_analytics.customer_churn(orders, as_of="2024-02-20").collect()}
    assert sorted(got) == [1, 4, 5, 6]
    c1 = got[1]
    assert (c1[0], str(c1[1]), str(c1[2]), c1[3], c1[4], c1[5]) == (
        3, "2024-01-01", "2024-01-21", D("10.00"), 30, False)
    assert (got[4][0], got[4][3], got[4][4], got[4][5]) == (2, D("3.00"), 47, True)
    assert (got[5][0], str(got[5][2]), got[5][3], got[5][5]) == (2, "2024-01-03", D("2.00"), True)
    assert (got[6][0], got[6][3]) == (4, D("1.33"))
    # One more day puts customer 1 past three times the gap.
    later = {r["customer_id"]: r["churned"] for r in
             sales_analytics.customer_churn(orders, as_of="2024-02-21").collect()}
    assert later[1] is True


def test_span_of_control_with_a_loop_a_self_managed_chief_and_an_unknown_manager(spark):
    def emp(i, m, status="Active", salary=None):
        return {"employee_id": i, "manager_id": m, "status": status, "salary": salary,
                "first_name": f"F{i}", "last_name": None if i == 2 else f"L{i}", "job_title": "T"}

    employees = table(spark, "hr_employees", [
        emp(1, 1),
        emp(2, 1, "TERMINATED ", 100), emp(3, 1, None, None),
        emp(4, 2, salary=10), emp(4, 2, salary=10), emp(5, 2, salary=20), emp(6, 2, salary=30),
        emp(7, 2, "On Leave", 41),
        emp(8, 99),
        emp(9, 10), emp(10, 9), emp(11, 9)])
    got = [tuple(r) for r in workforce_analytics.span_of_control(spark, employees).collect()]
    assert got == [
        (2, "F2 ", "T", 4, 4, "Balanced", 0, D("0.00"), D("25.25")),
        (1, "F1 L1", "T", 2, 6, "Narrow", 1, D("50.00"), D("100.00")),
        # The loop 9 <-> 10 with 11 below it: each member has the other two below.
        (9, "F9 L9", "T", 2, 2, "Narrow", 0, D("0.00"), None),
        (10, "F10 L10", "T", 1, 2, "Narrow", 0, D("0.00"), None),
    ]


def test_span_classes_at_their_bounds(spark):
    rows = [{"employee_id": 1, "manager_id": 1, "status": "Active"}]
    rows += [{"employee_id": 100 + i, "manager_id": 1, "status": "Active"} for i in range(9)]
    rows += [{"employee_id": 200, "manager_id": 100, "status": "Active"}]
    rows += [{"employee_id": 300 + i, "manager_id": 101, "status": "Active"} for i in range(3)]
    rows += [{"employee_id": 400 + i, "manager_id": 102, "status": "Active"} for i in range(4)]
    employees = table(spark, "hr_employees", rows)
    got = {r["manager_id"]: (r["direct_reports"], r["span_class"]) for r in
           workforce_analytics.span_of_control(spark, employees).collect()}
    assert got == {1: (9, "Wide"), 100: (1, "Narrow"), 101: (3, "Narrow"), 102: (4, "Balanced")}


def test_return_rate_counts_returned_orders_as_sold(spark):
    products = table(spark, "ec_products", [
        {"product_id": 1, "category": "A"}, {"product_id": 2, "category": "A"}, {"product_id": 3, "category": "B"}])
    orders = table(spark, "ec_orders", [
        {"order_id": 1, "status": "Completed"},
        {"order_id": 2, "status": "RETURNED "},
        {"order_id": 2, "status": "RETURNED "},
        {"order_id": 3, "status": "Cancelled"},
        {"order_id": 4, "status": " Returned"}])
    lines = table(spark, "ec_order_items", [
        {"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 3, "unit_price": 10},
        {"order_item_id": 2, "order_id": 2, "product_id": 2, "quantity": 1, "unit_price": 15},
        {"order_item_id": 2, "order_id": 2, "product_id": 2, "quantity": 1, "unit_price": 15},
        {"order_item_id": 3, "order_id": 1, "product_id": 3, "quantity": 2, "unit_price": 7},
        {"order_item_id": 4, "order_id": 3, "product_id": 3, "quantity": 5, "unit_price": 7},
        {"order_item_id": 5, "order_id": 4, "product_id": 3, "quantity": 5, "unit_price": 7}])
    got = [tuple(r) for r in sales_analytics.category_return_rate(products, lines, orders).collect()]
    # A: 30 sold and kept, 15 sold and returned. B: only the completed line; nothing returned.
    assert got == [("A", 4, 1, D("45.00"), D("15.00"), D("33.33"), D("25.00")),
                   ("B", 2, 0, D("14.00"), D("0.00"), D("0.00"), D("0.00"))]


def test_compa_ratio_uses_the_exact_title_median(spark):
    def emp(i, title, salary, status="Active"):
        return {"employee_id": i, "job_title": title, "salary": salary, "status": status}

    employees = table(spark, "hr_employees", [
        # Title X: active salaries 90, 100, 110, 120 give the median 105.
        emp(1, "X", 90), emp(2, "X", 100), emp(3, "X", 110), emp(4, "X", 120),
        emp(4, "X", 120), emp(5, "X", 1000, "Terminated"), emp(6, "X", None),
        # Title Y: one person, ratio 1.
        emp(7, "Y", 50.01),
        # No title: its own group.
        emp(8, None, 10), emp(9, None, 9),
        emp(10, "x", 999, "active ")])
    got = [tuple(r) for r in workforce_analytics.compa_ratio(employees).collect()]
    assert got == [
        (8, None, D("10.00"), D("9.500"), 2, D("1.0526"), "Within Range"),
        (9, None, D("9.00"), D("9.500"), 2, D("0.9474"), "Within Range"),
        (1, "X", D("90.00"), D("105.000"), 4, D("0.8571"), "Below Range"),
        (2, "X", D("100.00"), D("105.000"), 4, D("0.9524"), "Within Range"),
        (3, "X", D("110.00"), D("105.000"), 4, D("1.0476"), "Within Range"),
        (4, "X", D("120.00"), D("105.000"), 4, D("1.1429"), "Above Range"),
        (7, "Y", D("50.01"), D("50.010"), 1, D("1.0000"), "Within Range"),
        (10, "x", D("999.00"), D("999.000"), 1, D("1.0000"), "Within Range"),
    ]


def test_shipping_share_counts_reregistered_customers_once_and_skips_unknown_amounts(spark):
    # Names and addresses are made up for the test.
    customers = table(spark, "ec_customers", [
        {"customer_id": 1, "country": "DE", "city": "Bonn", "email": "a@example.test"},
        # The same customer registered again with another city and email.
        {"customer_id": 1, "country": "DE", "city": "Köln", "email": "b@example.test"},
        {"customer_id": 2, "country": "FR"}])
    orders = table(spark, "ec_orders", [
        {"order_id": 1, "customer_id": 1, "order_date": "2024-01-02", "status": "Completed",
         "total_amount": 100, "shipping_cost": 5},
        {"order_id": 1, "customer_id": 1, "order_date": "2024-01-02", "status": "Completed",
         "total_amount": 100, "shipping_cost": 5},
        {"order_id": 2, "customer_id": 1, "order_date": "2024-01-20", "status": "completed",
         "total_amount": 50, "shipping_cost": None},
        {"order_id": 3, "customer_id": 2, "order_date": "2024-01-03", "status": "Completed",
         "total_amount": 30, "shipping_cost": 3},
        {"order_id": 4, "customer_id": None, "order_date": "2024-01-03", "status": "Completed",
         "total_amount": 999, "shipping_cost": 9},
        {"order_id": 5, "customer_id": 2, "order_date": "2024-01-04", "status": "Shipped",
         "total_amount": 999, "shipping_cost": 9}])
    got = [tuple(r) for r in sales_analytics.shipping_cost_share(orders, customers).collect()]
    # DE: the share compares 5 with 100 only, as order 2 has no shipping cost.
    assert got == [("2024-01", "DE", 2, D("150.00"), D("5.00"), D("5.00")),
                   ("2024-01", "FR", 1, D("30.00"), D("3.00"), D("10.00"))]


def test_pay_by_tenure_ignores_the_placeholder_exit_date_and_skips_empty_brackets(spark):
    departments = table(spark, "hr_departments", [{"dept_id": 1, "dept_name": "Sales"},
                                                  {"dept_id": 2, "dept_name": "Ops"}])

    def emp(i, dept, hired, salary, status="Active", left=None):
        return {"employee_id": i, "dept_id": dept, "hire_date": hired, "salary": salary, "status": status,
                "termination_date": left}

    employees = table(spark, "hr_employees", [
        emp(1, 1, "2024-06-01", 100, left="1900-01-01"),
        emp(2, 1, "2024-03-01", 200),
        emp(3, 1, "2016-01-01", 300, status="ACTIVE "),
        emp(4, 1, None, 999),
        emp(5, 1, "2010-01-01", None),
        emp(6, 1, "2010-01-01", 5000, status="Terminated"),
        emp(7, 99, "2010-01-01", 5000),
        emp(8, 2, "2023-06-01", 50)])
    got = [tuple(r) for r in workforce.pay_by_tenure(employees, departments).collect()]
    # Sales has nobody at 1-2 or 2-5 years, so 5-10 years compares with under one year.
    assert got == [("Ops", "1-2 years", 1, 50.0, None),
                   ("Sales", "< 1 year", 2, 150.0, None),
                   ("Sales", "5-10 years", 1, 300.0, 150.0),
                   ("Sales", "10+ years", 1, None, 300.0)]


def test_weekday_sales_numbers_days_from_monday(spark):
    orders = table(spark, "ec_orders", [
        {"order_id": 1, "order_date": "2024-01-01", "status": "Completed", "total_amount": 10},
        {"order_id": 2, "order_date": "2024-01-08", "status": "COMPLETED", "total_amount": 20},
        {"order_id": 2, "order_date": "2024-01-08", "status": "COMPLETED", "total_amount": 20},
        {"order_id": 3, "order_date": "2024-01-07", "status": "Completed", "total_amount": 5},
        {"order_id": 4, "order_date": "2024-01-14", "status": "Completed", "total_amount": None},
        {"order_id": 5, "order_date": None, "status": "Completed", "total_amount": 7},
        {"order_id": 6, "order_date": "2024-01-02", "status": "Pending", "total_amount": 99}])
    got = [tuple(r) for r in sales_analytics.weekday_sales(orders).collect()]
    # The Sunday mean is over the one known total.
    assert got == [(None, None, 1, D("7.00"), D("7.000000")),
                   (1, "Monday", 2, D("30.00"), D("15.000000")),
                   (7, "Sunday", 2, D("5.00"), D("5.000000"))]


def test_review_bands_put_each_bound_in_the_higher_band(spark):
    employees = table(spark, "hr_employees", [{"employee_id": 1, "dept_id": 10}, {"employee_id": 2, "dept_id": 10},
                                              {"employee_id": 3, "dept_id": None}])

    def rev(i, e, date, score):
        return {"review_id": i, "employee_id": e, "review_date": date, "performance_score": score}

    reviews = table(spark, "hr_performance_reviews", [
        rev(1, 1, "2023-06-30", 1.99), rev(2, 1, "2023-12-31", 2.00),
        rev(3, 2, "2023-06-30", 3.00), rev(3, 2, "2023-06-30", 3.00), rev(4, 2, "2023-12-31", 4.00),
        rev(5, 2, "2023-12-31", None), rev(6, 1, "2024-06-30", 5.00),
        rev(7, 3, "2024-06-30", 3.50), rev(8, 99, "2024-06-30", 1.00)])
    got = [tuple(r) for r in workforce_analytics.review_score_distribution(employees, reviews).collect()]
    # 2023 in department 10: (1.99 + 2.00 + 3.00 + 4.00) / 4 = 2.7475, rounded half away from zero.
    assert got == [(None, 2024, 1, 0, 0, 1, 0, D("3.50")),
                   (10, 2023, 5, 1, 1, 1, 1, D("2.75")),
                   (10, 2024, 1, 0, 0, 0, 1, D("5.00"))]


def test_repeat_rate_by_first_category(spark):
    products = table(spark, "ec_products", [{"product_id": 1, "category": "A"}, {"product_id": 2, "category": "B"}])

    def o(i, c, d, status="Completed"):
        return {"order_id": i, "customer_id": c, "order_date": d, "status": status}

    orders = table(spark, "ec_orders", [
        o(1, 1, "2024-01-01"), o(2, 1, "2024-02-15"),
        o(3, 2, "2024-01-01"), o(4, 2, "2024-01-20", "Pending"), o(5, 2, "2024-06-01"),
        # Customer 3's first order lies within 90 days of the report date, so it is not judged yet.
        o(6, 3, "2024-12-01"),
        # Customer 4 orders twice on one day; the lower order id comes first.
        o(8, 4, "2024-03-01"), o(7, 4, "2024-03-01"),
        o(9, 5, "2024-02-01")])
    lines = table(spark, "ec_order_items", [
        {"order_item_id": 1, "order_id": 1, "product_id": 1}, {"order_item_id": 2, "order_id": 1, "product_id": 2},
        {"order_item_id": 3, "order_id": 3, "product_id": 1}, {"order_item_id": 3, "order_id": 3, "product_id": 1},
        {"order_item_id": 4, "order_id": 6, "product_id": 1},
        {"order_item_id": 5, "order_id": 7, "product_id": 2}, {"order_item_id": 6, "order_id": 8, "product_id": 1},
        {"order_item_id": 7, "order_id": 9, "product_id": 1}])
    got = [tuple(r) for r in sales_analytics.repeat_rate_by_first_category(orders, lines, products).collect()]
    assert got == [("A", 3, 1, D("33.33")), ("B", 2, 2, D("100.00"))]


def test_launch_cohorts_count_the_first_three_calendar_months(spark):
    def o(i, d, status="Completed"):
        return {"order_id": i, "order_date": d, "status": status}

    orders = table(spark, "ec_orders", [
        o(1, "2024-01-15"), o(2, "2024-03-31"), o(3, "2024-04-01"), o(4, "2024-02-10"),
        o(5, "2024-01-20", "Pending"), o(6, "2024-02-05"), o(7, None)])

    def line(i, order, product, qty, price):
        return {"order_item_id": i, "order_id": order, "product_id": product, "quantity": qty, "unit_price": price}

    lines = table(spark, "ec_order_items", [
        line(1, 1, 1, 2, 10), line(2, 2, 1, 1, 10), line(3, 3, 1, 5, 10),
        line(4, 4, 2, 1, 7), line(4, 4, 2, 1, 7),
        line(5, 5, 3, 1, 1), line(6, 6, 3, 3, 1), line(7, 7, 2, 100, 1)])
    got = [tuple(r) for r in sales_analytics.product_launch_cohorts(orders, lines).collect()]
    # Product 1's April sale falls after its January-March window; product 3 launches with its first completed sale.
    assert got == [("2024-01", 1, 3, D("30.00"), D("30.00")),
                   ("2024-02", 2, 4, D("10.00"), D("5.00"))]


def test_launch_cohorts_join_order_lines_only_once(spark):
    orders = table(spark, "ec_orders", [{"order_id": 1, "order_date": "2024-01-15", "status": "Completed"}])
    lines = table(spark, "ec_order_items", [{"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 1}])
    plan = sales_analytics.product_launch_cohorts(orders, lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
