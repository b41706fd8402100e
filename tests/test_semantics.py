"""Hand-computed cases for the rules a reference query and the report could both get wrong."""

from decimal import Decimal

from quarry.plans import sales, workforce
from tests.builders import table


def D(x):
    return Decimal(x)


def test_status_ignores_case_and_trailing_spaces_only(spark):
    orders = table(spark, "ec_orders", [
        {"order_id": i, "customer_id": 1, "order_date": "2024-01-05", "total_amount": 10, "status": s}
        for i, s in enumerate(["Completed", "COMPLETED", "Completed ", " Completed", None, "completed"])])
    row = sales.monthly_revenue(orders).collect()[0]
    assert row["total_orders"] == 4 and row["revenue"] == D("40.00")


def test_growth_percent_labels_and_gaps(spark):
    revenue = {"2024-01-10": 100, "2024-03-10": 0, "2024-04-10": 10, "2024-05-10": 200}
    orders = table(spark, "ec_orders", [
        {"order_id": i, "order_date": d, "total_amount": v, "status": "Completed"}
        for i, (d, v) in enumerate(revenue.items())])
    got = [(r["month"], r["revenue_growth"], r["revenue_growth_pct"])
           for r in sales.monthly_growth_pct(orders).collect()]
    assert got == [("2024-01", None, None), ("2024-03", D("-100.00"), "-100.00%"),
                   ("2024-04", D("10.00"), None), ("2024-05", D("190.00"), "1900.00%")]


def _catalog(spark):
    products = table(spark, "ec_products", [
        {"product_id": 1, "product_name": "Same", "category": "A", "cost": 4},
        {"product_id": 2, "product_name": "Same", "category": "A", "cost": None},
        {"product_id": 3, "product_name": "Other", "category": "B", "cost": 1},
        {"product_id": 4, "product_name": "Fourth", "category": "C", "cost": 1}])
    orders = table(spark, "ec_orders", [{"order_id": 1, "status": "completed", "order_date": "2024-01-01"}])
    lines = table(spark, "ec_order_items", [
        {"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 1, "unit_price": 10},
        {"order_item_id": 2, "order_id": 1, "product_id": 2, "quantity": 1, "unit_price": 10},
        {"order_item_id": 3, "order_id": 1, "product_id": 3, "quantity": 2, "unit_price": 10},
        {"order_item_id": 4, "order_id": 1, "product_id": 4, "quantity": 1, "unit_price": 5},
        {"order_item_id": 4, "order_id": 1, "product_id": 4, "quantity": 1, "unit_price": 5}])
    return products, lines, orders


def test_null_cost_drops_product_profit_but_counts_as_free_in_category(spark):
    products, lines, orders = _catalog(spark)
    top = [(r["product_name"], r["total_revenue"], r["profit"]) for r in
           sales.top_products(products, lines, orders, n=3).collect()]
    # Products 1 and 2 tie at 10 revenue below product 3; the lower id wins the cut.
    assert top == [("Other", D("20.00"), D("18.00")), ("Same", D("10.00"), D("6.00")), ("Same", D("10.00"), None)]
    cats = {r["category"]: (r["revenue"], r["profit"], r["revenue_rank"], r["product_count"]) for r in
            sales.category_performance(products, lines, orders).collect()}
    assert cats["A"] == (D("20.00"), D("16.00"), 1, 2)
    assert cats["B"] == (D("20.00"), D("18.00"), 1, 1)
    assert cats["C"] == (D("5.00"), D("4.00"), 3, 1)


def test_segments_by_order_count_and_strict_names(spark):
    counts = [0, 1, 2, 4, 5, 9, 10]
    customers = table(spark, "ec_customers", [
        {"customer_id": i, "first_name": "A", "last_name": None if i == 0 else "B"} for i in range(len(counts))])
    orders, oid = [], 0
    for cid, n in enumerate(counts):
        for _ in range(n):
            orders.append({"order_id": oid, "customer_id": cid, "status": "Completed", "total_amount": 1,
                           "order_date": "2024-01-01"})
            oid += 1
    orders = table(spark, "ec_orders", orders)
    got = {r["customer_id"]: (r["customer_segment"], r["customer_name"]) for r in
           sales.customer_lifetime_value(customers, orders).collect()}
    assert [got[i][0] for i in range(len(counts))] == ["New", "New", "Regular", "Regular", "Loyal", "Loyal", "VIP"]
    assert got[0][1] is None and got[1][1] == "A B"
    seg = [(r["customer_segment"], r["customer_count"]) for r in sales.customer_segments(customers, orders).collect()]
    assert seg == [("VIP", 1), ("Loyal", 2), ("Regular", 2), ("New", 2)]


def test_retention_mean_gap_truncates(spark):
    orders = table(spark, "ec_orders", [
        {"order_id": 1, "customer_id": 1, "order_date": "2024-01-01", "status": "completed"},
        {"order_id": 2, "customer_id": 1, "order_date": "2024-01-02", "status": "completed"},
        {"order_id": 3, "customer_id": 2, "order_date": "2024-01-01", "status": "completed"},
        {"order_id": 4, "customer_id": 2, "order_date": "2024-01-03", "status": "completed"}])
    got = [(r["order_number"], r["customer_count"], r["avg_days_between_orders"]) for r in
           sales.customer_retention(orders).collect()]
    assert got == [(1, 2, None), (2, 2, 1)]


def test_mean_is_rounded_once(spark):
    orders = table(spark, "ec_orders", [
        {"order_id": i, "order_date": "2024-01-01", "status": "completed", "total_amount": 0.01 if i < 10000 else 0}
        for i in range(20001)])
    row = sales.monthly_growth_pct(orders).collect()[0]
    assert row["avg_order_value"] == D("0.00")


def _employees(spark, rows):
    return table(spark, "hr_employees", rows)


def test_turnover_labels_and_risk_from_rounded_rate(spark):
    depts = table(spark, "hr_departments", [{"dept_id": d, "dept_name": f"D{d}"} for d in range(1, 6)])
    emps, eid = [], 0
    for dept, (left, total) in {1: (1, 10), 2: (1, 5), 3: (1, 4), 5: (501, 2500)}.items():
        for i in range(total):
            emps.append({"employee_id": eid, "first_name": "x", "job_title": "t", "dept_id": dept,
                         "status": "Terminated " if i < left else "Active"})
            eid += 1
    got = {r["dept_name"]: (r["turnover_rate"], r["risk_level"]) for r in
           workforce.turnover(depts, _employees(spark, emps)).collect()}
    assert got["D1"] == ("10.0%", "Low Risk")
    assert got["D2"] == ("20.0%", "Medium Risk")
    assert got["D3"] == ("25.0%", "High Risk")
    assert got["D4"] == ("%", "Low Risk")
    assert got["D5"] == ("20.0%", "Medium Risk")


def test_salary_spread_and_median(spark):
    depts = table(spark, "hr_departments", [{"dept_id": 1, "dept_name": "D"}])
    emps = _employees(spark, [
        {"employee_id": 1, "first_name": "a", "job_title": "T", "dept_id": 1, "salary": 10, "status": "active"},
        {"employee_id": 2, "first_name": "b", "job_title": "T", "dept_id": 1, "salary": 20, "status": "Active"},
        {"employee_id": 3, "first_name": "c", "job_title": "U", "dept_id": 1, "salary": 30, "status": "ACTIVE"},
        {"employee_id": 4, "first_name": "d", "job_title": "U", "dept_id": 1, "salary": None, "status": "Active"}])
    spread = {r["job_title"]: r for r in workforce.salary_by_title(emps, depts).collect()}
    assert spread["T"]["salary_std_dev"] == 7.07 and spread["T"]["avg_salary"] == D("15.00")
    assert spread["U"]["salary_std_dev"] is None and spread["U"]["employee_count"] == 2
    med = {r["job_title"]: (r["employee_count"], r["median_salary"]) for r in
           workforce.salary_median(emps, depts, by=("dept_name", "job_title")).collect()}
    assert med == {"T": (2, 15.0), "U": (2, 30.0)}
    assert workforce.salary_median(emps, depts).collect()[0]["median_salary"] == 20.0


def _reviews(spark, rows):
    return table(spark, "hr_performance_reviews", rows)


def test_latest_review_ties_each_give_a_row(spark):
    depts = table(spark, "hr_departments", [{"dept_id": 1, "dept_name": "D"}])
    emps = _employees(spark, [
        {"employee_id": 1, "first_name": "A", "last_name": None, "job_title": "T", "dept_id": 1, "status": "Active",
         "hire_date": "2020-01-01"},
        {"employee_id": 2, "first_name": "B", "last_name": "C", "job_title": "T", "dept_id": 1, "status": "Active"}])
    revs = _reviews(spark, [
        {"review_id": 1, "employee_id": 1, "review_date": "2023-01-01", "performance_score": 3.49},
        {"review_id": 2, "employee_id": 1, "review_date": "2024-01-01", "performance_score": 4.0},
        {"review_id": 3, "employee_id": 1, "review_date": "2024-01-01", "performance_score": 3.5}])
    trend = sorted((r["employee_name"], r["current_score"], r["previous_score"], r["performance_trend"]) for r in
                   workforce.performance_trend(emps, depts, revs).collect())
    assert trend == [("A ", D("3.50"), D("4.00"), "Declining"), ("A ", D("4.00"), D("3.49"), "Improving")]
    high = sorted((r["performance_score"], r["performance_category"], r["training_programs_completed"]) for r in
                  workforce.high_performers(emps, depts, revs, table(spark, "hr_employee_training", [])).collect())
    assert high == [(D("3.50"), "Performer", None), (D("4.00"), "High Performer", None)]


def test_training_cost_per_pass_and_programs_without_attempts(spark):
    programs = table(spark, "hr_training_programs", [
        {"program_id": 1, "program_name": "Nobody passes", "cost_per_employee": 100},
        {"program_id": 2, "program_name": "Nobody takes", "cost_per_employee": 50}])
    attempts = table(spark, "hr_employee_training", [
        {"training_id": i, "employee_id": i, "program_id": 1, "score": 40, "passed": False} for i in range(3)])
    rows = workforce.training_effectiveness(programs, attempts).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["participants"], r["passed_count"], r["pass_rate"], r["total_investment"],
            r["cost_per_successful_completion"]) == (3, 0, D("0.00"), D("300.00"), None)


def test_manager_rows_repeat_per_review_unless_counted_per_employee(spark):
    emps = _employees(spark, [
        {"employee_id": 1, "first_name": "M", "job_title": "Boss", "manager_id": None, "status": "Active"},
        {"employee_id": 2, "first_name": "E", "job_title": "T", "manager_id": 1, "salary": 100, "status": "Active"}])
    revs = _reviews(spark, [
        {"review_id": 1, "employee_id": 2, "review_date": "2024-01-01", "performance_score": 3},
        {"review_id": 2, "employee_id": 2, "review_date": "2024-07-01", "performance_score": 4}])
    rows = workforce.manager_effectiveness(emps, revs).collect()
    assert [(r["team_size"], r["total_team_payroll"], r["avg_team_performance"]) for r in rows] == [
        (2, D("200.00"), D("3.50"))]
    assert workforce.manager_effectiveness(emps, revs, per_employee=True).collect() == []


def test_tenure_bracket_boundaries(spark):
    days = [364, 365, 729, 730, 1824, 1825, 3649, 3650]
    import datetime as dt
    start = dt.date(2010, 1, 1)
    rows = [{"employee_id": i, "first_name": "x", "job_title": "t", "hire_date": start.isoformat(),
             "termination_date": (start + dt.timedelta(days=d)).isoformat(), "status": "Terminated"}
            for i, d in enumerate(days)]
    rows.append({"employee_id": 98, "first_name": "x", "job_title": "t", "hire_date": "2020-01-01",
                 "termination_date": "1900-01-01", "status": "Active"})
    rows.append({"employee_id": 99, "first_name": "x", "job_title": "t", "hire_date": None, "status": "Active"})
    got = {r["tenure_bracket"]: r["employee_count"] for r in
           workforce.tenure_brackets(_employees(spark, rows), _reviews(spark, [])).collect()}
    assert got == {"< 1 year": 2, "1-2 years": 2, "2-5 years": 2, "5-10 years": 2, "10+ years": 2}
