"""Sketch-based queries stay within their stated error of the exact answer (computed by brute force in DuckDB)."""

import pytest

from quarry.plans import buyers, sales_analytics, sales_drivers, workforce_analytics
from quarry.plans.reference_sql import reference_sql
from tests.oracle import duck_connection, duck_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_buyers_within_five_percent(spark, tables):
    got = {r["month"]: r["approx_buyers"] for r in sales_analytics.run_distinct_buyers_approx(spark, tables).collect()}
    exact = dict(duck_connection(tables).execute(
        "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM ec_orders "
        "WHERE lower(rtrim(status)) = 'completed' AND customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def _rank_ok(values, v, q, slack):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - slack <= q * n + 1e-9 and hi + slack >= q * n - 1e-9


def test_order_value_quantiles_hold_rank_bounds(spark, tables):
    rows = sales_analytics.run_order_value_quantiles_approx(spark, tables).collect()
    con = duck_connection(tables)
    data = {}
    for m, v in con.execute(
            "SELECT strftime(order_date, '%Y-%m'), total_amount FROM (SELECT DISTINCT * FROM ec_orders) "
            "WHERE lower(rtrim(status)) = 'completed' AND total_amount IS NOT NULL AND order_date IS NOT NULL").fetchall():
        data.setdefault(m, []).append(v)
    assert {r["month"] for r in rows} == set(data)
    for r in rows:
        vals = sorted(data[r["month"]])
        assert r["orders"] == len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, r[col], q, 0.01 * len(vals)), (r["month"], col)


def test_salary_quartiles_hold_rank_bounds(spark, tables):
    rows = workforce_analytics.run_salary_quartiles_approx(spark, tables).collect()
    data = {}
    for d, v in duck_connection(tables).execute(
            "SELECT dept_id, salary FROM (SELECT DISTINCT * FROM hr_employees) "
            "WHERE lower(rtrim(status)) = 'active' AND salary IS NOT NULL").fetchall():
        data.setdefault(d, []).append(v)
    assert {r["dept_id"] for r in rows} == set(data)
    for r in rows:
        vals = sorted(data[r["dept_id"]])
        assert r["employees"] == len(vals)
        for col, q in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, r[col], q, 0.01 * len(vals) + 1), (r["dept_id"], col)


def test_heavy_hitters_cover_every_frequent_product(spark, tables):
    got = {r["product_id"]: r["approx_lines"] for r in sales_analytics.run_heavy_hitter_products_approx(spark, tables).collect()}
    con = duck_connection(tables)
    n = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM ec_order_items)").fetchone()[0]
    exact = dict(con.execute("SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM ec_order_items) GROUP BY 1").fetchall())
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_subtotals_hold_exact_revenue_and_buyers_within_five_percent(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    columns, expected = duck_rows(duck_connection(root), reference_sql("sales_subtotals_exact"))
    found = sales_drivers.run_sales_subtotals(spark, root)
    assert found.columns == columns and [t for _, t in found.dtypes][3:] == ["boolean"] * 3 + ["decimal(20,2)", "bigint"]
    exact = {r[:7]: int(r[7][1]) for r in expected}
    rows = {r[:7]: int(r[7][1]) for r in rows_of(found)}
    assert rows.keys() == exact.keys() and len(rows) == found.count()
    assert all(abs(n - exact[k]) <= max(1, 0.05 * exact[k]) for k, n in rows.items())


def test_shared_buyers_lie_within_five_percent(spark, tables):
    sets = {}
    for category, customer in duck_connection(tables).execute(
            "SELECT DISTINCT lower(rtrim(p.category)), o.customer_id FROM ec_orders o JOIN ec_order_items i USING (order_id) "
            "JOIN ec_products p USING (product_id) WHERE lower(rtrim(o.status)) = 'completed' AND o.customer_id IS NOT NULL "
            "AND o.order_date BETWEEN '2024-11-15' AND '2024-12-24'").fetchall():
        sets.setdefault(category, set()).add(customer)
    rows = buyers.run_shared_buyers(spark, tables).collect()
    assert {(r.category_a, r.category_b) for r in rows} == {(a, b) for a in sets for b in sets if a < b}
    for r in rows:
        a, b = sets[r.category_a], sets[r.category_b]
        assert abs(r.buyers_a - len(a)) <= max(1, 0.05 * len(a)) and abs(r.buyers_b - len(b)) <= max(1, 0.05 * len(b))
        assert abs(r.shared - len(a & b)) <= max(1, 0.05 * len(a | b))
