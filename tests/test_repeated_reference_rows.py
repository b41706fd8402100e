"""Reports count repeated product, department and program rows once."""

import pytest

from quarry.operators.clustering import TOLERANCE, kmeans_fixed_point
from quarry.plans import sales, sales_analytics, workforce


@pytest.fixture(scope="module")
def read(spark, data_root):
    return lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")


def same_rows(one, other):
    return sorted(map(str, one.collect())) == sorted(map(str, other.collect()))


@pytest.mark.parametrize("report", [sales.top_products, sales.category_performance, sales_analytics.top_products_per_category,
                                    sales_analytics.supplier_performance, sales_analytics.price_realization,
                                    sales_analytics.category_margin_trend, sales_analytics.category_return_rate])
def test_products(read, report):
    products, rest = read("ec_products"), (read("ec_order_items"), read("ec_orders"))
    assert same_rows(report(products, *rest), report(products.union(products), *rest))


def test_departments_and_programs(read):
    employees, departments = read("hr_employees"), read("hr_departments")
    for report in (workforce.salary_by_title, workforce.salary_by_department, workforce.hiring):
        assert same_rows(report(employees, departments), report(employees, departments.union(departments)))
    programs, training = read("hr_training_programs"), read("hr_employee_training")
    assert same_rows(workforce.training_effectiveness(programs, training),
                     workforce.training_effectiveness(programs.union(programs), training))


def test_clusters_settle_from_poor_centres(spark):
    points = spark.range(400).selectExpr("double(id % 20) x", "double(floor(id / 20)) * (1 + id % 3) y")
    rows = kmeans_fixed_point(points, ["x", "y"], 4, start=[(900, 900), (0, 0), (0, 0.1), (0.1, 0)]).toPandas()
    means = rows.groupby("cluster")[["x", "y"]].mean().to_numpy()
    every = [((rows[["x", "y"]].to_numpy() - m) ** 2).sum(axis=1) ** 0.5 for m in means]
    assert len(means) == 4 and len(rows) == 400
    assert all((rows["distance"] <= d + 2 * TOLERANCE).all() for d in every)
    alike = spark.range(9).selectExpr("1.0D x", "2.0D y")
    assert kmeans_fixed_point(alike, ["x", "y"], 3, start=[(0, 0), (1, 1), (5, 5)]).where("distance = 0").count() == 9
