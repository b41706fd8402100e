"""Reports come back in the order they promise, hidden sort keys included."""

import pytest

from quarry.plans import sales, workforce

DESCENDING = {
    sales.run_top_products: "total_revenue", sales.run_customer_lifetime_value: "lifetime_value",
    sales.run_category_performance: "revenue", sales.run_geographic_sales: "revenue",
    workforce.run_performance_trend: "current_score", workforce.run_training_effectiveness: "pass_rate",
    workforce.run_manager_effectiveness: "avg_team_performance", workforce.run_high_performers: "performance_score",
    workforce.run_hiring_by_year: "hire_year",
}
ASCENDING = {
    sales.run_monthly_revenue: ["month"], sales.run_monthly_growth_pct: ["month"], sales.run_seasonal_sales: ["month"],
    sales.run_customer_retention: ["order_number"], workforce.run_salary_by_department: ["dept_name"],
    workforce.run_salary_median: ["dept_name"],
}


@pytest.mark.parametrize("report", DESCENDING, ids=lambda r: r.__name__)
def test_largest_first(spark, sf_dir, report):
    values = [r[DESCENDING[report]] for r in report(spark, sf_dir).collect()]
    filled = [float(v) for v in values if v is not None]
    assert filled and filled == sorted(filled, reverse=True) and None not in values[: len(filled)]


@pytest.mark.parametrize("report", ASCENDING, ids=lambda r: r.__name__)
def test_smallest_first(spark, sf_dir, report):
    rows = [tuple(r[c] for c in ASCENDING[report]) for r in report(spark, sf_dir).collect()]
    filled = [r for r in rows if None not in r]
    assert filled and filled == sorted(filled) and rows[len(rows) - len(filled):] == filled


def test_segments_and_brackets_follow_business_order(spark, sf_dir):
    assert [r[0] for r in sales.run_customer_segments(spark, sf_dir).collect()] == list(sales.SEGMENT_ORDER)
    brackets = [r["tenure_bracket"] for r in workforce.run_tenure_brackets(spark, sf_dir).collect()]
    assert brackets == [b for b in workforce.TENURE_ORDER if b in brackets]


def test_turnover_sorts_by_the_rate_as_a_number(spark, sf_dir):
    """The label is text, in which "9%" would come after "10%"; departments without staff show just "%" and are last."""
    labels = [r["turnover_rate"].rstrip("%") for r in workforce.run_turnover(spark, sf_dir).collect()]
    rates = [float(t) for t in labels if t]
    assert len(rates) > 1 and rates == sorted(rates, reverse=True) and not any(labels[len(rates):])
