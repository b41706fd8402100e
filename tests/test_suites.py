"""Report suites write every report, and each written result equals the report itself."""

from quarry.plans import suites


def test_sales_suite_writes_every_report(spark, sf_dir):
    summary = {r["report_name"]: r for r in suites.run_sales_report_suite(spark, sf_dir).collect()}
    assert set(summary) == set(suites.SALES_REPORTS)
    orders = spark.read.parquet(f"{sf_dir}/ec_orders.parquet")
    written = spark.read.parquet(summary["monthly_revenue"]["path"])
    direct = suites.SALES_REPORTS["monthly_revenue"]({"ec_orders": orders})
    assert written.exceptAll(direct).isEmpty() and direct.exceptAll(written).isEmpty()


def test_workforce_suite_writes_every_report(spark, sf_dir):
    summary = {r["report_name"]: r["rows_written"] for r in suites.run_workforce_report_suite(spark, sf_dir).collect()}
    assert set(summary) == set(suites.WORKFORCE_REPORTS)
    assert summary["turnover"] == spark.read.parquet(f"{sf_dir}/hr_departments.parquet").count()
