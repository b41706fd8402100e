"""Report suites: run every sales or workforce report over loaded tables and write each to its own folder.

Tables can come from a catalog namespace filled by the loading jobs or from a
folder of Parquet tables. Each report is written with ``overwrite`` to
``<output_root>/<report>``, so rerunning the suite replaces every result. The
returned summary counts the rows written, read back from the outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import sales, workforce
from quarry.plans.loading import SALES_FILES, WORKFORCE_FILES
from quarry.session import new_work_dir
from quarry.sources.schemas import spec
from quarry.sources.tables import conform_schema, read_table

Tables = Mapping[str, DataFrame]

SALES_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "monthly_revenue": lambda t: sales.monthly_revenue(t["ec_orders"]),
    "monthly_growth_pct": lambda t: sales.monthly_growth_pct(t["ec_orders"]),
    "top_products": lambda t: sales.top_products(t["ec_products"], t["ec_order_items"], t["ec_orders"]),
    "customer_lifetime_value": lambda t: sales.customer_lifetime_value(t["ec_customers"], t["ec_orders"]),
    "customer_segments": lambda t: sales.customer_segments(t["ec_customers"], t["ec_orders"]),
    "category_performance": lambda t: sales.category_performance(t["ec_products"], t["ec_order_items"],
                                                                 t["ec_orders"]),
    "customer_retention": lambda t: sales.customer_retention(t["ec_orders"]),
    "seasonal_sales": lambda t: sales.seasonal_sales(t["ec_orders"]),
    "geographic_sales": lambda t: sales.geographic_sales(t["ec_customers"], t["ec_orders"]),
}

WORKFORCE_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "turnover": lambda t: workforce.turnover(t["hr_departments"], t["hr_employees"]),
    "salary_by_title": lambda t: workforce.salary_by_title(t["hr_employees"], t["hr_departments"]),
    "salary_by_department": lambda t: workforce.salary_by_department(t["hr_employees"], t["hr_departments"]),
    "performance_trend": lambda t: workforce.performance_trend(t["hr_employees"], t["hr_departments"],
                                                               t["hr_performance_reviews"]),
    "training_effectiveness": lambda t: workforce.training_effectiveness(t["hr_training_programs"],
                                                                         t["hr_employee_training"]),
    "manager_effectiveness": lambda t: workforce.manager_effectiveness(t["hr_employees"],
                                                                       t["hr_performance_reviews"]),
    "tenure_brackets": lambda t: workforce.tenure_brackets(t["hr_employees"], t["hr_performance_reviews"]),
    "hiring_by_year": lambda t: workforce.hiring(t["hr_employees"], t["hr_departments"], "year"),
    "hiring_by_year_department": lambda t: workforce.hiring(t["hr_employees"], t["hr_departments"],
                                                            "year_department"),
    "hiring_by_month_department": lambda t: workforce.hiring(t["hr_employees"], t["hr_departments"],
                                                             "month_department"),
    "high_performers": lambda t: workforce.high_performers(t["hr_employees"], t["hr_departments"],
                                                           t["hr_performance_reviews"], t["hr_employee_training"]),
    "salary_median": lambda t: workforce.salary_median(t["hr_employees"], t["hr_departments"]),
    "salary_median_by_title": lambda t: workforce.salary_median(t["hr_employees"], t["hr_departments"],
                                                                by=("dept_name", "job_title")),
}


def run_reports(spark: SparkSession, reports: Mapping[str, Callable[[Tables], DataFrame]], tables: Tables,
                output_root: str) -> DataFrame:
    """Write every report to ``<output_root>/<name>``; return (report_name, rows_written, path)."""
    root = output_root.rstrip("/")
    for name, build in reports.items():
        build(tables).write.mode("overwrite").parquet(f"{root}/{name}")
    frames = [spark.read.parquet(f"{root}/{n}").agg(F.count(F.lit(1)).alias("rows_written")).select(
        F.lit(n).alias("report_name"), "rows_written", F.lit(f"{root}/{n}").alias("path")) for n in reports]
    return reduce(lambda a, b: a.unionByName(b), frames)


def tables_from_namespace(spark: SparkSession, namespace: str, stored: Mapping[str, str]) -> dict[str, DataFrame]:
    """Catalog tables of a namespace, keyed by their declared table spec names."""
    return {table: conform_schema(spark.table(f"`{namespace}`.`{name}`"), spec(table)) for name, table in stored.items()}


def sales_report_suite(spark: SparkSession, tables: Tables, output_root: str) -> DataFrame:
    return run_reports(spark, SALES_REPORTS, tables, output_root)


def workforce_report_suite(spark: SparkSession, tables: Tables, output_root: str) -> DataFrame:
    return run_reports(spark, WORKFORCE_REPORTS, tables, output_root)


def reports_on_loaded_tables(spark: SparkSession, output_root: str, *, sales_namespace: str = "sales",
                             workforce_namespace: str = "workforce") -> DataFrame:
    """Every sales and workforce report on the named tables that the loading jobs store: (report_name, row_count)."""
    done = sales_report_suite(spark, tables_from_namespace(spark, sales_namespace, SALES_FILES), f"{output_root}/sales")
    more = workforce_report_suite(spark, tables_from_namespace(spark, workforce_namespace, WORKFORCE_FILES),
                                  f"{output_root}/workforce")
    prefixed = [d.select(F.concat(F.lit(p), "report_name").alias("report_name"), F.col("rows_written").alias("row_count"))
                for p, d in (("ec_", done), ("hr_", more))]
    return prefixed[0].unionByName(prefixed[1])


def run_sales_report_suite(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """All sales reports over a folder of tables, written under ``output_root`` (a fresh shared folder if unset)."""
    tables = {t: read_table(spark, tables_dir, t) for t in SALES_FILES.values()}
    return sales_report_suite(spark, tables, output_root or new_work_dir(spark, "sales-reports"))


def run_workforce_report_suite(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """All workforce reports over a folder of tables, written under ``output_root`` (a fresh shared folder if unset)."""
    tables = {t: read_table(spark, tables_dir, t) for t in WORKFORCE_FILES.values()}
    return workforce_report_suite(spark, tables, output_root or new_work_dir(spark, "workforce-reports"))
