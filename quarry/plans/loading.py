"""Loading jobs: raw CSV exports into typed, named tables, plus declared defaults.

The sales export holds four files with ISO dates; the workforce export holds
five, where reviews use ``M/d/yyyy`` dates and every flag is written 0/1.
Each job returns the rows stored per table, read back from the catalog.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from quarry.sources.catalog import rows_loaded, save_table
from quarry.sources.csv import read_csv_table
from quarry.sources.schemas import spec
from quarry.sources.tables import conform_schema

# Stored table name for each source table of the sales and workforce exports.
SALES_FILES = {"customers": "ec_customers", "products": "ec_products", "orders": "ec_orders",
               "order_items": "ec_order_items"}
WORKFORCE_FILES = {"departments": "hr_departments", "employees": "hr_employees",
                   "performance_reviews": "hr_performance_reviews", "training_programs": "hr_training_programs",
                   "employee_training": "hr_employee_training"}
WORKFORCE_DATE_FORMATS = {"performance_reviews": "M/d/yyyy"}


def load_csv_tables(spark: SparkSession, files: Mapping[str, str], table_specs: Mapping[str, str], namespace: str,
                    location: str, date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """Read each file with its declared schema and store it as ``namespace.<name>``.

    ``files`` maps stored names to CSV paths; ``table_specs`` maps stored names
    to declared table specs. Returns (table_name, rows_loaded).

    Text may hold line breaks, so a file with text columns is read whole by one
    task; large exports should come in many files. Spark splits the others.
    """
    date_formats = date_formats or {}
    for name, path in files.items():
        table = spec(table_specs[name])
        df = read_csv_table(spark, path, table, date_format=date_formats.get(name, "yyyy-MM-dd"),
                            multiline=any(isinstance(kind, StringType) for _, kind in table.columns))
        save_table(spark, df, namespace, name, location)
    return rows_loaded(spark, namespace, list(files))


def load_sales_export(spark: SparkSession, export_dir: str, location: str, namespace: str = "sales") -> DataFrame:
    """Load ``<export_dir>/<name>.csv`` for customers, products, orders and order lines."""
    files = {n: f"{export_dir.rstrip('/')}/{n}.csv" for n in SALES_FILES}
    return load_csv_tables(spark, files, SALES_FILES, namespace, location)


def load_workforce_export(spark: SparkSession, export_dir: str, location: str, namespace: str = "workforce"
                          ) -> DataFrame:
    """Load ``<export_dir>/<name>.csv`` for the five workforce tables."""
    files = {n: f"{export_dir.rstrip('/')}/{n}.csv" for n in WORKFORCE_FILES}
    return load_csv_tables(spark, files, WORKFORCE_FILES, namespace, location, WORKFORCE_DATE_FORMATS)


def employees_with_default_status(employees: DataFrame) -> DataFrame:
    """Employees in declared column order; a missing status column takes the declared default ``Active``.

    A status column that is present is kept as it is, explicit NULLs included.
    """
    return conform_schema(employees, spec("hr_employees"))
