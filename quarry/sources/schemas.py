"""Declared schemas of the nine sales and workforce tables, the job history and the event log.

Each spec records the column types, the key, the columns that must never be
NULL, declared text lengths, defaults, documented value ranges and references
to parent tables. Loaders and data-quality jobs read these specs; reports only
rely on the column names and types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of one table."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    key: str
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    ranges: dict[str, tuple[object, object]] = field(default_factory=dict)
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent key)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


_money = DecimalType(10, 2)

# Declared text lengths: 20 for status, 100 for email, product, job and program names, 50 otherwise.
_SALES = (
    TableSpec(
        name="ec_customers",
        columns=(("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
                 ("email", StringType()), ("registration_date", DateType()), ("city", StringType()),
                 ("state", StringType()), ("country", StringType())),
        key="customer_id",
        max_length={"first_name": 50, "last_name": 50, "email": 100, "city": 50, "state": 50, "country": 50},
    ),
    TableSpec(
        name="ec_products",
        columns=(("product_id", LongType()), ("product_name", StringType()), ("category", StringType()),
                 ("subcategory", StringType()), ("price", _money), ("cost", _money), ("supplier_id", LongType())),
        key="product_id",
        max_length={"product_name": 100, "category": 50, "subcategory": 50},
    ),
    TableSpec(
        name="ec_orders",
        columns=(("order_id", LongType()), ("customer_id", LongType()), ("order_date", DateType()),
                 ("total_amount", _money), ("status", StringType()), ("shipping_cost", DecimalType(8, 2))),
        key="order_id",
        max_length={"status": 20},
        references=(("customer_id", "ec_customers", "customer_id"),),
    ),
    TableSpec(
        name="ec_order_items",
        columns=(("order_item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
                 ("quantity", IntegerType()), ("unit_price", _money)),
        key="order_item_id",
        references=(("order_id", "ec_orders", "order_id"), ("product_id", "ec_products", "product_id")),
    ),
)

_WORKFORCE = (
    TableSpec(
        name="hr_departments",
        columns=(("dept_id", LongType()), ("dept_name", StringType()), ("location", StringType())),
        key="dept_id",
        max_length={"dept_name": 50, "location": 50},
    ),
    TableSpec(
        name="hr_employees",
        columns=(("employee_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
                 ("email", StringType()), ("hire_date", DateType()), ("job_title", StringType()),
                 ("dept_id", LongType()), ("salary", _money), ("manager_id", LongType()),
                 ("status", StringType()), ("termination_date", DateType())),
        key="employee_id",
        max_length={"first_name": 50, "last_name": 50, "email": 100, "job_title": 100, "status": 20},
        defaults={"status": "Active"},
        references=(("dept_id", "hr_departments", "dept_id"), ("manager_id", "hr_employees", "employee_id")),
    ),
    TableSpec(
        name="hr_performance_reviews",
        columns=(("review_id", LongType()), ("employee_id", LongType()), ("review_date", DateType()),
                 ("reviewer_id", LongType()), ("performance_score", DecimalType(3, 2)),
                 ("goals_met", BooleanType()), ("promotion_ready", BooleanType()), ("comments", StringType())),
        key="review_id",
        required=("employee_id", "review_date", "reviewer_id", "performance_score", "goals_met", "promotion_ready"),
        ranges={"performance_score": (1, 5)},
        references=(("employee_id", "hr_employees", "employee_id"), ("reviewer_id", "hr_employees", "employee_id")),
    ),
    TableSpec(
        name="hr_training_programs",
        columns=(("program_id", LongType()), ("program_name", StringType()), ("duration_hours", IntegerType()),
                 ("cost_per_employee", DecimalType(8, 2))),
        key="program_id",
        max_length={"program_name": 100},
    ),
    TableSpec(
        name="hr_employee_training",
        columns=(("training_id", LongType()), ("employee_id", LongType()), ("program_id", LongType()),
                 ("completion_date", DateType()), ("score", DecimalType(5, 2)), ("passed", BooleanType())),
        key="training_id",
        required=("employee_id", "program_id", "completion_date", "score", "passed"),
        references=(("employee_id", "hr_employees", "employee_id"),
                    ("program_id", "hr_training_programs", "program_id")),
    ),
)

# Recorded job changes: a NULL title, department, manager or salary means "as before".
_JOB_HISTORY = TableSpec(
    name="hr_job_history",
    columns=(("change_id", LongType()), ("employee_id", LongType()), ("effective_date", DateType()),
             ("job_title", StringType()), ("dept_id", LongType()), ("manager_id", LongType()), ("salary", _money)),
    key="change_id",
)

_EVENTS = TableSpec(
    name="events",
    columns=(("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()), ("event_type", StringType()),
             ("value", DoubleType()), ("props", StringType())),
    key="event_id",
)

TABLES: dict[str, TableSpec] = {t.name: t for t in (*_SALES, *_WORKFORCE, _JOB_HISTORY, _EVENTS)}
SALES_TABLES = tuple(t.name for t in _SALES)
WORKFORCE_TABLES = tuple(t.name for t in _WORKFORCE)


def spec(name: str) -> TableSpec:
    """The declared spec of a table by its name."""
    return TABLES[name]
