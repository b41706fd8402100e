"""Workforce reports over departments, employees, reviews, programs and training attempts.

Shared rules: rows sent twice count once (tables de-duplicate on their keys,
whose repeated rows are copies); "active" and "terminated" compare the status
ignoring case and trailing spaces; names read NULL parts as empty; means and
rates are rounded once, half away from zero.

Reports that attach every review to an employee (manager effectiveness, tenure
brackets) weight each employee by their review count instead of expanding the
rows: reviews are summed per employee first, which gives the same numbers as
the row-level join with one row per employee on the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import (
    days_between,
    exact_mean,
    full_name,
    label_order,
    ladder,
    percent_of,
    status_is,
    to_date_lit,
)
from quarry.operators.dedupe import distinct_by_key
from quarry.operators.stats import exact_median, salary_spread
from quarry.operators.window import below_ladder, latest_rows, latest_with_previous
from quarry.sources.tables import read_table

REPORT_DATE = dt.date(2025, 1, 1)
"""Default reporting date for tenure: the day after the last date in the history."""

# Turnover risk from the rounded percent: above 20 High Risk, above 10 Medium Risk, else Low Risk.
RISK_LEVELS = ((20, "High Risk"), (10, "Medium Risk"))
RISK_DEFAULT = "Low Risk"

# Length of service in days: below 365, 730, 1825 and 3650, else ten years or more.
TENURE_BRACKETS = ((365, "< 1 year"), (730, "1-2 years"), (1825, "2-5 years"), (3650, "5-10 years"))
TENURE_DEFAULT = "10+ years"
TENURE_ORDER = ("< 1 year", "1-2 years", "2-5 years", "5-10 years", "10+ years")

# Latest review score: at least 4.5 Star Performer, 4.0 High Performer, 3.5 Performer, else Needs Training.
PERFORMANCE_CATEGORIES = ((4.5, "Star Performer"), (4.0, "High Performer"), (3.5, "Performer"))
PERFORMANCE_DEFAULT = "Needs Training"


def _employees(employees: DataFrame, *columns: str) -> DataFrame:
    return distinct_by_key(employees, "employee_id", list(columns))


def _reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    return distinct_by_key(reviews, "review_id", list(columns))


def _attempts(training: DataFrame, *columns: str) -> DataFrame:
    return distinct_by_key(training, "training_id", list(columns))


def _active(df: DataFrame) -> DataFrame:
    return df.filter(status_is("status", "active"))


def _terminated_flag():
    return F.coalesce(status_is("status", "terminated"), F.lit(False))


def turnover(departments: DataFrame, employees: DataFrame, risk=RISK_LEVELS, empty_risk: str = RISK_DEFAULT
             ) -> DataFrame:
    """Every department's headcount, leavers, turnover percent label and risk level.

    Employees are counted per department before the join, so the department
    table (every row kept, also without staff) meets one row per department.
    The label is the 1-decimal percent with ``%``; a department without staff
    shows just ``%``. Risk follows the rounded percent.
    """
    per = _employees(employees, "dept_id", "status").groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_terminated_flag()).alias("t"),
    )
    joined = departments.dropDuplicates().join(per, "dept_id", "left")
    total = F.coalesce("n", F.lit(0)).cast("bigint")
    term = F.coalesce("t", F.lit(0)).cast("bigint")
    out = joined.select(
        "dept_id",
        "dept_name",
        total.alias("total_employees"),
        term.alias("terminated_employees"),
        percent_of(term, total, 1).alias("_rate"),
    )
    return out.select(
        "dept_name",
        "total_employees",
        "terminated_employees",
        F.concat(F.coalesce(F.col("_rate").cast("string"), F.lit("")), F.lit("%")).alias("turnover_rate"),
        ladder("_rate", risk, empty_risk, inclusive=False).alias("risk_level"),
        "_rate",
    ).orderBy(F.desc_nulls_last("_rate"), "dept_id").drop("_rate")


def _active_with_department(employees: DataFrame, departments: DataFrame, *columns: str) -> DataFrame:
    emp = _active(_employees(employees, "dept_id", "status", *columns))
    return emp.join(departments.select("dept_id", "dept_name").distinct(), "dept_id")


def salary_by_title(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Salary spread of active staff per department name and job title as stored."""
    emp = _active_with_department(employees, departments, "job_title", "salary")
    return salary_spread(emp, ["dept_name", "job_title"]).orderBy(
        "dept_name", F.desc_nulls_last("avg_salary"), "job_title")


def salary_by_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Salary spread of active staff per department name; departments sharing a name form one row."""
    emp = _active_with_department(employees, departments, "salary")
    return salary_spread(emp, ["dept_name"]).orderBy("dept_name")


def salary_median(employees: DataFrame, departments: DataFrame, by: tuple[str, ...] = ("dept_name",)) -> DataFrame:
    """Exact median salary of active staff per department name (or the given keys)."""
    emp = _active_with_department(employees, departments, "job_title", "salary")
    return exact_median(emp, list(by), "salary", median_alias="median_salary").orderBy(*by)


def pay_by_tenure(employees: DataFrame, departments: DataFrame, as_of: dt.date | str | None = REPORT_DATE
                  ) -> DataFrame:
    """Exact median salary of active staff per department name and length-of-service bracket.

    Checks that pay rises with service. Active staff have not left, so service
    runs from the hire date to ``as_of``; the stored termination date (often a
    placeholder) is ignored. Staff without a hire date have no bracket and stay
    out. Each row also carries the median of the department's next shorter
    bracket that has staff, over a window of at most five rows per department.
    """
    emp = _active_with_department(employees, departments, "hire_date", "salary").filter(
        F.col("hire_date").isNotNull())
    bracketed = emp.withColumn("tenure_bracket",
                               below_ladder(days_between("hire_date", as_of), TENURE_BRACKETS, TENURE_DEFAULT))
    med = exact_median(bracketed, ["dept_name", "tenure_bracket"], "salary", median_alias="median_salary")
    order = label_order("tenure_bracket", TENURE_ORDER)
    w = Window.partitionBy("dept_name").orderBy(order)
    return med.withColumn("previous_bracket_median", F.lag("median_salary").over(w)).orderBy("dept_name", order)


def performance_trend(employees: DataFrame, departments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Latest review of each active employee with a department, against the review before it.

    Reviews are joined to active staff first, so the per-employee window only
    sees reviews that can reach the output; the join and the window share the
    ``employee_id`` partitioning.
    """
    emp = _active_with_department(employees, departments, "first_name", "last_name", "job_title")
    rev = _reviews(reviews, "employee_id", "review_date", "performance_score", "goals_met", "promotion_ready")
    joined = rev.join(emp, "employee_id")
    latest = latest_with_previous(joined, "employee_id", "review_date", "review_id", "performance_score",
                                  previous_alias="previous_score")
    trend = (
        F.when(F.col("previous_score").isNull(), "First Review")
        .when(F.col("performance_score") > F.col("previous_score"), "Improving")
        .when(F.col("performance_score") < F.col("previous_score"), "Declining")
        .otherwise("Stable")
    )
    return latest.select(
        full_name().alias("employee_name"),
        "job_title",
        "dept_name",
        F.col("performance_score").alias("current_score"),
        "previous_score",
        trend.alias("performance_trend"),
        "goals_met",
        "promotion_ready",
    ).orderBy(F.desc_nulls_last("current_score"), "employee_name")


def training_effectiveness(programs: DataFrame, training: DataFrame) -> DataFrame:
    """Per program with attempts: attempts, mean score, passes, pass rate, cost, investment, cost per pass.

    Attempts are summed per program before meeting the program table.
    """
    per = _attempts(training, "program_id", "score", "passed").groupBy("program_id").agg(
        F.count(F.lit(1)).alias("participants"),
        F.sum("score").alias("_sum"),
        F.count("score").alias("_n"),
        F.count_if(F.col("passed")).alias("passed_count"),
    )
    joined = per.join(programs.select("program_id", "program_name", "cost_per_employee").distinct(), "program_id")
    invest = (F.col("cost_per_employee") * F.col("participants")).cast("decimal(20,2)")
    out = joined.select(
        "program_id",
        "program_name",
        "participants",
        exact_mean("_sum", "_n", 6).alias("avg_score"),
        "passed_count",
        percent_of("passed_count", "participants", 2).alias("pass_rate"),
        "cost_per_employee",
        invest.alias("total_investment"),
    ).withColumn("cost_per_successful_completion", exact_mean("total_investment", "passed_count", 2))
    return out.orderBy(F.desc_nulls_last("pass_rate"), "program_id").drop("program_id")


def _review_totals(reviews: DataFrame) -> DataFrame:
    """Per employee: review count, score sum and non-NULL score count."""
    return _reviews(reviews, "employee_id", "performance_score").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("performance_score").alias("score_sum"),
        F.count("performance_score").alias("score_n"),
    )


def manager_effectiveness(employees: DataFrame, reviews: DataFrame, min_team: int = 2,
                          per_employee: bool = False) -> DataFrame:
    """Per manager over direct reports (self-management counts, any status).

    By default every report is repeated once per review (kept once without
    reviews), so team size, leavers and payroll count review rows. With
    ``per_employee`` each report counts once and the mean score is over all the
    team's reviews. Teams below ``min_team`` are dropped.
    """
    emp = _employees(employees, "manager_id", "status", "salary").filter(F.col("manager_id").isNotNull())
    rt = _review_totals(reviews)
    e = emp.join(rt, "employee_id", "left")
    weight = F.lit(1) if per_employee else F.greatest(F.coalesce("reviews", F.lit(0)), F.lit(1))
    per = e.groupBy("manager_id").agg(
        F.sum(weight).cast("bigint").alias("team_size"),
        F.sum("score_sum").alias("_score_sum"),
        F.sum("score_n").alias("_score_n"),
        F.sum(F.when(_terminated_flag(), weight).otherwise(0)).cast("bigint").alias("team_turnover_count"),
        F.sum(F.col("salary") * weight).cast("decimal(20,2)").alias("total_team_payroll"),
    ).filter(F.col("team_size") >= min_team)
    mgr = _employees(employees, "first_name", "last_name", "job_title").withColumnRenamed("employee_id", "manager_id")
    out = per.join(mgr, "manager_id")
    return out.select(
        "manager_id",
        full_name().alias("manager_name"),
        "job_title",
        "team_size",
        exact_mean("_score_sum", "_score_n", 2).alias("avg_team_performance"),
        "team_turnover_count",
        percent_of("team_turnover_count", "team_size", 2).alias("team_turnover_rate"),
        "total_team_payroll",
    ).orderBy(F.desc_nulls_last("avg_team_performance"), "manager_id")


def tenure_bracket(hire: str = "hire_date", end: str = "termination_date",
                   as_of: dt.date | str | None = REPORT_DATE):
    """Length-of-service bracket from hire date to termination date (or ``as_of``), dates as given."""
    days = F.datediff(F.coalesce(F.col(end), to_date_lit(as_of)), F.col(hire))
    return below_ladder(days, TENURE_BRACKETS, TENURE_DEFAULT)


def tenure_brackets(employees: DataFrame, reviews: DataFrame, as_of: dt.date | str | None = REPORT_DATE,
                    per_employee: bool = False) -> DataFrame:
    """Per service bracket: rows, mean salary, mean score, leavers and turnover rate.

    By default each employee is repeated once per review (once without
    reviews); with ``per_employee`` each counts once and the mean score is over
    all the bracket's reviews.
    """
    emp = _employees(employees, "hire_date", "termination_date", "salary", "status")
    e = emp.join(_review_totals(reviews), "employee_id", "left")
    weight = F.lit(1) if per_employee else F.greatest(F.coalesce("reviews", F.lit(0)), F.lit(1))
    per = e.groupBy(tenure_bracket(as_of=as_of).alias("tenure_bracket")).agg(
        F.sum(weight).cast("bigint").alias("employee_count"),
        F.sum(F.col("salary") * weight).alias("_salary_sum"),
        F.sum(F.when(F.col("salary").isNotNull(), weight)).alias("_salary_n"),
        F.sum("score_sum").alias("_score_sum"),
        F.sum("score_n").alias("_score_n"),
        F.sum(F.when(_terminated_flag(), weight).otherwise(0)).cast("bigint").alias("terminated_count"),
    )
    return per.select(
        "tenure_bracket",
        "employee_count",
        exact_mean("_salary_sum", "_salary_n", 2).alias("avg_salary"),
        exact_mean("_score_sum", "_score_n", 2, precision=5).alias("avg_performance"),
        "terminated_count",
        percent_of("terminated_count", "employee_count", 2, precision=5).alias("turnover_rate"),
    ).orderBy(label_order("tenure_bracket", TENURE_ORDER))


def hiring(employees: DataFrame, departments: DataFrame, by: str = "year") -> DataFrame:
    """Hires and mean stored salary per hire year (``by='year'``), year and department
    (``'year_department'``) or year, month and department (``'month_department'``).

    Employees of any status; those without a matching department drop out.
    """
    emp = _employees(employees, "hire_date", "dept_id", "salary").join(
        departments.select("dept_id", "dept_name").distinct(), "dept_id")
    keys = [F.year("hire_date").cast("int").alias("hire_year")]
    if by == "month_department":
        keys.append(F.month("hire_date").cast("int").alias("hire_month"))
    if by in ("year_department", "month_department"):
        keys.append(F.col("dept_name"))
    agg = emp.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("new_hires"), F.sum("salary").alias("_s"), F.count("salary").alias("_n"))
    cols = ["hire_year"] + (["hire_month"] if by == "month_department" else []) + ["new_hires"]
    if by != "year":
        cols.append("dept_name")
    out = agg.select(*cols, exact_mean("_s", "_n", 2).alias("avg_starting_salary"))
    order = [F.desc_nulls_last("hire_year")] + ([F.desc_nulls_last("hire_month")] if by == "month_department" else [])
    if by != "year":
        order.append(F.asc("dept_name"))
    return out.orderBy(*order)


def high_performers(employees: DataFrame, departments: DataFrame, reviews: DataFrame, training: DataFrame,
                    as_of: dt.date | str | None = REPORT_DATE) -> DataFrame:
    """Active, reviewed staff with tenure, latest score, passed attempts and a performance category.

    Each review on the employee's latest review date gives a row. The passed
    attempt count is NULL, not 0, for staff who never passed.
    """
    emp = _active_with_department(employees, departments, "first_name", "last_name", "job_title", "hire_date")
    rev = _reviews(reviews, "employee_id", "review_date", "performance_score", "promotion_ready")
    joined = rev.join(emp, "employee_id")
    latest = latest_rows(joined, "employee_id", "review_date").where("review_date IS NOT NULL")
    passed = _attempts(training, "employee_id", "passed").filter(F.col("passed")).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("training_programs_completed"))
    out = latest.join(passed, "employee_id", "left")
    return out.select(
        "employee_id",
        full_name().alias("employee_name"),
        "job_title",
        "dept_name",
        "hire_date",
        days_between("hire_date", as_of).alias("days_tenure"),
        "performance_score",
        "promotion_ready",
        "training_programs_completed",
        ladder("performance_score", PERFORMANCE_CATEGORIES, PERFORMANCE_DEFAULT).alias("performance_category"),
    ).orderBy(F.desc_nulls_last("performance_score"), "employee_id")


# -- jobs over a folder of tables -------------------------------------------------------------


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def run_turnover(spark: SparkSession, tables: str) -> DataFrame:
    return turnover(_t(spark, tables, "hr_departments"), _t(spark, tables, "hr_employees"))


def run_salary_by_title(spark: SparkSession, tables: str) -> DataFrame:
    return salary_by_title(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"))


def run_salary_by_department(spark: SparkSession, tables: str) -> DataFrame:
    return salary_by_department(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"))


def run_salary_median(spark: SparkSession, tables: str) -> DataFrame:
    return salary_median(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"))


def run_salary_median_by_title(spark: SparkSession, tables: str) -> DataFrame:
    return salary_median(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"),
                         by=("dept_name", "job_title"))


def run_pay_by_tenure(spark: SparkSession, tables: str) -> DataFrame:
    return pay_by_tenure(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"))


def run_performance_trend(spark: SparkSession, tables: str) -> DataFrame:
    return performance_trend(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"),
                             _t(spark, tables, "hr_performance_reviews"))


def run_training_effectiveness(spark: SparkSession, tables: str) -> DataFrame:
    return training_effectiveness(_t(spark, tables, "hr_training_programs"), _t(spark, tables, "hr_employee_training"))


def run_manager_effectiveness(spark: SparkSession, tables: str) -> DataFrame:
    return manager_effectiveness(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_performance_reviews"))


def run_manager_effectiveness_per_employee(spark: SparkSession, tables: str) -> DataFrame:
    return manager_effectiveness(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_performance_reviews"),
                                 per_employee=True)


def run_tenure_brackets(spark: SparkSession, tables: str) -> DataFrame:
    return tenure_brackets(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_performance_reviews"))


def run_tenure_brackets_per_employee(spark: SparkSession, tables: str) -> DataFrame:
    return tenure_brackets(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_performance_reviews"),
                           per_employee=True)


def run_hiring_by_year(spark: SparkSession, tables: str) -> DataFrame:
    return hiring(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"), "year")


def run_hiring_by_year_department(spark: SparkSession, tables: str) -> DataFrame:
    return hiring(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"), "year_department")


def run_hiring_by_month_department(spark: SparkSession, tables: str) -> DataFrame:
    return hiring(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"), "month_department")


def run_high_performers(spark: SparkSession, tables: str) -> DataFrame:
    return high_performers(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_departments"),
                           _t(spark, tables, "hr_performance_reviews"), _t(spark, tables, "hr_employee_training"))
