"""Careers from recorded job changes: periods in a job, promotions and transfers, and what reviews and training led to.

A recorded change holds only what changed. ``job_periods`` turns the records into a history without gaps, which the
other reports build on. One person's records are ordered in one task; there are a few dozen at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import exact_mean, month_index, percent_of, percent_ratio, status_norm, to_date_lit
from quarry.operators.dedupe import distinct_by_key, distinct_rows_by
from quarry.sources.tables import read_table

REPORT_DATE = dt.date(2025, 1, 1)
JOB = ("job_title", "dept_id", "manager_id", "salary")


def job_periods(history: DataFrame) -> DataFrame:
    """Each employee's title, department, manager and salary with the dates they were in force.

    Changes apply by effective date, then change id; of several on one date only the outcome counts. A change that
    repeats the values in force starts no period. The last period has no end, even if the person has left.
    """
    by_change = Window.partitionBy("employee_id").orderBy("effective_date", "change_id")
    so_far = by_change.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_date = Window.partitionBy("employee_id").orderBy("effective_date")
    in_force = distinct_rows_by(history, "employee_id").select(
        "employee_id", "effective_date", F.lead("effective_date").over(by_change).alias("_next"),
        F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in JOB]).alias("job"))
    settled = in_force.where("_next is null or _next > effective_date")
    starts = settled.withColumn("_before", F.lag("job").over(by_date)).where("not (job <=> _before)")
    return starts.select("employee_id", F.col("effective_date").alias("valid_from"),
                         F.date_sub(F.lead("effective_date").over(by_date), 1).alias("valid_to"), "job.*")


def job_moves(history: DataFrame) -> DataFrame:
    """Every start of a new period but the first, with what it was: promotion, transfer, raise, or several of them.

    A raise is a higher salary, a transfer another department, a promotion another title (ignoring case and trailing
    spaces) with a higher salary. A missing value on either side makes no difference.
    """
    order = Window.partitionBy("employee_id").orderBy("valid_from")
    before = {f"_{c}": F.lag(c).over(order) for c in ("job_title", "dept_id", "salary")}
    compared = job_periods(history).withColumns(before)
    raised = F.coalesce(F.col("salary") > F.col("_salary"), F.lit(False))
    retitled = F.coalesce(status_norm("job_title") != status_norm("_job_title"), F.lit(False))
    moved = F.coalesce(F.col("dept_id") != F.col("_dept_id"), F.lit(False))
    return compared.select("employee_id", "valid_from", "dept_id", "salary", F.col("_salary").alias("salary_before"),
                           (retitled & raised).alias("promotion"), moved.alias("transfer"), raised.alias("raise"))


def internal_moves(history: DataFrame) -> DataFrame:
    """Promotions, transfers in and raises per year and department, with the mean raise weighted by salary."""
    moves = job_moves(history).where("promotion or transfer or raise")
    out = moves.groupBy(F.year("valid_from").alias("move_year"), "dept_id").agg(
        F.count_if("promotion").alias("promotions"), F.count_if("transfer").alias("transfers_in"),
        F.count_if("raise").alias("raises"),
        F.sum(F.when(F.col("raise"), F.col("salary") - F.col("salary_before"))).alias("_more"),
        F.sum(F.when(F.col("raise"), F.col("salary_before"))).alias("_base"))
    return out.select("move_year", "dept_id", "promotions", "transfers_in", "raises",
                      percent_ratio("_more", "_base", 2).alias("raise_pct")).orderBy(
        "move_year", F.asc_nulls_first("dept_id"))


def promotion_follow_up(reviews: DataFrame, history: DataFrame, as_of: dt.date | str | None = REPORT_DATE,
                        days: int = 365) -> DataFrame:
    """How many reviews were followed by a promotion within ``days`` days, by year and promotion-ready mark.

    Only reviews whose days are over by ``as_of`` are judged. One promotion may follow several reviews.
    """
    judged = distinct_by_key(reviews, "review_id", ["employee_id", "review_date", "promotion_ready"]).where(
        F.col("review_date") <= F.date_sub(to_date_lit(as_of), days))
    promoted = job_moves(history).where("promotion").select("employee_id", F.col("valid_from").alias("_promoted"))
    within = F.datediff("_promoted", "review_date").between(1, days)
    followed = judged.join(promoted, "employee_id", "left").groupBy(
        "employee_id", "review_id", "review_date", "promotion_ready").agg(
        F.coalesce(F.max(within), F.lit(False)).alias("_followed"))
    out = followed.groupBy(F.year("review_date").alias("review_year"), "promotion_ready").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("_followed").alias("promoted"))
    return out.withColumn("promoted_pct", percent_of("promoted", "reviews", 2)).orderBy(
        "review_year", F.asc_nulls_first("promotion_ready"))


def training_impact(training: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score before and after training attempts, and its change, per program and result.

    An attempt is compared with the nearest reviews before and after its day. Attempts and reviews are put into one
    order per employee, in which each attempt finds its neighbours, so the two tables are never multiplied.
    """
    attempts = training.select("employee_id", F.col("completion_date").alias("day"), F.col("training_id").alias("id"),
                               F.lit(0).alias("kind"), "program_id", "passed", F.lit(None).alias("score"))
    scored = reviews.select("employee_id", F.col("review_date").alias("day"), F.col("review_id").alias("id"),
                            F.lit(1).alias("kind"), F.lit(None).alias("program_id"), F.lit(None).alias("passed"),
                            F.col("performance_score").alias("score"))
    events = distinct_rows_by(attempts.union(scored), "employee_id")
    # An attempt comes first within its day in either direction, so reviews of the same day count for neither.
    onward = Window.partitionBy("employee_id").orderBy("day", "kind", "id")
    backward = Window.partitionBy("employee_id").orderBy(F.desc("day"), "kind", F.desc("id"))
    placed = events.select("kind", "program_id", "passed",
                           F.last("score", ignorenulls=True).over(onward).alias("before"),
                           F.last("score", ignorenulls=True).over(backward).alias("after")).where("kind = 0")
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    out = placed.groupBy("program_id", "passed").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(both).alias("measured"),
        F.sum(F.when(both, F.col("before"))).alias("_before"), F.sum(F.when(both, F.col("after"))).alias("_after"))
    return out.select("program_id", "passed", "attempts", "measured",
                      exact_mean("_before", "measured", 6).alias("mean_before"),
                      exact_mean("_after", "measured", 6).alias("mean_after"),
                      exact_mean(F.col("_after") - F.col("_before"), "measured", 6).alias("mean_change")).orderBy(
        "program_id", "passed")


def review_managers(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Each review with the manager in charge of the employee on its day, and whether that manager wrote it.

    The manager is missing if the recorded history begins later or names none yet. Reviews are dealt out by employee,
    as the periods are, so a review meets only the few periods of its own employee.
    """
    written = distinct_rows_by(reviews.select("review_id", "employee_id", "review_date", "reviewer_id"), "employee_id")
    in_charge = job_periods(history).select(F.col("employee_id").alias("_employee"), "valid_from", "valid_to", "manager_id")
    on_the_day = ((F.col("employee_id") == F.col("_employee")) & (F.col("valid_from") <= F.col("review_date"))
                  & (F.col("valid_to").isNull() | (F.col("review_date") <= F.col("valid_to"))))
    return written.join(in_charge, on_the_day, "left").select(
        "review_id", "employee_id", "review_date", "reviewer_id", "manager_id",
        (F.col("reviewer_id") == F.col("manager_id")).alias("by_manager"))


def payroll_by_month(employees: DataFrame, history: DataFrame, first_month: dt.date = dt.date(2019, 1, 1),
                     months: int = 72, placeholder: dt.date = dt.date(1900, 1, 1)) -> DataFrame:
    """Headcount and total salary at each month end by department, with the departments and salaries in force then.

    Staff whose recorded history begins later, or who have none, count without department and salary. A stay in a
    department adds at its first month end and subtracts at the first one after it; running sums of these changes give
    every month, so nobody is expanded into one row per month.
    """
    base = first_month.year * 12 + first_month.month - 1

    def place(day: str):
        return F.least(F.greatest(month_index(day) - base, F.lit(0)), F.lit(months))

    staff = distinct_by_key(employees, "employee_id", ["dept_id", "hire_date", "termination_date"]).where(
        "hire_date is not null")
    left = F.when(F.col("termination_date") != F.lit(placeholder), place("termination_date"))
    employed = staff.select("employee_id", place("hire_date").alias("hired"), F.coalesce(left, F.lit(months)).alias("left"))
    in_order = Window.partitionBy("employee_id").orderBy("valid_from")
    periods = job_periods(history).where("valid_from is not null").select(
        "employee_id", "dept_id", "salary", place("valid_from").alias("since"),
        F.when(F.col("valid_to").isNotNull(), place(F.date_add("valid_to", 1))).otherwise(months).alias("until"),
        F.row_number().over(in_order).alias("number"))
    # The time before the first period is one too, with nothing known.
    unknown = periods.where("number = 1").select(
        "employee_id", F.lit(None).alias("dept_id"), F.lit(None).alias("salary"), F.lit(0).alias("since"),
        F.col("since").alias("until"))
    stays = employed.join(periods.drop("number").unionByName(unknown), "employee_id", "left").select(
        "dept_id", "salary", F.greatest("hired", "since").alias("since"), F.least("left", "until").alias("until")).where(
        "since < until")
    turns = stays.select("dept_id", "salary", F.inline(F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))))
    changes = turns.groupBy("dept_id", "month").agg(
        F.sum("sign").alias("staff"), F.sum(F.when(F.col("salary").isNotNull(), F.col("sign"))).alias("paid"),
        F.sum(F.col("salary") * F.col("sign")).alias("pay"))
    every_month = changes.select("dept_id").distinct().select("dept_id", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month"))
    so_far = Window.partitionBy("dept_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = every_month.unionByName(changes, allowMissingColumns=True).groupBy("dept_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("staff", "paid", "pay")])
    totals = filled.select("dept_id", "month", *[F.sum(c).over(so_far).alias(c) for c in ("staff", "paid", "pay")])
    label = F.date_format(F.add_months(F.lit(first_month), F.col("month")), "yyyy-MM")
    return totals.where((F.col("staff") > 0) & (F.col("month") < months)).select(
        label.alias("month"), "dept_id", F.col("staff").alias("headcount"),
        F.when(F.col("paid") > 0, F.col("pay")).cast("decimal(20,2)").alias("total_salary")).orderBy(
        "month", F.asc_nulls_first("dept_id"))


def record_mismatches(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Where the employee table differs from the last recorded title, department, manager or salary, both as text.

    Titles compare ignoring case and trailing spaces. What was never recorded isn't checked.
    """
    recorded = job_periods(history).where("valid_to is null").select("employee_id", F.struct(*JOB).alias("recorded"))
    current = distinct_by_key(employees, "employee_id", JOB).select("employee_id", F.struct(*JOB).alias("current"))

    def compared(column: str):
        now, then = F.col("current")[column], F.col("recorded")[column]
        same = status_norm(now) == status_norm(then) if column == "job_title" else now == then
        return F.struct(F.lit(column).alias("column_name"), now.cast("string").alias("current_value"),
                        then.cast("string").alias("recorded_value"), F.coalesce(same, F.lit(False)).alias("same"))

    checks = current.join(recorded, "employee_id").select("employee_id", F.inline(F.array(*map(compared, JOB))))
    return checks.where("recorded_value is not null and not same").drop("same").distinct()


def run_job_periods(spark: SparkSession, tables: str) -> DataFrame:
    return job_periods(read_table(spark, tables, "hr_job_history"))


def run_internal_moves(spark: SparkSession, tables: str) -> DataFrame:
    return internal_moves(read_table(spark, tables, "hr_job_history"))


def run_promotion_follow_up(spark: SparkSession, tables: str) -> DataFrame:
    return promotion_follow_up(read_table(spark, tables, "hr_performance_reviews"),
                               read_table(spark, tables, "hr_job_history"))


def run_training_impact(spark: SparkSession, tables: str) -> DataFrame:
    return training_impact(read_table(spark, tables, "hr_employee_training"),
                           read_table(spark, tables, "hr_performance_reviews"))


def run_review_managers(spark: SparkSession, tables: str) -> DataFrame:
    return review_managers(read_table(spark, tables, "hr_performance_reviews"),
                           read_table(spark, tables, "hr_job_history"))


def run_payroll_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return payroll_by_month(read_table(spark, tables, "hr_employees"), read_table(spark, tables, "hr_job_history"))


def run_record_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    return record_mismatches(read_table(spark, tables, "hr_employees"), read_table(spark, tables, "hr_job_history"))
