"""Further workforce analyses: headcount over time, review cadence, pay outliers, calibration and cohorts.

Same rules as the core workforce reports: repeated rows count once, statuses
compare ignoring case and trailing spaces, rounding is half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import exact_mean, full_name, ladder, month_index, percent_of, percent_ratio, status_is, status_norm
from quarry.functions.keys import date_score_key, key_score
from quarry.operators.dedupe import distinct_by_key
from quarry.operators.graph import reporting_chain, total_reports
from quarry.operators.stats import approx_quantiles, exact_median
from quarry.sources.tables import read_table

NOT_TERMINATED = dt.date(1900, 1, 1)
"""Placeholder termination date stored for staff who have not left."""

SPAN_CLASSES = ((9, "Wide"), (4, "Balanced"))
"""Span-of-control classes by direct reports, highest bound first; fewer than 4 is ``SPAN_DEFAULT``."""
SPAN_DEFAULT = "Narrow"

PAY_BANDS = ((1.10, "Above Range"), (0.90, "Within Range"))
"""Compa-ratio bands, highest bound first (a bound counts as reached); lower ratios are ``PAY_BAND_DEFAULT``."""
PAY_BAND_DEFAULT = "Below Range"


def _employees(employees: DataFrame, *columns: str) -> DataFrame:
    return distinct_by_key(employees, "employee_id", list(columns))


def _reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    return distinct_by_key(reviews, "review_id", list(columns))


def _attempts(training: DataFrame, *columns: str) -> DataFrame:
    return distinct_by_key(training, "training_id", list(columns))


def clear_termination_sentinel(employees: DataFrame, placeholder: dt.date = NOT_TERMINATED) -> DataFrame:
    """Every employee row, with the not-terminated placeholder date turned into NULL."""
    end = F.when(F.col("termination_date") == F.lit(placeholder), F.lit(None).cast("date")).otherwise(
        F.col("termination_date"))
    return employees.withColumn("termination_date", end)


def review_intervals(reviews: DataFrame, employees: DataFrame) -> DataFrame:
    """Gaps in days between consecutive reviews of one employee, summarised per department id."""
    rev = _reviews(reviews, "employee_id", "review_date")
    joined = rev.join(_employees(employees, "dept_id"), "employee_id")
    w = Window.partitionBy("employee_id").orderBy("review_date", "review_id")
    gaps = joined.withColumn("gap", F.datediff("review_date", F.lag("review_date").over(w))).filter(
        F.col("gap").isNotNull())
    out = gaps.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("gap").alias("_s"), F.max("gap").cast("int").alias("max_gap_days"))
    return out.select("dept_id", "gaps", exact_mean("_s", "gaps", 2, total_type="decimal(20,0)").alias("mean_gap_days"),
                      "max_gap_days").orderBy(F.asc_nulls_first("dept_id"))


def salary_quartiles_approx(employees: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary quartiles of active staff per department id (mergeable sketches)."""
    emp = _employees(employees, "dept_id", "status", "salary").filter(
        status_is("status", "active") & F.col("salary").isNotNull())
    out = approx_quantiles(emp, ["dept_id"], "salary", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], accuracy)
    return out.select("dept_id", F.col("_n").alias("employees"),
                      *[F.col(c).cast("decimal(10,2)").alias(c) for c in ("q1", "q2", "q3")]
                      ).orderBy(F.asc_nulls_first("dept_id"))


def headcount_by_month(employees: DataFrame, first_month: str = "2019-01", last_month: str = "2024-12",
                       placeholder: dt.date = NOT_TERMINATED) -> DataFrame:
    """Employees on the payroll at each month end, per department id.

    Each employee adds +1 at the first month end on or after hiring and -1 at
    the first month end on or after leaving; deltas are summed per (department,
    month) with map-side partial aggregation, then a running sum over each
    department's months gives the headcount. No employee is expanded into one
    row per month.
    """
    y0, m0 = (int(x) for x in first_month.split("-"))
    y1, m1 = (int(x) for x in last_month.split("-"))
    base = y0 * 12 + m0 - 1
    months = y1 * 12 + m1 - 1 - base + 1
    emp = _employees(employees, "dept_id", "hire_date", "termination_date").filter(F.col("hire_date").isNotNull())
    start = F.greatest(month_index("hire_date") - base, F.lit(0))
    ends = F.col("termination_date").isNull() | (F.col("termination_date") == F.lit(placeholder))
    stop = F.when(ends, F.lit(months)).otherwise(
        F.least(F.greatest(month_index("termination_date") - base, F.lit(0)), F.lit(months)))
    spans = emp.select("dept_id", start.alias("s"), stop.alias("e")).filter(
        (F.col("s") < F.col("e")) & (F.col("s") < months))
    deltas = spans.select("dept_id", F.col("s").alias("idx"), F.lit(1).alias("d")).unionByName(
        spans.filter(F.col("e") < months).select("dept_id", F.col("e").alias("idx"), F.lit(-1).alias("d")))
    grid = spans.select("dept_id").distinct().select(
        "dept_id", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("idx"), F.lit(0).alias("d"))
    per = deltas.unionByName(grid).groupBy("dept_id", "idx").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("dept_id").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    counts = per.withColumn("headcount", F.sum("d").over(w)).filter(F.col("headcount") > 0)
    year = F.floor((F.col("idx") + base) / 12).cast("int")
    month = ((F.col("idx") + base) % 12 + 1).cast("int")
    label = F.date_format(F.make_date(year, month, F.lit(1)), "yyyy-MM")
    return counts.select(label.alias("month"), "dept_id", F.col("headcount").cast("bigint").alias("headcount")
                         ).orderBy("month", F.asc_nulls_first("dept_id"))


def salary_outliers(employees: DataFrame, min_group: int = 5, threshold: float = 3.0) -> DataFrame:
    """Active staff paid more than ``threshold`` sample deviations from their (department, title) mean.

    Group statistics are one aggregate; they join back on the group keys (a
    small side that adaptive execution broadcasts at run time).
    """
    emp = _employees(employees, "dept_id", "job_title", "status", "salary").filter(
        status_is("status", "active") & F.col("salary").isNotNull())
    keys = ["dept_id", "job_title"]
    stats = emp.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col("salary").cast("double")).alias("group_mean"),
        F.stddev_samp(F.col("salary").cast("double")).alias("_sd"),
    ).filter((F.col("_n") >= min_group) & (F.col("_sd") > 0))
    stats = stats.select(F.col("dept_id").alias("_dept"), F.col("job_title").alias("_title"), "group_mean", "_sd")
    cond = F.col("dept_id").eqNullSafe(F.col("_dept")) & F.col("job_title").eqNullSafe(F.col("_title"))
    joined = emp.join(stats, cond)
    z = (F.col("salary").cast("double") - F.col("group_mean")) / F.col("_sd")
    return joined.withColumn("z_score", z).filter(F.abs("z_score") > threshold).select(
        "employee_id", "dept_id", "job_title", "salary", "group_mean", "z_score").orderBy("employee_id")


def reviewer_calibration(reviews: DataFrame) -> DataFrame:
    """Each reviewer's review count, mean score and leniency against the mean of all reviews.

    The overall sum and count enter as scalar subqueries; leniency is computed
    from exact sums, ``(s_r * N - S * n_r) / (n_r * N)``, and rounded once.
    """
    rev = _reviews(reviews, "reviewer_id", "performance_score")
    total = rev.select(F.sum("performance_score").cast("decimal(20,2)")).scalar()
    count = rev.select(F.count("performance_score").cast("decimal(19,0)")).scalar()
    per = rev.filter(F.col("reviewer_id").isNotNull()).groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("performance_score").cast("decimal(20,2)").alias("_s"),
        F.count("performance_score").cast("decimal(19,0)").alias("_n"))
    diff = (F.col("_s") * count - total * F.col("_n")).cast("decimal(38,2)")
    leniency = F.try_divide(diff, (F.col("_n") * count).cast("decimal(38,0)")).cast("decimal(18,6)")
    return per.select("reviewer_id", "reviews", exact_mean("_s", "_n", 6).alias("mean_score"),
                      leniency.alias("leniency")).orderBy("reviewer_id")


def training_by_department(employees: DataFrame, training: DataFrame) -> DataFrame:
    """Training attempts, people trained, passes and pass rate per department id."""
    att = _attempts(training, "employee_id", "passed").join(_employees(employees, "dept_id"), "employee_id")
    per_person = att.groupBy("dept_id", "employee_id").agg(
        F.count(F.lit(1)).alias("_a"), F.count_if(F.col("passed")).alias("_p"))
    out = per_person.groupBy("dept_id").agg(
        F.sum("_a").cast("bigint").alias("attempts"), F.count(F.lit(1)).alias("employees_trained"),
        F.sum("_p").cast("bigint").alias("passes"))
    return out.withColumn("pass_rate", percent_of("passes", "attempts", 2)).orderBy(F.asc_nulls_first("dept_id"))


def attrition_by_hire_year(employees: DataFrame) -> DataFrame:
    """Per hire-year cohort: hired, left, and the share that left."""
    emp = _employees(employees, "hire_date", "status")
    out = emp.groupBy(F.year("hire_date").cast("int").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("hired"),
        F.count_if(F.coalesce(status_is("status", "terminated"), F.lit(False))).alias("terminated"))
    return out.withColumn("attrition_rate", percent_of("terminated", "hired", 2)).orderBy(
        F.asc_nulls_first("hire_year"))


def employee_profile(employees: DataFrame, reviews: DataFrame, training: DataFrame) -> DataFrame:
    """One row per employee with review history and training history summarised.

    The latest score is the highest score among reviews on the latest date,
    taken as the maximum of (date, score) pairs in one aggregate.
    """
    ids = employees.select("employee_id").distinct()
    rev = _reviews(reviews, "employee_id", "review_date", "performance_score").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.max("review_date").alias("latest_review_date"),
        F.max(date_score_key("review_date", "performance_score")).alias("_latest"),
        F.sum("performance_score").alias("_s"), F.count("performance_score").alias("_n"))
    att = _attempts(training, "employee_id", "passed", "completion_date").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("passed")).alias("passes"),
        F.max("completion_date").alias("last_completion_date"))
    out = ids.join(rev, "employee_id", "left").join(att, "employee_id", "left")
    return out.select(
        "employee_id",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "latest_review_date",
        key_score("_latest").alias("latest_score"),
        exact_mean("_s", "_n", 6).alias("mean_score"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("passes", F.lit(0)).cast("bigint").alias("passes"),
        "last_completion_date",
    ).orderBy("employee_id")


def promotion_readiness_by_department(employees: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews and the share marked promotion-ready per department id and review year."""
    rev = _reviews(reviews, "employee_id", "review_date", "promotion_ready").join(
        _employees(employees, "dept_id"), "employee_id")
    out = rev.groupBy("dept_id", F.year("review_date").cast("int").alias("review_year")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("promotion_ready")).alias("ready"))
    return out.withColumn("ready_pct", percent_of("ready", "reviews", 2)).orderBy(
        F.asc_nulls_first("dept_id"), F.asc_nulls_first("review_year"))


def activity_after_exit(employees: DataFrame, reviews: DataFrame, training: DataFrame,
                        placeholder: dt.date = NOT_TERMINATED) -> DataFrame:
    """Leavers with reviews or training attempts dated after their termination date."""
    leavers = _employees(employees, "termination_date").filter(
        F.col("termination_date").isNotNull() & (F.col("termination_date") != F.lit(placeholder)))
    rev = _reviews(reviews, "employee_id", "review_date").join(leavers, "employee_id").filter(
        F.col("review_date") > F.col("termination_date")).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("reviews_after"))
    att = _attempts(training, "employee_id", "completion_date").join(leavers, "employee_id").filter(
        F.col("completion_date") > F.col("termination_date")).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("attempts_after"))
    out = leavers.join(rev, "employee_id", "left").join(att, "employee_id", "left").select(
        "employee_id", "termination_date",
        F.coalesce("reviews_after", F.lit(0)).cast("bigint").alias("reviews_after"),
        F.coalesce("attempts_after", F.lit(0)).cast("bigint").alias("attempts_after"))
    return out.filter((F.col("reviews_after") > 0) | (F.col("attempts_after") > 0)).orderBy("employee_id")


def span_of_control(spark: SparkSession, employees: DataFrame, classes=SPAN_CLASSES,
                    default: str = SPAN_DEFAULT) -> DataFrame:
    """Per manager: direct and total reports beside the direct team's leavers and pay.

    Compares wide and narrow teams. Direct reports are distinct employees whose
    manager exists and is someone else, any status; total reports count
    everyone below at any depth (pointer doubling in
    ``operators.graph.total_reports``). Teams of 9 or more direct reports are
    ``Wide``, 4 to 8 ``Balanced``, fewer ``Narrow``. Turnover is the percent of
    direct reports who are terminated; pay is their mean known salary.
    """
    emp = _employees(employees, "manager_id", "status", "salary")
    ids = emp.select(F.col("employee_id").alias("manager_id"))
    team = emp.filter(F.col("manager_id") != F.col("employee_id")).join(ids, "manager_id", "left_semi")
    per = team.groupBy("manager_id").agg(
        F.count_if(status_is("status", "terminated")).alias("terminated_reports"),
        F.sum("salary").alias("_pay"),
        F.count("salary").alias("_paid"),
    )
    reports = total_reports(spark, employees).withColumnRenamed("employee_id", "manager_id")
    mgr = _employees(employees, "first_name", "last_name", "job_title").withColumnRenamed("employee_id", "manager_id")
    out = reports.join(per, "manager_id").join(mgr, "manager_id")
    return out.select(
        "manager_id",
        full_name().alias("manager_name"),
        "job_title",
        "direct_reports",
        "total_reports",
        ladder("direct_reports", classes, default).alias("span_class"),
        F.col("terminated_reports").cast("bigint").alias("terminated_reports"),
        percent_of("terminated_reports", "direct_reports", 2).alias("turnover_rate"),
        exact_mean("_pay", "_paid", 2).alias("avg_report_salary"),
    ).orderBy(F.desc("direct_reports"), "manager_id")


def compa_ratio(employees: DataFrame, bands=PAY_BANDS, default: str = PAY_BAND_DEFAULT) -> DataFrame:
    """Each active employee's salary against the median salary of their job title as stored.

    The median is exact over active staff with a known salary (mean of the two
    middle values), from the per-title salary histogram, so a large title is
    summed on the map side rather than gathered. A median of 2-dp salaries has
    at most 3 decimals, so it is carried as ``decimal(14,3)`` and the ratio
    ``salary / median`` is exact before one rounding to 4 dp. Ratios of 1.10 or
    more are above range, 0.90 or more within range, lower below range.
    """
    active = _employees(employees, "job_title", "salary", "status").filter(status_is("status", "active")).filter(
        F.col("salary").isNotNull()).select("employee_id", "job_title", "salary")
    medians = exact_median(active, ["job_title"], "salary", count_alias="title_headcount",
                           median_alias="_median").select(
        F.col("job_title").alias("_title"), "title_headcount",
        F.col("_median").cast("decimal(14,3)").alias("title_median"))
    out = active.join(medians, F.col("job_title").eqNullSafe(F.col("_title")))
    ratio = F.try_divide(F.col("salary").cast("decimal(12,2)"), F.col("title_median")).cast("decimal(10,4)")
    return out.select(
        "employee_id", "job_title", "salary", "title_median", "title_headcount", ratio.alias("compa_ratio"),
    ).withColumn("pay_band", F.when(F.col("compa_ratio").isNull(), F.lit(None).cast("string")).otherwise(
        ladder("compa_ratio", bands, default))).orderBy(F.asc_nulls_first("job_title"), "employee_id")


def pay_gap_by_tenure(employees: DataFrame) -> DataFrame:
    """Each active employee's salary against the median of their peers: hired in the same year with the same title.

    Titles compare ignoring case and trailing spaces. Employees without a title, hire date or salary, and those without
    peers, have no row. A median of cents has at most three decimals, so twice the gap and twice the median are exact.
    """
    known = "hire_date is not null and salary is not null and job_title is not null"
    active = _employees(employees, "hire_date", "job_title", "salary", "status").where(
        status_is("status", "active")).where(known).select(
        "employee_id", F.year("hire_date").alias("hire_year"), "job_title", status_norm("job_title").alias("_title"), "salary")
    medians = exact_median(active, ["hire_year", "_title"], "salary", count_alias="peer_count", median_alias="_median")
    median = F.col("_median").cast("decimal(18,3)")
    return active.join(medians.where("peer_count > 1"), ["hire_year", "_title"]).select(
        "employee_id", "hire_year", "job_title", "salary", "peer_count", median.alias("median_salary"),
        percent_ratio((F.col("salary") - median) * 2, median * 2, 2).alias("gap_pct")).orderBy("gap_pct", "employee_id")


def review_score_distribution(employees: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per department id and review year in score bands, with the mean score.

    Shows grade inflation or drift across review cycles. Bands: below 2, 2 to
    below 3, 3 to below 4, 4 and above; a review without a score counts as a
    review but falls in no band and not in the mean (2 dp). Reviews are summed
    per (employee, year) before meeting employees, so the join carries one row
    per person and year.
    """
    score = F.col("performance_score")
    per = _reviews(reviews, "employee_id", "review_date", "performance_score").groupBy(
        "employee_id", F.year("review_date").cast("int").alias("review_year")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(score < 2).alias("_b1"),
        F.count_if((score >= 2) & (score < 3)).alias("_b2"),
        F.count_if((score >= 3) & (score < 4)).alias("_b3"),
        F.count_if(score >= 4).alias("_b4"),
        F.sum(score).alias("_sum"),
        F.count(score).alias("_scored"),
    )
    joined = per.join(_employees(employees, "dept_id"), "employee_id")
    out = joined.groupBy("dept_id", "review_year").agg(
        *[F.sum(c).cast("bigint").alias(a) for c, a in (
            ("_n", "reviews"), ("_b1", "below_2"), ("_b2", "from_2_to_3"), ("_b3", "from_3_to_4"),
            ("_b4", "from_4"))],
        F.sum("_sum").alias("_sum"), F.sum("_scored").alias("_scored"))
    return out.select(
        "dept_id", "review_year", "reviews", "below_2", "from_2_to_3", "from_3_to_4", "from_4",
        exact_mean("_sum", "_scored", 2).alias("avg_score"),
    ).orderBy(F.asc_nulls_first("dept_id"), F.asc_nulls_first("review_year"))


# -- jobs over a folder of tables -------------------------------------------------------------


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def run_clear_termination_sentinel(spark: SparkSession, tables: str) -> DataFrame:
    return clear_termination_sentinel(_t(spark, tables, "hr_employees"))


def run_review_intervals(spark: SparkSession, tables: str) -> DataFrame:
    return review_intervals(_t(spark, tables, "hr_performance_reviews"), _t(spark, tables, "hr_employees"))


def run_salary_quartiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return salary_quartiles_approx(_t(spark, tables, "hr_employees"))


def run_headcount_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return headcount_by_month(_t(spark, tables, "hr_employees"))


def run_salary_outliers(spark: SparkSession, tables: str) -> DataFrame:
    return salary_outliers(_t(spark, tables, "hr_employees"))


def run_reviewer_calibration(spark: SparkSession, tables: str) -> DataFrame:
    return reviewer_calibration(_t(spark, tables, "hr_performance_reviews"))


def run_training_by_department(spark: SparkSession, tables: str) -> DataFrame:
    return training_by_department(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_employee_training"))


def run_attrition_by_hire_year(spark: SparkSession, tables: str) -> DataFrame:
    return attrition_by_hire_year(_t(spark, tables, "hr_employees"))


def run_employee_profile(spark: SparkSession, tables: str) -> DataFrame:
    return employee_profile(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_performance_reviews"),
                            _t(spark, tables, "hr_employee_training"))


def run_promotion_readiness_by_department(spark: SparkSession, tables: str) -> DataFrame:
    return promotion_readiness_by_department(_t(spark, tables, "hr_employees"),
                                             _t(spark, tables, "hr_performance_reviews"))


def run_activity_after_exit(spark: SparkSession, tables: str) -> DataFrame:
    return activity_after_exit(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_performance_reviews"),
                               _t(spark, tables, "hr_employee_training"))


def run_reporting_chain(spark: SparkSession, tables: str) -> DataFrame:
    return reporting_chain(spark, _t(spark, tables, "hr_employees"))


def run_total_reports(spark: SparkSession, tables: str) -> DataFrame:
    return total_reports(spark, _t(spark, tables, "hr_employees"))


def run_span_of_control(spark: SparkSession, tables: str) -> DataFrame:
    return span_of_control(spark, _t(spark, tables, "hr_employees"))


def run_compa_ratio(spark: SparkSession, tables: str) -> DataFrame:
    return compa_ratio(_t(spark, tables, "hr_employees"))


def run_pay_gap_by_tenure(spark: SparkSession, tables: str) -> DataFrame:
    return pay_gap_by_tenure(_t(spark, tables, "hr_employees"))


def run_review_score_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return review_score_distribution(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_performance_reviews"))
