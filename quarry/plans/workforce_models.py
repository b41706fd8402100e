"""Workforce scores learned from history: attrition risk, promotion readiness and training success.

Each job builds a feature table with joins and aggregates over the raw tables
and hands it to a boosted-tree classifier (``operators.models``). Rows whose
id is divisible by five are held out of fitting so the score can be checked
on rows the model never saw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import status_is, to_date_lit
from quarry.functions.keys import date_score_key, key_score
from quarry.operators.dedupe import distinct_by_key
from quarry.operators.models import HELD_OUT_FOLDS, fit_and_score
from quarry.sources.tables import read_table

REPORT_DATE = dt.date(2025, 1, 1)


def _review_features(reviews: DataFrame) -> DataFrame:
    rev = distinct_by_key(reviews, "review_id", ["employee_id", "review_date", "performance_score", "goals_met",
                                                 "promotion_ready"])
    return rev.groupBy("employee_id").agg(
        F.avg(F.col("performance_score").cast("double")).alias("mean_score"),
        F.min(F.col("performance_score").cast("double")).alias("min_score"),
        key_score(F.max(date_score_key("review_date", "performance_score"))).cast("double").alias("last_score"),
        F.avg(F.col("goals_met").cast("double")).alias("goals_met_share"),
        F.avg(F.col("promotion_ready").cast("double")).alias("ready_share"),
    )


def _training_features(training: DataFrame) -> DataFrame:
    att = distinct_by_key(training, "training_id", ["employee_id", "completion_date", "passed", "score"])
    return att.groupBy("employee_id").agg(
        F.avg(F.col("passed").cast("double")).alias("pass_share"),
        F.avg(F.col("score").cast("double")).alias("mean_training_score"),
    )


def attrition_scores(employees: DataFrame, reviews: DataFrame, training: DataFrame,
                     as_of: dt.date | str | None = REPORT_DATE) -> DataFrame:
    """Every employee's risk of leaving, learned from past leavers.

    Label: terminated (1) or active (0) by status; other statuses are scored
    but not fitted. Features never read status, termination date, names or
    email: pay, hire date, department, title, manager span, and mean results of
    reviews and trainings. How many of these there are, and how long ago, is left
    out: they stop when a person leaves, so they would tell who has gone.
    """
    emp = distinct_by_key(employees, "employee_id", ["hire_date", "job_title", "dept_id", "salary", "manager_id",
                                                     "status"])
    span = emp.groupBy(F.col("manager_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("team_size"))
    label = (F.when(status_is("status", "terminated"), F.lit(1))
             .when(status_is("status", "active"), F.lit(0)))
    feats = (emp.join(_review_features(reviews), "employee_id", "left")
             .join(_training_features(training), "employee_id", "left")
             .join(span, "employee_id", "left")
             .select("employee_id", label.alias("label"), F.col("salary").cast("double").alias("salary"),
                     F.datediff(to_date_lit(as_of), F.col("hire_date")).alias("days_since_hire"),
                     F.coalesce("team_size", F.lit(0)).alias("team_size"),
                     "mean_score", "min_score", "last_score", "goals_met_share", "ready_share", "pass_share",
                     "mean_training_score", "dept_id", "job_title"))
    numeric = ["salary", "days_since_hire", "team_size", "mean_score", "min_score", "last_score", "goals_met_share",
               "ready_share", "pass_share", "mean_training_score"]
    return fit_and_score(feats, "employee_id", "label", numeric, ["dept_id"], score_col="attrition_score")


def promotion_scores(reviews: DataFrame, employees: DataFrame) -> DataFrame:
    """Each review's chance of being marked promotion-ready, learned from past reviews.

    Features: the review's score and goals, tenure at the review, pay,
    department, and the employee's review count so far.
    """
    rev = distinct_by_key(reviews, "review_id", ["employee_id", "review_date", "reviewer_id", "performance_score",
                                                 "goals_met", "promotion_ready"])
    emp = distinct_by_key(employees, "employee_id", ["hire_date", "salary", "dept_id", "manager_id"])
    j = rev.join(emp, "employee_id", "left")
    w = Window.partitionBy("employee_id").orderBy("review_date", "review_id")
    feats = j.select(
        "review_id", F.col("promotion_ready").cast("int").alias("label"),
        F.col("performance_score").cast("double").alias("score"),
        F.col("goals_met").cast("double").alias("goals_met"),
        F.datediff("review_date", "hire_date").alias("tenure_days"),
        F.col("salary").cast("double").alias("salary"),
        F.row_number().over(w).alias("review_number"),
        (F.col("reviewer_id") == F.col("manager_id")).cast("double").alias("by_manager"),
        "dept_id")
    numeric = ["score", "goals_met", "tenure_days", "salary", "review_number", "by_manager"]
    return fit_and_score(feats, "review_id", "label", numeric, ["dept_id"], score_col="ready_score")


def training_pass_scores(training: DataFrame, employees: DataFrame, reviews: DataFrame, programs: DataFrame
                         ) -> DataFrame:
    """Chance that a training attempt passes, from what is known before its score.

    Features: the program, the employee's pay and tenure, their reviews dated
    before the attempt, and their earlier attempts: the count, and the passes
    among those that are not held out of fitting.
    """
    att = distinct_by_key(training, "training_id", ["employee_id", "program_id", "completion_date", "passed"])
    emp = distinct_by_key(employees, "employee_id", ["hire_date", "salary", "dept_id"])
    rev = distinct_by_key(reviews, "review_id", ["employee_id", "review_date", "performance_score"])
    earlier = att.select("training_id", "employee_id", "completion_date").join(rev, "employee_id").where(
        "review_date < completion_date").groupBy("training_id").agg(
        F.avg(F.col("performance_score").cast("double")).alias("mean_score"),
        F.count(F.lit(1)).alias("review_count"))
    prior = Window.partitionBy("employee_id").orderBy("completion_date", "training_id").rowsBetween(
        Window.unboundedPreceding, -1)
    known = F.when(F.col("training_id") % HELD_OUT_FOLDS != 0, F.col("passed").cast("int"))
    hist = att.select("training_id", F.count(F.lit(1)).over(prior).alias("prior_attempts"),
                      F.sum(known).over(prior).alias("prior_passes"))
    prog = programs.select("program_id", "duration_hours", F.col("cost_per_employee").cast("double").alias("cost")).distinct()
    j = (att.join(hist, "training_id").join(emp, "employee_id", "left").join(earlier, "training_id", "left")
         .join(prog, "program_id", "left"))
    feats = j.select(
        "training_id", F.col("passed").cast("int").alias("label"),
        F.col("salary").cast("double").alias("salary"),
        F.datediff("completion_date", "hire_date").alias("tenure_days"),
        "mean_score", "review_count", "prior_attempts", F.coalesce("prior_passes", F.lit(0)).alias("prior_passes"),
        F.col("duration_hours").cast("double").alias("duration_hours"), "cost", "program_id")
    numeric = ["salary", "tenure_days", "mean_score", "review_count", "prior_attempts", "prior_passes",
               "duration_hours", "cost"]
    return fit_and_score(feats, "training_id", "label", numeric, ["program_id"], score_col="pass_score")


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def run_attrition_model(spark: SparkSession, tables: str) -> DataFrame:
    return attrition_scores(_t(spark, tables, "hr_employees"), _t(spark, tables, "hr_performance_reviews"),
                            _t(spark, tables, "hr_employee_training"))


def run_promotion_model(spark: SparkSession, tables: str) -> DataFrame:
    return promotion_scores(_t(spark, tables, "hr_performance_reviews"), _t(spark, tables, "hr_employees"))


def run_training_pass_model(spark: SparkSession, tables: str) -> DataFrame:
    return training_pass_scores(_t(spark, tables, "hr_employee_training"), _t(spark, tables, "hr_employees"),
                                _t(spark, tables, "hr_performance_reviews"), _t(spark, tables, "hr_training_programs"))
