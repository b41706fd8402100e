"""Streaming workforce jobs: live training pass rates, each employee's latest review and current position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import percent_of
from quarry.plans.careers import JOB
from quarry.streaming.common import read_stream, start, write_changes


def training_pass_rate_stream(spark: SparkSession, source: str, programs: DataFrame, result_path: str,
                              checkpoint: str, *, max_files_per_trigger: int | None = None,
                              available_now: bool = True, state_partitions: int | None = None):
    """Attempts, passes and pass rate per program, kept current as attempts arrive (copies count once).

    Each batch writes the programs that changed, to be read by ``current_rows``.
    """
    attempts = read_stream(spark, source, "hr_employee_training", max_files_per_trigger).dropDuplicates(
        ["training_id"])
    agg = attempts.groupBy("program_id").agg(F.count(F.lit(1)).alias("attempts"),
                                            F.count_if(F.col("passed")).alias("passes"))
    names = programs.select("program_id", "program_name").distinct()

    def finish(df: DataFrame, batch_id: int) -> None:
        out = df.join(names, "program_id", "left").select(
            "program_id", "program_name", "attempts", "passes",
            percent_of("passes", "attempts", 2).alias("pass_rate"))
        write_changes(out, result_path, "program_id", batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(finish)
    return start(writer, available_now=available_now, state_partitions=state_partitions)


def latest_review_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str, *,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         state_partitions: int | None = None):
    """Keep a table of each employee's most recent review as reviews arrive in any order.

    The latest review is the maximum of (review_date, review_id) per employee,
    held in the state store, so an older review arriving later never replaces
    a newer one. Each batch writes the employees whose reviews arrived in it, to
    be read by ``current_rows``.
    """
    reviews = read_stream(spark, source, "hr_performance_reviews", max_files_per_trigger).dropDuplicates(
        ["review_id"])
    agg = reviews.groupBy("employee_id").agg(
        F.max(F.struct("review_date", "review_id", "performance_score", "promotion_ready")).alias("r"))

    def finish(df: DataFrame, batch_id: int) -> None:
        latest = df.select("employee_id", "r.review_id", "r.review_date", "r.performance_score", "r.promotion_ready")
        write_changes(latest, table_path, "employee_id", batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(finish)
    return start(writer, available_now=available_now, state_partitions=state_partitions)


def current_positions_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str, *,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             state_partitions: int | None = None):
    """Keep a table of every employee's title, department, manager and salary as job changes arrive in any order.

    Each value is that of the latest change that fills it: by effective date, then by change id. State holds one such
    value per employee and column, so an older change that arrives later fills only what no newer one has filled, and
    copies change nothing. Each batch writes the employees whose changes arrived in it, to be read by ``current_rows``.
    """
    changes = read_stream(spark, source, "hr_job_history", max_files_per_trigger)
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("effective_date", "change_id", c))).alias(c) for c in JOB]
    agg = changes.groupBy("employee_id").agg(*latest, F.max("effective_date").alias("changed_on"))

    def finish(df: DataFrame, batch_id: int) -> None:
        values = [F.col(c)[c].alias(c) for c in JOB]
        write_changes(df.select("employee_id", *values, "changed_on"), table_path, "employee_id", batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(finish)
    return start(writer, available_now=available_now, state_partitions=state_partitions)
