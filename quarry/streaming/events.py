"""Streaming event jobs: users' visits, and signups that no purchase followed. Events may arrive in any order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.streaming.common import current_rows, read_stream, start, write_changes

VISIT_GAP = "30 minutes"
WEEK_DAYS = 7
_SLOT = ["user_id", "slot"]
_SIGNUP = ["user_id", "signed_up_at"]


def visits_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str, *,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  state_partitions: int | None = None):
    """Keep what ``current_visits`` needs up to date as events arrive, however late they are.

    All that a user does within one slot of ``VISIT_GAP`` belongs to one visit. So the stream only keeps, for each user
    and slot, the first and last time and the ids of the events, and writes the slots that changed. State grows with
    the distinct events, and no entry is larger than what one user sends in half an hour.
    """
    events = read_stream(spark, source, "events", max_files_per_trigger).where("user_id is not null and ts is not null")
    slots = events.groupBy("user_id", F.window("ts", VISIT_GAP)).agg(
        F.min("ts").alias("first_at"), F.max("ts").alias("last_at"), F.collect_set("event_id").alias("event_ids"))

    def finish(df: DataFrame, batch_id: int) -> None:
        changed = df.select("user_id", F.col("window.start").alias("slot"), "first_at", "last_at", "event_ids")
        write_changes(changed, table_path, _SLOT, batch_id)

    writer = slots.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(finish)
    return start(writer, available_now=available_now, state_partitions=state_partitions)


def current_visits(spark: SparkSession, table_path: str) -> DataFrame:
    """All visits after the last finished batch of ``visits_stream``: their times and distinct events.

    A visit ends where the user's next event comes ``VISIT_GAP`` or more later. Only times are put in order user by
    user, at most 48 slots a day; the events are counted slot by slot, so a busy user is spread over many tasks.
    """
    slots = current_rows(spark, table_path, _SLOT)
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last_at").over(in_order)
    begins = before.isNull() | (F.col("first_at") >= before + F.expr(f"interval {VISIT_GAP}"))
    begun = slots.select(*_SLOT, "first_at", F.when(begins, F.col("first_at")).alias("begins_at"))
    visit_of = begun.select(*_SLOT, F.last("begins_at", ignorenulls=True).over(in_order).alias("started_at"))
    per_event = slots.join(visit_of, _SLOT).select(
        "user_id", "started_at", "last_at", F.explode_outer("event_ids").alias("event_id")).groupBy(
        "user_id", "started_at", "event_id").agg(F.max("last_at").alias("last_at"))
    return per_event.groupBy("user_id", "started_at").agg(F.max("last_at").alias("ended_at"),
                                                          F.count("event_id").alias("event_count"))


def signups_stream(spark: SparkSession, source: str, root: str, checkpoint: str, *,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Judge signups by what their users do in the week after, again whenever an event arrives that may change it.

    Events are stored by day under ``root``. A batch reads only the days around those of its own events, and judges the
    signups of its own users there. ``signups_without_purchase`` reads the outcome.
    """
    events = read_stream(spark, source, "events", max_files_per_trigger).where("user_id is not null and ts is not null")
    log = f"{root.rstrip('/')}/events"

    def finish(df: DataFrame, batch_id: int) -> None:
        rows = df.select("user_id", "ts", "event_id", "event_type", F.to_date("ts").alias("day"),
                         F.lit(batch_id).alias("batch_id"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(log)
        stored = _days(spark, f"{log}/day=*")
        arrived = _days(spark, f"{log}/day=*/batch_id={batch_id}")
        judged = _around(arrived, WEEK_DAYS, 0)
        near = _read_days(spark, log, stored & _around(arrived, WEEK_DAYS, WEEK_DAYS)) if arrived else rows.where("false")
        users = near.where(F.col("batch_id") == batch_id).select("user_id").distinct()
        own = near.join(users, "user_id", "left_semi")
        signups = own.where((F.col("event_type") == "signup") & F.col("day").isin(sorted(judged))).select(
            "user_id", F.col("ts").alias("signed_up_at")).distinct()
        write_changes(judge_signups(signups, own), f"{root}/signups", _SIGNUP, batch_id)
        # The clock moves on last: until then, readers see the state before this batch or less than is due.
        latest = _read_days(spark, log, {max(stored)}).agg(F.max("ts")).first()[0] if stored else None
        clock = spark.range(1).select("id", F.lit(latest).cast("timestamp_ntz").alias("latest"))
        write_changes(clock, f"{root}/clock", "id", batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(finish)
    return start(writer, available_now=available_now)


def judge_signups(signups: DataFrame, events: DataFrame) -> DataFrame:
    """Whether each signup's user made a purchase in the week after it, and their distinct events in that week.

    The week leaves out the signup's own moment and includes its end. An event id that comes again within a week is still
    going on. So the distinct events of a week are those begun by its end, less those over by its start, and no signup has
    to meet each of its user's events. Counts run within a user's day and are added up over the days, which spreads a
    busy user.
    """
    week = F.expr(f"interval {WEEK_DAYS * 24} hours")
    same_id = Window.partitionBy("user_id", "event_id").orderBy("ts")
    before, after = F.lag("ts").over(same_id), F.lead("ts").over(same_id)
    begins = before.isNull() | (F.col("ts") > before + week)
    ends = after.isNull() | (after > F.col("ts") + week)
    known = F.col("event_id").isNotNull()
    moments = events.select("user_id", "ts", (known & begins).cast("int").alias("begun"),
                            (known & ends).cast("int").alias("over"),
                            F.col("event_type").eqNullSafe("purchase").cast("int").alias("bought"))
    bounds = signups.select(*_SIGNUP, F.explode(F.array("signed_up_at", F.col("signed_up_at") + week)).alias("ts"))
    rows = moments.unionByName(bounds, allowMissingColumns=True).withColumn("day", F.to_date("ts"))

    counts = ("begun", "over", "bought")
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    today = rows.select(*_SIGNUP, "day", "ts", *[F.coalesce(F.sum(c).over(in_day), F.lit(0)).alias(c) for c in counts])
    days = rows.groupBy("user_id", "day").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "user_id", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_earlier") for c in counts])
    begun, over, bought = (F.col(c) + F.col(f"{c}_earlier") for c in counts)
    at_end = F.col("ts") > F.col("signed_up_at")
    return today.where("signed_up_at is not null").join(days, ["user_id", "day"]).groupBy(*_SIGNUP).agg(
        (F.sum(F.when(at_end, bought).otherwise(-bought)) > 0).alias("purchased"),
        F.sum(F.when(at_end, begun).otherwise(-over)).alias("other_events"))


def signups_without_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Signups whose week was over by the latest event that ``signups_stream`` has seen, with no purchase in it."""
    latest = current_rows(spark, f"{root}/clock", "id").first()["latest"]
    over = F.col("signed_up_at") + F.expr(f"interval {WEEK_DAYS * 24} hours") <= F.lit(latest).cast("timestamp_ntz")
    return current_rows(spark, f"{root}/signups", _SIGNUP).where(over & ~F.col("purchased")).drop("purchased")


def _around(days: set[dt.date], before: int, after: int) -> set[dt.date]:
    return {day + dt.timedelta(k) for day in days for k in range(-before, after + 1)}


def _days(spark: SparkSession, pattern: str) -> set[dt.date]:
    """The days of stored events whose folders match."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    parts = [part for f in found for part in f.getPath().toString().split("/") if part.startswith("day=")]
    return {dt.date.fromisoformat(part.removeprefix("day=")) for part in parts}


def _read_days(spark: SparkSession, log: str, days: set[dt.date]) -> DataFrame:
    return spark.read.option("basePath", log).parquet(*[f"{log}/day={day}" for day in sorted(days)])
