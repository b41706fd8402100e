"""Visits and signups on small made-up events, read back after every batch."""

import datetime as dt
import tempfile

from quarry.streaming import events
from tests.builders import table


def _at(minutes=0, days=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=days, minutes=minutes)


def _arrivals(spark, run, read):
    """A function that lets (event id, user, time, type) rows arrive and returns the job's result after them."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def arrive(name, rows):
        names = ("event_id", "user_id", "ts", "event_type")
        table(spark, "events", [dict(zip(names, r, strict=True)) for r in rows]).coalesce(1).write.parquet(f"{work}/in/{name}")
        run(spark, f"{work}/in/*", f"{work}/out", f"{work}/progress")
        return sorted(map(tuple, read(spark, f"{work}/out").collect()))

    return arrive


def test_late_events_join_visits(spark):
    arrive = _arrivals(spark, events.visits_stream, events.current_visits)
    first = [(1, 1, _at(0), "x"), (2, 1, _at(29), "x"), (3, 1, _at(59), "x"), (3, 1, _at(59), "x"), (4, 2, _at(10), None),
             (5, None, _at(1), "x"), (6, 1, None, "x"), (None, 3, _at(5), "x")]
    others = [(2, _at(10), _at(10), 1), (3, _at(5), _at(5), 0)]
    assert arrive("a", first) == [(1, _at(0), _at(29), 2), (1, _at(59), _at(59), 1), *others]  # 30 minutes end a visit
    assert arrive("b", [(1, 1, _at(40), "x"), (2, 1, _at(29), "x")]) == [(1, _at(0), _at(59), 3), *others]  # an id counts once
    assert arrive("c", [(9, 1, _at(-29), "x"), (9, 1, _at(300), "x")]) == [
        (1, _at(-29), _at(59), 4), (1, _at(300), _at(300), 1), *others]


def test_signups_are_judged_when_their_week_is_over(spark):
    arrive = _arrivals(spark, events.signups_stream, events.signups_without_purchase)
    week = 7
    first = [(1, 1, _at(0), "signup"), (1, 1, _at(0), "signup"), (2, 2, _at(0), "signup"), (3, 2, _at(0, week), "purchase"),
             (4, 3, _at(1), "signup"), (5, 3, _at(1), "purchase"), (6, 1, _at(0, 3), None), (6, 1, _at(0, 4), "view"),
             (7, None, _at(0, 30), "view"), (8, 1, None, "purchase")]
    assert arrive("a", first) == [(1, _at(0), 1)]  # user 3's week ends a minute later
    assert arrive("b", [(9, None, _at(), "view")]) == [(1, _at(0), 1)]
    assert arrive("c", [(10, 9, _at(1, week), "view")]) == [(1, _at(0), 1), (3, _at(1), 0)]  # a purchase at its own time isn't after it
    assert arrive("d", [(11, 1, _at(5), "purchase"), (12, 3, _at(9, 2), "view"), (13, 4, _at(-5), "signup")]) == [
        (3, _at(1), 1), (4, _at(-5), 0)]  # a late purchase takes a report back


def test_a_busy_week_is_counted_without_pairing_its_events(spark):
    # Made up: a user signs up every 5 seconds for six days, which makes five billion pairs of a signup and a later event.
    log = spark.range(100_000).selectExpr("1L user_id", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id * 5) ts",
                                          "id event_id", "'signup' event_type")
    judged = events.judge_signups(log.selectExpr("user_id", "ts signed_up_at"), log)
    wrong = judged.join(log, judged.signed_up_at == log.ts).where("purchased or other_events <> 99999 - event_id")
    assert judged.count() == 100_000 and wrong.isEmpty()


def test_event_ids_that_come_again_count_once_a_week(spark):
    rows = [(k % 3, 1 + k % 2, _at(k * k * 7 % 40_000), "signup" if k % 4 else "purchase" if k % 40 == 0 else None) for k in range(120)]
    rows += [(5, 1, _at(100), "signup"), (5, 1, _at(100, 7), "view"), (5, 1, _at(100, 14), "view"), (5, 1, _at(101, 21), "view")]
    log = table(spark, "events", [dict(zip(("event_id", "user_id", "ts", "event_type"), r, strict=True)) for r in rows])
    signups = {(user, ts) for _, user, ts, kind in rows if kind == "signup"}
    judged = events.judge_signups(spark.createDataFrame(sorted(signups), "user_id long, signed_up_at timestamp_ntz"), log)
    expected = set()
    for user, ts in signups:
        week = [(i, kind) for i, u, at, kind in rows if u == user and ts < at <= ts + dt.timedelta(days=7)]
        expected.add((user, ts, any(kind == "purchase" for _, kind in week), len({i for i, _ in week})))
    assert {tuple(r) for r in judged.collect()} == expected
