"""Packed (date, id) and (date, score) keys keep the order of the pair and unpack exactly."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.keys import date_id_key, date_score_key, key_date, key_id, key_score

D = dt.date


def test_date_id_key_orders_like_the_pair_and_round_trips(spark):
    rows = [(D(1969, 12, 31), 5), (D(1970, 1, 1), -(2 ** 63)), (D(1970, 1, 1), 2 ** 63 - 1),
            (D(2024, 2, 29), -7), (D(2024, 2, 29), 0), (D(1900, 1, 1), 1), (D(2099, 12, 31), -1)]
    df = spark.createDataFrame(rows, "d date, i bigint")
    got = df.select("d", "i", date_id_key("d", "i").alias("k")).collect()
    by_key = [(r.d, r.i) for r in sorted(got, key=lambda r: r.k)]
    assert by_key == sorted(rows)
    back = df.select(key_date(date_id_key("d", "i")).alias("d"), key_id(date_id_key("d", "i")).alias("i"))
    assert sorted((r.d, r.i) for r in back.collect()) == sorted(rows)


def test_date_id_key_min_per_group_picks_earliest_then_lowest_id(spark):
    rows = [(1, D(2020, 5, 1), 30), (1, D(2020, 5, 1), 10), (1, D(2021, 1, 1), 1), (2, D(2019, 1, 1), 99),
            (2, None, 1), (3, D(2022, 3, 3), None)]
    df = spark.createDataFrame(rows, "g int, d date, i bigint")
    got = {r.g: r.i for r in df.groupBy("g").agg(key_id(F.min(date_id_key("d", "i"))).alias("i")).collect()}
    assert got == {1: 10, 2: 99, 3: None}


def test_date_score_key_latest_date_wins_even_without_a_score(spark):
    rows = [(1, D(2021, 1, 1), Decimal("4.50")), (1, D(2022, 6, 1), Decimal("2.10")),
            (1, D(2022, 6, 1), Decimal("3.20")),
            (2, D(2020, 1, 1), Decimal("5.00")), (2, D(2023, 1, 1), None),
            (3, D(2023, 1, 1), None), (3, D(2023, 1, 1), Decimal("-1.25")),
            (4, D(1950, 7, 7), Decimal("9.99")), (4, D(1950, 7, 7), Decimal("-9.99"))]
    df = spark.createDataFrame(rows, "g int, d date, s decimal(3,2)")
    got = {r.g: r.s for r in df.groupBy("g").agg(key_score(F.max(date_score_key("d", "s"))).alias("s")).collect()}
    assert got == {1: Decimal("3.20"), 2: None, 3: Decimal("-1.25"), 4: Decimal("9.99")}
