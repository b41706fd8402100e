"""CSV loading: declared types, per-file date formats, 0/1 flags, fail-fast, and replace-on-rerun."""

import os
import tempfile

import pytest
from pyspark.sql.types import StringType

from quarry.plans.loading import SALES_FILES, WORKFORCE_FILES, employees_with_default_status, load_csv_tables
from quarry.sources.csv import read_csv_table
from quarry.sources.schemas import spec

# Made-up review rows: a quoted comma, a quoted line break, a doubled quote, non-ASCII text and a NULL comment.
REVIEWS = (
    "review_id,employee_id,review_date,reviewer_id,performance_score,goals_met,promotion_ready,comments\r\n"
    '1,10,3/7/2021,11,4.5,1,0,"Good, steady"\r\n'
    '2,10,12/31/2021,11,3,0,1,"Line one\nline two"\r\n'
    '3,12,1/2/2022,11,2.25,1,1,"Said ""hi"" — café"\r\n'
    "4,12,1/3/2022,11,5,0,0,\r\n"
)


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(d, "file.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_reviews_read_with_types_dates_flags_and_multiline_text(spark):
    df = read_csv_table(spark, _write(REVIEWS), spec("hr_performance_reviews"), date_format="M/d/yyyy")
    rows = {r["review_id"]: r for r in df.collect()}
    assert str(rows[1]["review_date"]) == "2021-03-07" and rows[1]["goals_met"] is True
    assert rows[1]["promotion_ready"] is False and str(rows[3]["performance_score"]) == "2.25"
    assert rows[1]["comments"] == "Good, steady"
    assert rows[2]["comments"] == "Line one\nline two"
    assert rows[3]["comments"] == 'Said "hi" — café'
    assert rows[4]["comments"] is None
    assert df.schema["goals_met"].dataType.typeName() == "boolean"


def test_malformed_rows_fail_instead_of_nulling(spark):
    bad_date = REVIEWS + "5,12,not a date,11,4,1,1,x\r\n"
    with pytest.raises(Exception):
        read_csv_table(spark, _write(bad_date), spec("hr_performance_reviews"), date_format="M/d/yyyy").collect()
    bad_flag = REVIEWS + "6,12,1/4/2022,11,4,2,1,x\r\n"
    with pytest.raises(Exception):
        read_csv_table(spark, _write(bad_flag), spec("hr_performance_reviews"), date_format="M/d/yyyy").collect()
    wrong_header = REVIEWS.replace("reviewer_id", "reviewer")
    with pytest.raises(Exception):
        read_csv_table(spark, _write(wrong_header), spec("hr_performance_reviews"), date_format="M/d/yyyy").collect()


def test_rerun_replaces_tables_without_doubling(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {"performance_reviews": _write(REVIEWS)}
    specs = {"performance_reviews": "hr_performance_reviews"}
    fmt = {"performance_reviews": "M/d/yyyy"}
    first = load_csv_tables(spark, files, specs, "loadtest", location, fmt).collect()
    second = load_csv_tables(spark, files, specs, "loadtest", location, fmt).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in second] == [("performance_reviews", 4)]
    assert spark.table("loadtest.performance_reviews").count() == 4


def test_status_default_applies_only_when_the_column_is_missing(spark):
    cols = "employee_id bigint, first_name string, status string"
    present = spark.createDataFrame([(1, "A", None), (2, "B", "Terminated")], cols)
    missing = present.drop("status")
    full = [f for f, _ in spec("hr_employees").columns]
    got_missing = employees_with_default_status(_pad(missing, full)).collect()
    got_present = employees_with_default_status(_pad(present, full)).collect()
    assert [r["status"] for r in got_missing] == ["Active", "Active"]
    assert [r["status"] for r in got_present] == [None, "Terminated"]
    assert list(got_missing[0].asDict()) == full


def _pad(df, full):
    from pyspark.sql import functions as F

    for c in full:
        if c not in df.columns and c != "status":
            df = df.withColumn(c, F.lit(None))
    return df


def test_text_of_every_table_keeps_its_line_breaks(spark):
    files = SALES_FILES | WORKFORCE_FILES
    paths, texts = {}, 0
    for name, source in files.items():
        table = spec(source)
        strings = [isinstance(kind, StringType) for _, kind in table.columns]
        row = ",".join('"first\r\nsecond\n"' if text else "" for text in strings)
        paths[name] = _write(f"{','.join(table.names)}\n{row}\n")
        texts += sum(strings)
    load_csv_tables(spark, paths, files, "linebreaks", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stored = [value for name in files for value in spark.table(f"linebreaks.{name}").first() if value is not None]
    assert stored == ["first\r\nsecond\n"] * texts and texts == 19


def test_order_lines_are_read_by_several_tasks(spark):
    header = ",".join(spec("ec_order_items").names)
    path = _write(header + "\n" + "\n".join(f"{k},1,2,3,4.50" for k in range(200_000)) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        lines = read_csv_table(spark, path, spec("ec_order_items"), multiline=False)
        assert lines.rdd.getNumPartitions() > 1 and lines.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
