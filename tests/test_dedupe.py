"""Copies are removed in as many tasks as a shuffle has, so that none holds a share that grows until memory ends."""

from quarry.operators.dedupe import distinct_by_key, distinct_rows_by
from quarry.plans.sales_analytics import _lines_by_order


def test_copies_are_removed_in_all_parts_of_a_shuffle(spark):
    lines = spark.range(2000).selectExpr("id % 1000 order_item_id", "id % 300 % 100 order_id", "id % 1000 % 7 product_id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for found in (distinct_by_key(lines, "order_item_id", ["product_id"]), distinct_rows_by(lines, "order_item_id"),
                  _lines_by_order(lines, "product_id")):
        assert found.rdd.getNumPartitions() == parts > 1
    assert distinct_by_key(lines, "order_item_id", ["product_id"]).count() == 1000
