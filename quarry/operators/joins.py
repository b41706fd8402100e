"""Completed orders and their lines, and joins on keys that a few values dominate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import status_is
from quarry.operators.dedupe import distinct_by_key


def completed_orders(orders: DataFrame, columns: list[str] | tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Distinct completed orders, projected to ``columns``.

    The status filter runs before the de-duplication shuffle; copies of an order
    are identical, so filtering first changes nothing but the shuffle size.
    """
    cols = list(dict.fromkeys(["order_id", *columns]))
    return distinct_by_key(orders.filter(status_is("status", "completed")), "order_id", cols)


def completed_lines(order_items: DataFrame, orders: DataFrame, *, order_columns: tuple[str, ...] = (),
                    line_columns: tuple[str, ...] = ("product_id", "quantity", "unit_price")) -> DataFrame:
    """Distinct order lines of distinct completed orders.

    Lines join their order on ``order_id``. De-duplicating the lines on
    ``(order_id, order_item_id)`` after the join reuses the join's hash
    partitioning on ``order_id``, so the large line table is shuffled once.
    """
    lines = order_items.select("order_item_id", "order_id", *line_columns)
    done = completed_orders(orders, ["order_id", *order_columns])
    joined = lines.join(done, "order_id", "inner")
    return joined.dropDuplicates(["order_id", "order_item_id"])


def frequent_keys(rows: DataFrame, key: str, share: float = 0.01) -> list:
    """Values of ``key`` on at least ``share`` of all rows: no more than 1 / share of them.

    One column is read and counted with partial aggregation.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return [r[key] for r in counts.where(F.col("_n") >= total * F.lit(share)).collect() if r[key] is not None]


def join_spread(rows: DataFrame, reference: DataFrame, key: str, spread_by: str, frequent: list, how: str = "inner",
                pieces: int = 32) -> DataFrame:
    """Joins ``rows`` to ``reference`` on ``key``, dealing the rows of each frequent value out to several tasks.

    Such rows go to one of ``pieces`` by a hash of ``spread_by``, and the reference rows of those values are repeated
    once per piece. Other values are joined as usual. The result is that of the plain join.
    """
    if not frequent:
        return rows.join(reference, key, how)
    dealt = rows.withColumn("_piece", F.when(F.col(key).isin(frequent), F.pmod(F.hash(spread_by), F.lit(pieces)))
                            .otherwise(0))
    everywhere = F.when(F.col(key).isin(frequent), F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(reference.withColumn("_piece", F.explode(everywhere)), [key, "_piece"], how).drop("_piece")
