"""Near-duplicate vectors by products of int8 tiles.

Vectors are scaled to length 1 and rounded to 127 steps either way. What rounding took from a vector bounds how far any of
its products can be off, so the product of two tiles tells most pairs apart: surely similar, surely not, or too close to
the threshold to say. Only the last are computed again in full precision.

A group's vectors are dealt into blocks, and every pair of blocks is one piece of work. It returns one row per vector, with
its number of partners and one of the vectors that they connect it to, never the pairs themselves. Equal vectors are
compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.linking import local_roots
from quarry.llm.storage import saved
from quarry.operators.components import component_roots

_TILE = 1_024
#: Groups of more blocks than one are listed on every executor up to this number; beyond it they are joined.
_LISTED_GROUPS = 1_000_000


class Block:
    """Unit vectors in full precision and as int8 steps, with the step size and a limit of what rounding took."""

    def __init__(self, vectors: np.ndarray):
        scaled = vectors / np.abs(vectors).max(axis=1, initial=1e-300, keepdims=True)
        self.unit = scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
        self.step = np.abs(self.unit).max(axis=1, initial=0) / 127
        self.codes = np.rint(self.unit / self.step[:, None]).astype(np.int8)
        lost = self.unit - self.codes * self.step[:, None]
        self.error = np.sqrt(np.einsum("ij,ij->i", lost, lost))


def tile_links(a: Block, rows: slice, b: Block, columns: slice, threshold: float) -> np.ndarray:
    """Which vectors of two tiles have a cosine of at least ``threshold``, as a matrix."""
    # Whole numbers below 2^24 stay exact in single precision: 127 x 127 x dimensions, up to about 1,000 of them.
    kind = np.float32 if a.codes.shape[1] <= 1_000 else np.float64
    product = a.codes[rows].astype(kind) @ b.codes[columns].astype(kind).T
    product *= a.step[rows, None].astype(kind)
    product *= b.step[columns].astype(kind)
    # x.y = x'.y' + (x - x').y + x'.(y - y'), where |y| = 1 and |x'| <= 1 + |x - x'|; the last term covers rounding.
    slack = a.error[rows].max() + (1 + a.error[rows].max()) * b.error[columns] + 1e-5
    linked = product >= (threshold + slack).astype(kind)
    unsure = (product >= (threshold - slack).astype(kind)) & ~linked
    row, column = np.flatnonzero(unsure.any(axis=1)), np.flatnonzero(unsure.any(axis=0))
    if len(row):
        part = np.ix_(row, column)
        linked[part] |= unsure[part] & (a.unit[rows][row] @ b.unit[columns][column].T >= threshold)
    return linked


def block_links(a: Block, b: Block | None, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of one block, or between two; those of the second are numbered after the first's."""
    other, shift = (b, len(a.unit)) if b else (a, 0)
    for i in range(0, len(a.unit), _TILE):
        for j in range(0 if b else i, len(other.unit), _TILE):
            linked = tile_links(a, slice(i, i + _TILE), other, slice(j, j + _TILE), threshold)
            row, column = np.nonzero(np.triu(linked, 1) if not b and i == j else linked)
            if len(row):
                yield row + i, column + j + shift


def _compared(threshold: float):
    def compared(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        order = np.argsort(block, kind="stable")
        node, copies = table["node"].to_numpy()[order], table["copies"].to_numpy()[order]
        vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(node), -1)[order]
        first = int((block == table["low"][0].as_py()).sum())
        blocks = [Block(vectors[:first]), Block(vectors[first:]) if table["low"][0] != table["high"][0] else None]
        links = np.zeros(len(node), np.int64)

        def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for a, b in block_links(*blocks, threshold):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                yield a, b

        roots = local_roots(len(node), counted())
        held = np.flatnonzero(links)
        return pa.table({"node": node[held], "links": links[held], "root": node[roots[held]]})

    return compared


def _in_blocks(nodes: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Each vector once for every pair of blocks that its own is in, and the number of pairs of all groups."""
    group = ["label", "dimensions"]
    large = saved(nodes.groupBy(*group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")).where("blocks > 1"))
    listed, pairs = large.agg(F.count("*"), F.coalesce(F.sum(F.expr("blocks * (blocks + 1L) div 2")), F.lit(0))).first()
    sized = nodes.join(F.broadcast(large) if listed <= _LISTED_GROUPS else large, group, "left")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = sized.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return met.select(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "node", "copies", "vector"), pairs


def near_duplicate_vectors(rows: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                           threshold: float = 0.93, block_rows: int = 65_536) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    Rows are linked if their labels are equal and the cosine of their vectors is at least ``threshold``. n_links counts
    the other rows that one is linked to, component_id is the smallest id that links lead to, and a row is kept if that is
    its own. Links of a row without a label, or whose vector is missing, empty, zero or holds a missing or non-finite
    component, or has another number of components, don't exist: it has none and is kept. Repeated rows are linked to each
    other. A missing id names a group only if no member has one.

    Work grows with the square of a label's distinct vectors, in pieces of two blocks of about ``block_rows`` each.
    """
    x = F.col(vector)
    sound = (F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
             & F.col(label).isNotNull())
    # Two 64-bit hashes with different seeds stand for the vector wherever only its identity matters.
    keyed = rows.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.size(x).alias("dimensions"),
                        F.when(sound, F.xxhash64(x)).alias("key"), F.xxhash64(F.lit(1), x).alias("key2"), x.alias("vector"))
    same = ["label", "dimensions", "key", "key2"]
    distinct = keyed.where("key is not null").groupBy(*same).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    nodes = saved(distinct.withColumn("node", F.monotonically_increasing_id()))

    met, pairs = _in_blocks(nodes, block_rows)
    pieces = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(pairs, 100_000))
    work = ["label", "dimensions", "low", "high"]
    found = saved(met.repartition(pieces, *work).groupBy(*work).applyInArrow(
        _compared(threshold), "node long, links long, root long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = component_roots(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = nodes.drop("vector").join(links, "node", "left").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_vector = placed.join(named, "root").select(
        *same, "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    out = keyed.drop("vector").join(by_vector, same, "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of the same label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), threshold=0.93)
