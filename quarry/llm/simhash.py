"""SimHash fingerprints, and the documents that small bit distances link.

Two 64-bit fingerprints that differ in at most three bits agree in at least five of their eight bytes, and so in at
least four of the first seven. An inverted index over every choice of four such bytes with their positions therefore
brings all such pairs together. Within a posting list the shared positional bytes of each pair are tallied, pairs with
fewer than five are dropped, and the others are verified bit by bit. Lists yield one link per fingerprint to its local
group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.linking import local_roots
from quarry.llm.storage import saved
from quarry.operators.components import component_roots

_BLOCK = 65_536
#: Lists longer than this look up all values within the distance instead of comparing each with each.
_LONG_LIST = 4_096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The bits set in over half of the shingles' XXH64 hashes (seed 42), A-Z lower-cased; 0 without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in spans), np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _BLOCK):
        block = hashes[k : k + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(documents: DataFrame, *, text: str = "text", output: str = "fingerprint",
                      shingle_words: int = 3) -> DataFrame:
    """Adds each row's fingerprint as a long. Missing, empty and blank texts have 0."""

    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn(output, computed(F.col(text)))


def _close(values: np.ndarray, a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Of the pairs, those that share enough positional bytes and then differ in at most ``bits`` bits."""
    differing = values[a] ^ values[b]
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    enough = shared >= 8 - bits
    enough[enough] = np.bitwise_count(differing[enough]) <= bits
    return enough


def _linked_pairs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, free: np.ndarray,
                  bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within each posting list that are within the distance. Lists are sorted by value."""
    short = sizes <= _LONG_LIST
    first = np.repeat(starts[short], sizes[short])
    place = np.arange(len(first)) - np.repeat(np.cumsum(sizes[short]) - sizes[short], sizes[short])
    left = np.repeat(sizes[short], sizes[short]) - place
    for step in range(1, int(sizes[short].max(initial=0))):
        going = left > step
        first, place, left = first[going], place[going], left[going]
        a = first + place
        linked = _close(values, a, a + step, bits)
        yield a[linked], a[linked] + step
    for start, size in zip(starts[~short], sizes[~short], strict=True):
        own = values[start : start + size]
        loose = [np.uint64(1 << k) for k in range(64) if int(free[start]) >> k & 1]
        for count in range(1, bits + 1):
            for flipped in combinations(loose, count):
                wanted = own ^ np.bitwise_or.reduce(flipped)
                at = np.minimum(np.searchsorted(own, wanted), size - 1)
                found = np.flatnonzero(own[at] == wanted)
                yield start + found, start + at[found]


def _posting_links(bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        mask = table["mask"].to_numpy().view(np.uint64)
        value = table["value"].to_numpy().view(np.uint64)
        order = np.lexsort((value, value & mask, mask))
        mask, value = mask[order], value[order]
        new = np.r_[True, (mask[1:] != mask[:-1]) | ((value & mask)[1:] != (value & mask)[:-1])]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(value)])
        several = sizes > 1
        roots = local_roots(len(value), _linked_pairs(value, starts[several], sizes[several], ~mask, bits))
        tied = np.flatnonzero(roots != np.arange(len(value)))
        a, b = value[tied].view(np.int64), value[roots[tied]].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct values of column ``fingerprint`` within ``max_bits`` (0 to 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    chosen = [sum(0xFF << 8 * k for k in four) for four in combinations(range(7), 4)]
    masks = F.array(*(F.lit(m) for m in chosen))
    posted = fingerprints.select(F.col("fingerprint").alias("value"), F.explode(masks).alias("mask"))
    return (posted.repartition(F.col("mask"), F.col("value").bitwiseAND(F.col("mask")))
            .mapInArrow(_posting_links(max_bits), "a long, b long").distinct())


def near_duplicate_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: its id, fingerprint (long) and component_id, the smallest id that links lead to.

    Documents without words have fingerprint 0 and are linked like any other. Repeated rows stay repeated. A missing
    id never names a group unless no member has one.
    """
    marked = with_fingerprints(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                               shingle_words=shingle_words).select("doc_id", "fingerprint")
    marked = saved(marked)
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(fingerprint_links(firsts, max_bits))
    placed = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    lookup = placed.join(named, "root").select("fingerprint", "component_id")
    return marked.join(lookup, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, **options) -> DataFrame:
    """The documents without those that a document with a smaller id is linked to; columns as they came.

    Rows that repeat a kept id stay; rows without an id are kept.
    """
    groups = near_duplicate_groups(documents, **options)
    name = options.get("doc_id", "doc_id")
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(name))
    return documents.join(dropped.distinct(), name, "left_anti")


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most three differing bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
