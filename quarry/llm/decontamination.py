"""Benchmark decontamination: training text that repeats a run of words from a test item.

Both sides are cut into windows of words. Hashes of the test windows are broadcast and every document window is looked
up where the document is read, so only the hits are shuffled. Hits are then verified word by word. Everything runs on
built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import saved

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Hashes broadcast at once, about 100 MB; a larger benchmark takes one pass over the documents for each such block.
BROADCAST_HASHES = 4_000_000


def plain_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; none for a missing text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, window_words: int, *, item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Every distinct window of the items, with its hash and the sorted ids of the items that hold it.

    An item with fewer words than a window is one window; an item without words has none.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             plain_words(F.col(text)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window_words - 1), F.lit(1)))
    cut = items.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start"), window_words).alias("window"))
    return cut.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn(
        "hash", F.xxhash64("window"))


def contamination(documents: DataFrame, benchmark: DataFrame, *, window_words: int = 10, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document row: doc_id, text_hash, n_words, spans of hit words (start, end; from 0), item ids found.

    Missing, empty and wordless texts have no words and no hits, and an empty benchmark hits nothing. Repeated rows
    are reported once each; a missing document id is kept, a missing item id is the empty string.
    """
    windows = saved(benchmark_windows(benchmark, window_words, item_id=item_id, text=item_text))
    sizes = windows.groupBy(F.size("window").alias("n")).count().collect()  # at most window_words rows
    lengths = sorted((r["n"] for r in sizes), reverse=True) or [window_words]
    blocks = max(1, -(-sum(r["count"] for r in sizes) // BROADCAST_HASHES))

    texts = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                             plain_words(F.col(text)).alias("words"))
    # Start 0 stands for the document itself. Outer explosion keeps the words from being computed again for a filter.
    by_length = texts.select("*", F.explode_outer(F.array(*map(F.lit, lengths))).alias("length"))
    first = F.when(F.col("length") == lengths[0], 0).otherwise(1)
    last = F.size("words") - F.col("length") + 1
    starts = F.when(last >= first, F.sequence(first, last)).when(first == 0, F.array(F.lit(0)))
    placed = by_length.select("*", F.explode_outer(starts).alias("start")).where("start is not null")
    window = F.when(F.col("start") > 0, F.slice("words", F.greatest("start", F.lit(1)), F.col("length")))
    hashed = placed.withColumn("hash", F.when(F.col("start") > 0, F.xxhash64(window)))

    passes = []
    for block in range(blocks):
        hashes = windows.where(F.pmod("hash", F.lit(blocks)) == block).select("hash").distinct()
        looked_up = hashed.join(F.broadcast(hashes.withColumn("known", F.lit(True))), "hash", "left")
        passes.append(looked_up.where("known" if block else "known or start = 0").select(
            "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), "start", window.alias("window")))
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    found = saved(found)

    hits = found.where("start > 0").join(windows.select("window", "items"), "window")
    span = F.struct((F.col("start") - 1).alias("start"), (F.col("start") - 1 + F.size("window")).alias("end"))
    by_text = hits.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(span)).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    whole = found.where("start = 0").select("doc_id", "text_hash", "n_words").alias("d")
    same = F.expr("d.doc_id <=> h.doc_id and d.text_hash = h.text_hash")
    return whole.join(by_text.alias("h"), same, "left").select(
        "d.doc_id", "d.text_hash", "n_words",
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def hit_words(spans: Column) -> Column:
    """Number of words that sorted, possibly overlapping spans cover."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], state["reach"]), F.lit(0))
        return F.struct((state["total"] + fresh).alias("total"), F.greatest(state["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, add, lambda state: state["total"])


def decontaminate(documents: DataFrame, benchmark: DataFrame, *, remove: str = "documents", doc_id: str = "doc_id",
                  text: str = "text", **options) -> DataFrame:
    """The documents without contaminated ones, or with only the hit words and what follows them cut out ("spans")."""
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    found = contamination(documents, benchmark, doc_id=doc_id, text=text, **options).where("size(spans) > 0")
    own, value = documents.alias("d"), F.col(f"d.`{text}`")
    same = F.col(f"d.`{doc_id}`").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64(value) == F.col("h.text_hash"))
    if remove == "documents":
        return own.join(found.alias("h"), same, "left_anti")
    words = F.regexp_extract_all(value, F.lit(ANY_CASE_WORD), F.lit(0))
    between = F.split(value, ANY_CASE_WORD, -1)

    def kept(word: Column, i: Column) -> Column:
        hit = F.exists("h.spans", lambda s: (s["start"] <= i) & (i < s["end"]))
        return F.when(hit, "").otherwise(F.concat(word, F.element_at(between, i + 2)))

    cleaned = F.concat(F.element_at(between, 1), F.array_join(F.transform(words, kept), ""))
    left = F.when(F.col("h.spans").isNull(), value).otherwise(cleaned).alias(text)
    return own.join(found.distinct().alias("h"), same, "left").select(
        *[left if c == text else F.col(f"d.`{c}`") for c in documents.columns])


def run_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words inside ten-word runs shared with a test item, and the items concerned."""
    found = contamination(spark.read.parquet(f"{tables}/documents.parquet"),
                          spark.read.parquet(f"{tables}/benchmark.parquet"), window_words=10)
    return found.select("doc_id", "n_words", hit_words(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
