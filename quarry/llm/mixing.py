"""Mixing sources to target weights.

Each source's share of all tokens is raised to a common exponent and normalised. The exponent is found by bisection: the
largest one, closest to the natural mix, whose weights reach a target entropy and repeat no source too often. A source's
documents are dealt into blocks in random order; it contributes whole passes over them and one partial pass that ends
where its budget of tokens does. The tokens of every document are counted, unless a column has them.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import saved
from quarry.llm.token_counts import with_token_counts

#: Sources that weights are computed for at once, on the driver; more raise an error.
MAX_SOURCES = 100_000
_SLICES = 1024


def tempered(shares: dict, exponent: float) -> dict:
    """The shares raised to the exponent and normalised; sources without tokens have weight 0."""
    powers = {s: v**exponent if v > 0 else 0.0 for s, v in shares.items()}
    total = sum(powers.values()) or 1.0
    return {s: p / total for s, p in powers.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def mixing_weights(tokens: dict, *, target_entropy: float = 0.95, max_repeats: float = 4.0,
                   budget: float | None = None) -> dict:
    """Weights per source for the given token counts.

    ``target_entropy`` is a share of the greatest possible entropy, that of equal weights. With exponent 1 sources keep
    their natural shares; smaller ones flatten them. The exponent is the largest that reaches the entropy, or, where
    that would repeat a source more than ``max_repeats`` times within the budget, the smallest that doesn't.
    """
    total = sum(tokens.values())
    budget = total if budget is None else budget
    filled = {s: n / total for s, n in tokens.items() if n > 0} if total else {}

    def even_enough(exponent: float) -> bool:
        return entropy(tempered(filled, exponent)) >= target_entropy * math.log(max(len(filled), 1))

    def repeats_little(exponent: float) -> bool:
        weights = tempered(filled, exponent)
        return all(weights[s] * budget <= max_repeats * tokens[s] * (1 + 1e-9) for s in filled)

    exponent = 1.0 if even_enough(1.0) else _bisect(even_enough, 0.0, 1.0)
    if not repeats_little(exponent):
        if not repeats_little(1.0):
            raise ValueError("the budget repeats the whole corpus more than max_repeats times")
        exponent = _bisect(repeats_little, 1.0, exponent)
    return {s: 0.0 for s in tokens} | tempered(filled, exponent)


def _bisect(holds, good: float, bad: float) -> float:
    """The exponent nearest to ``bad`` for which the condition holds."""
    for _ in range(60):
        middle = (good + bad) / 2
        good, bad = (middle, bad) if holds(middle) else (good, middle)
    return good


def source_counts(rows: DataFrame, *values: Column) -> list:
    """One row per source; an error beyond MAX_SOURCES of them."""
    counts = rows.groupBy("_source").agg(*values).limit(MAX_SOURCES + 1).collect()
    if len(counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    return counts


def tokens_per_byte(documents: DataFrame, tokenizer_path: str, *, text: str = "text", source: str = "source") -> dict:
    """Tokens per UTF-8 byte of each source, over all of its documents; 0 for a source whose texts are all empty."""
    own = documents.select(F.col(source).alias("_source"), F.col(text).alias("_text"))
    counted = with_token_counts(own, tokenizer_path, text="_text", output="_tokens")
    found = source_counts(counted, F.sum("_tokens").alias("n"), F.sum(F.octet_length("_text")).alias("bytes"))
    return {r["_source"]: r["n"] / r["bytes"] if r["bytes"] else 0.0 for r in found}


def _draw(*key: Column, seed: int, epoch: Column | int = 0) -> Column:
    """A uniform number in [0, 1) for each document, which ``key`` tells from others, and each pass."""
    epoch = F.lit(epoch) if isinstance(epoch, int) else epoch
    bits = F.shiftrightunsigned(F.xxhash64(*key[:-1], F.xxhash64(key[-1]), epoch.cast("int"), F.lit(seed)), 11)
    return bits / F.lit(float(2**53))


def mix_sources(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                tokens: str | None = None, tokenizer_path: str | None = None, budget: int | None = None,
                target_entropy: float = 0.95, max_repeats: float = 4.0, block_tokens: int = 50_000_000,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: the columns of ``documents`` and epoch, block and block_order, which are replaced if present.

    Tokens are read from the column ``tokens`` or counted with the vocabulary at ``tokenizer_path``, which is
    word_bpe_49k.json in the folder TOKENIZER_DIR unless given. The budget is the corpus's own number of tokens unless
    given; each source misses its part of it by less than one document. A document appears once in every pass that takes
    it. Blocks hold about ``block_tokens`` each and have the target mix; reading them in order, sorted by block_order
    within, is the training order. Rows that repeat are drawn together; rows without a source are a source of their own;
    texts without tokens come along in whole passes and, like others, in the partial one up to its cut.
    """
    spark = documents.sparkSession
    draw = _draw(F.col(doc_id), F.col(text), seed=seed).alias("_draw")
    if tokens:
        keys = documents.select(F.col(source).alias("_source"), F.coalesce(
            F.col(tokens).cast("long"), F.lit(0)).alias("_tokens"), draw)
    else:
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        texts = documents.select(F.col(source).alias("_source"), F.col(text).alias("_text"), draw)
        keys = with_token_counts(texts, path, text="_text", output="_tokens").select("_source", "_tokens", "_draw")
    keys = saved(keys.withColumn("_slice", F.floor(F.col("_draw") * _SLICES).cast("int")))
    slices = saved(keys.groupBy("_source", "_slice").agg(F.sum("_tokens").alias("_tokens")))
    sizes = {r["_source"]: r["n"] for r in source_counts(slices, F.sum("_tokens").alias("n"))}
    budget = sum(sizes.values()) if budget is None else budget
    weights = mixing_weights(sizes, target_entropy=target_entropy, max_repeats=max_repeats, budget=budget)

    passes = {s: weights[s] * budget / n if n else 1.0 for s, n in sizes.items()}
    plan = [(s, int(p), (p - int(p)) * sizes[s]) for s, p in passes.items()]
    planned = F.broadcast(spark.createDataFrame(
        plan, f"_source {dict(keys.dtypes)['_source']}, _whole int, _part double"))  # at most MAX_SOURCES rows
    cuts = F.broadcast(_cuts(keys, slices, planned))  # as many rows

    # The documents' own columns travel as one, so that none of their names can clash with those used here.
    row = F.struct(*[c for c in documents.columns if c not in ("epoch", "block", "block_order")]).alias("_row")
    own = documents.select(row, F.col(source).alias("_mixed"))
    key = F.col("_row")[doc_id], F.col("_row")[text]
    copies = F.col("_whole") + (_draw(*key, seed=seed) < F.col("_cut")).cast("int")
    epochs = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    drawn = own.join(cuts, F.col("_mixed").eqNullSafe(F.col("_source"))).select("_row", F.explode(epochs).alias("epoch"))
    blocks = max(1, round(budget / block_tokens))
    place = _draw(*key, seed=seed + 1, epoch=F.col("epoch")) * blocks
    return drawn.select("_row.*", "epoch", F.floor(place).cast("int").alias("block"), (place % 1).alias("block_order"))


def _cuts(keys: DataFrame, slices: DataFrame, planned: DataFrame) -> DataFrame:
    """Per source the draw below which the partial pass takes documents, found slice first, then document."""
    same = "s._source <=> p._source"
    before = F.sum("_tokens").over(Window.partitionBy("s._source").orderBy("_slice")) - F.col("_tokens")
    reached = slices.alias("s").join(planned.alias("p"), F.expr(same)).select(
        "s._source", "_slice", "_whole", "_part", "_tokens", before.alias("_before"))
    last = reached.where("_before <= _part and _part < _before + _tokens").select(
        "_source", "_slice", F.col("_part") - F.col("_before")).toDF("_source", "_slice", "_left")
    inside = keys.alias("k").join(F.broadcast(last).alias("l"), F.expr(
        "k._source <=> l._source and k._slice = l._slice")).select("k._source", "_draw", "_tokens", "_left")
    running = F.sum("_tokens").over(Window.partitionBy("_source").orderBy("_draw", "_tokens"))
    cut = inside.withColumn("_sum", running).where("_sum > _left").groupBy("_source").agg(F.min("_draw").alias("_cut"))
    return planned.alias("p").join(cut.alias("s"), F.expr(same), "left").select(
        "p._source", "_whole", F.coalesce("_cut", F.lit(0.0)).alias("_cut"))


def run_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Training order of the corpus with sources evened out to 95 % of the greatest entropy, at most four passes."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = mix_sources(documents, target_entropy=0.95, max_repeats=4.0)
    return mixed.select("doc_id", "source", "epoch", "block", "block_order")
