"""A quality score from an additive model with pairwise interactions.

Shallow trees are boosted in turn on one text statistic at a time, then on the pairs of statistics that explain most of
what is left. Their sums are lookup tables, so scoring a text is a few bin lookups and additions, and each table can be
read as that statistic's effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATISTICS = ("log_words", "word_length", "upper_share", "symbols_per_word", "exclamations_per_word", "bars_per_word",
              "digit_share", "stops_per_word", "lines_per_word", "repeats_per_word", "vocabulary", "top_word_run")
_SHRINK = 5.0


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS for one whole text; all 0 without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n = len(words)
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = byte[65:91].sum(), byte[97:123].sum()
    repeats = list(map(eq, words, words[1:]))
    run = longest = 0
    if any(repeats):
        for same in repeats:
            run = run + 1 if same else 0
            longest = max(longest, run)
    return (
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        upper / (upper + lower + _SHRINK),
        byte[list(b"#$%&*<>")].sum() / n,
        byte[33] / n,
        byte[124] / n,
        byte[48:58].sum() / len(data),
        byte[46] / n,
        byte[10] / n,
        sum(repeats) / n,
        float(np.log1p(len(set(words))) / np.log1p(n)),
        float(longest),
    )


@dataclass
class AdditiveModel:
    """Lookup tables over binned statistics; their sum is the log-odds of label 1."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.intercept)
        for column, edges, table in zip(values.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, column, "right")]
        bins = _binned(values, self.pair_edges) if self.pairs else []
        for i, j, table in self.pairs:
            total += table[bins[i], bins[j]]
        return _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Inner limits of about equally filled bins; a value that many rows share has a bin of its own."""
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:], method="higher"))


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, "right") for column, e in zip(values.T, edges, strict=True)]


def _tree(pull: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 5.0) -> np.ndarray:
    """Leaf values, per cell, of the tree of at most ``depth`` splits from root to leaf that fits the sums best."""
    leaf = np.full(pull.shape, pull.sum() / (weight.sum() + ridge))
    if not depth:
        return leaf
    best, where = pull.sum() ** 2 / (weight.sum() + ridge) + 1e-9, None
    for axis in range(pull.ndim):
        others = tuple(a for a in range(pull.ndim) if a != axis)
        g, h = np.cumsum(pull.sum(axis=others)), np.cumsum(weight.sum(axis=others))
        gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge)
        if len(gain) and gain.max() > best:
            best, where = gain.max(), (axis, int(gain.argmax()) + 1)
    if where:
        parts = zip(np.split(pull, [where[1]], where[0]), np.split(weight, [where[1]], where[0]), strict=True)
        leaf = np.concatenate([_tree(g, h, depth - 1, ridge) for g, h in parts], where[0])
    return leaf


def fit_additive_model(values: np.ndarray, labels: np.ndarray, *, rounds: int = 120, pair_rounds: int = 100,
                       pairs: int = 6, rate: float = 0.15, depth: int = 2, bins: int = 48,
                       pair_bins: int = 16) -> AdditiveModel:
    """Fits the tables to labels 0 and 1. Without rows, every score is 0.5."""
    width = values.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    if not len(labels):
        return AdditiveModel(0.0, [np.empty(0)] * width, [np.zeros(1)] * width, [], [])
    edges, pair_edges = ([_edges(column, n) for column in values.T] for n in (bins, pair_bins))
    own, coarse = _binned(values, edges), _binned(values, pair_edges)
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(labels), start)

    def sums(cells: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = _sigmoid(total)
        return tuple(np.bincount(cells, w, int(np.prod(shape))).reshape(shape) for w in (labels - p, p * (1 - p)))

    for _ in range(rounds):
        for cells, table in zip(own, tables, strict=True):
            step = rate * _tree(*sums(cells, table.shape), depth)
            table += step
            total += step[cells]

    grids = {}
    for i, j in combinations(range(width), 2):
        shape = (len(pair_edges[i]) + 1, len(pair_edges[j]) + 1)
        cells = coarse[i] * shape[1] + coarse[j]
        pull, weight = sums(cells, shape)
        step = _tree(pull, weight, depth)
        grids[i, j] = float((step * pull - step**2 * weight / 2).sum()), cells, np.zeros(shape)
    chosen = sorted(grids, key=lambda pair: -grids[pair][0])[:pairs]
    for _ in range(pair_rounds):
        for pair in chosen:
            _, cells, table = grids[pair]
            step = rate * _tree(*sums(cells, table.shape), depth)
            table += step
            total += step.ravel()[cells]
    return AdditiveModel(start, edges, tables, pair_edges, [(*pair, grids[pair][2]) for pair in chosen])


def learn_quality(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Fits the model to at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without an id or label are passed over.
    """
    rows = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label")).dropna()
    chosen = rows.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    own = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    table = own.join(F.broadcast(chosen), "_id").select("_id", "_label", measured("_text").alias("_values")).toPandas()
    values = np.array(table["_values"].tolist(), float).reshape(-1, len(STATISTICS))
    order = np.lexsort((*values.T, table["_id"]))  # the same model whatever order the rows came in
    return fit_additive_model(values[order], table["_label"].to_numpy()[order])


def with_quality(documents: DataFrame, model: AdditiveModel, *, text: str = "text", output: str = "score") -> DataFrame:
    """Adds the chance, 0 to 1, that each whole text is of label 1. Missing and empty texts get one and the same."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        values = np.array([text_statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))
        return pd.Series(model.score(values))

    return documents.withColumn(output, scored(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def run_quality(spark: SparkSession, tables: str, *, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out quarter."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    scored = with_quality(documents, learn_quality(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
