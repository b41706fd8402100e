"""Quality rules with robust multivariate outliers.

Fixed rules reject very short and very repetitive texts. For the rest, each language and source has its own estimate of
what is usual: the minimum covariance determinant of a few transformed text statistics. Starting from medians and
quartiles, every step keeps the three quarters of a group's documents that lie nearest and estimates centre and
covariance from them again, until no group's determinant falls. A document is rejected if its Mahalanobis distance is
large.

A few documents tell little about their group's covariance. So the common covariance of documents around their own
group's median is weighted in as if it came from a fixed number of further documents: it steadies small groups and hardly
moves large ones. Centres are always a group's own.

A step sends one row of sums per group and distance bin, so a group may hold any share of the corpus.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.llm.storage import saved
from quarry.llm.words import WordHashes, covered, spaced_words, window_hashes

_WINDOW = 8
_BLANKS = " \t\n\r\v\f"
_HASHES = WordHashes()

#: Transformed statistics and the smallest spread assumed for each: most documents share a value of 0 in some.
STATISTICS = {"word_length": 0.05, "symbols": 0.15, "upper_case": 0.05, "repeated_words": 0.1, "repeated_lines": 0.1}
_WIDTH = len(STATISTICS)
_PAIRS = list(combinations_with_replacement(range(_WIDTH), 2))
_FLOOR = np.diag(np.array(list(STATISTICS.values())) ** 2)
_KEPT_SHARE = 0.75
#: Covariance of a normal distribution in five dimensions over that of its nearest three quarters.
_CONSISTENCY = 1.42
_MIN_FALL = 0.01
#: Documents that the common covariance counts for in each group's own.
_COMMON_WEIGHT = 50
#: Parts that a group's documents are dealt into when they meet their estimate, so that no task gets a whole large group.
#: A group too small to load a task stays in one part, which saves copies of its estimate. Results don't depend on either.
_PARTS = 64
_DEALT_FROM = 200


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier one, words in 8-word runs found twice or more."""
    words = spaced_words(text)
    if not words:
        return 0, 0, sum(map((text or "").count, "#*$%&|<>")), 0, 0
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    hashes = window_hashes(_HASHES.of(words), _WINDOW)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[which] > 1)
    return (len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), int(covered(twice, _WINDOW, len(words)).sum()) if len(twice) else 0)


def _transformed(text: str | None, counts: tuple[int, int, int, int, int]) -> list[float]:
    """The values of STATISTICS. Added counts keep short texts, whose shares vary more, near the usual values."""
    n, chars, symbols, lines, repeats = counts
    upper = sum(map(str.isupper, text)) if text else 0
    return [float(np.log((chars + 500) / (n + 100))), float(np.log1p(20 * symbols / (n + 20))),
            float(np.sqrt(upper / (chars + 100))), float(np.sqrt(repeats / (n + 100))),
            float(np.sqrt(lines / (n / 20 + 5)))]


def _with_counts(documents: DataFrame, text: str) -> DataFrame:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", x array<double>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counts = [base_counts(t) for t in texts]
        table = pd.DataFrame(counts, columns=names)
        table["x"] = [_transformed(t, c) for t, c in zip(texts, counts, strict=True)]
        return table

    return documents.withColumn("_c", counted(F.col(text))).select("doc_id", "lang", "source", "_c.*")


def _distance(x: str = "x") -> Column:
    """Squared Mahalanobis distance, from the columns centre and precision."""
    off = [F.col(x)[i] - F.col("centre")[i] for i in range(_WIDTH)]
    terms = [off[i] * off[j] * F.col("precision")[k] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)]
    return F.greatest(sum(terms[1:], terms[0]), F.lit(0.0))


def _matrix(packed: list[float]) -> np.ndarray:
    full = np.zeros((_WIDTH, _WIDTH))
    for (i, j), value in zip(_PAIRS, packed, strict=True):
        full[i, j] = full[j, i] = value
    return full


def _estimate_rows(sums: pd.DataFrame, common: np.ndarray | None) -> pd.DataFrame:
    """Centre, packed precision matrix and log determinant from counts, sums and sums of products."""
    rows = []
    for n, size, first, second in zip(sums["n"], sums["size"], sums["first"], sums["second"], strict=True):
        centre = np.asarray(first, float) / n
        spread = _CONSISTENCY * (_matrix(second) / n - np.outer(centre, centre))
        if common is not None:
            spread = (size * spread + _COMMON_WEIGHT * common) / (size + _COMMON_WEIGHT)
        spread += _FLOOR
        inverse = np.linalg.inv(spread)
        rows.append((centre.tolist(), [inverse[i, j] for i, j in _PAIRS], float(np.linalg.slogdet(spread)[1])))
    return pd.DataFrame(rows, columns=["centre", "precision", "log_det"])


_ESTIMATE = "centre array<double>, precision array<double>, log_det double"


def _with_estimates(points: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return points.drop("parts").join(estimates.select("*", part.alias("part")), ["group", "part"], how)


def _first_estimates(points: DataFrame, common: np.ndarray | None) -> DataFrame:
    """Medians, and spreads from quartiles; values are rounded so that a group has a bounded number of them."""
    quartiles = [F.percentile(F.round(F.col("x")[i], 3), F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(f"q{i}")
                 for i in range(_WIDTH)]
    spreads = [((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 for i in range(_WIDTH)]
    if common is not None:
        spreads = [(F.col("size") * s + float(_COMMON_WEIGHT * common[i, i])) / (F.col("size") + _COMMON_WEIGHT)
                   for i, s in enumerate(spreads)]
    precision = [1 / (spreads[i] + float(_FLOOR[i, i])) if i == j else F.lit(0.0) for i, j in _PAIRS]
    return points.groupBy("group").agg(F.max("parts").alias("parts"), F.count("*").alias("size"), *quartiles).select(
        "group", "parts", "size", F.array(*(F.col(f"q{i}")[1] for i in range(_WIDTH))).alias("centre"),
        F.array(*precision).alias("precision"), F.lit(float("inf")).alias("log_det"))


def _concentrated(points: DataFrame, estimates: DataFrame, common: np.ndarray | None) -> DataFrame:
    """New estimates from the nearest documents of each group, whole distance bins at a time."""

    @F.pandas_udf(_ESTIMATE)
    def estimated(n: pd.Series, size: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        return _estimate_rows(pd.DataFrame({"n": n, "size": size, "first": first, "second": second}), common)

    near = F.floor(8 * F.log2(_distance() + 1e-3))
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(_WIDTH)]
    sums += [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{k}") for k, (i, j) in enumerate(_PAIRS)]
    bins = _with_estimates(points, estimates).groupBy("group", near.alias("bin")).agg(F.count("*").alias("n"), *sums)
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
    kept = bins.withColumn("_before", before).withColumn("_all", F.sum("n").over(group)).where(
        F.col("_before") < F.greatest(F.lit(1), F.floor(_KEPT_SHARE * F.col("_all"))))
    names = ["n", *(f"s{i}" for i in range(_WIDTH)), *(f"p{k}" for k in range(len(_PAIRS)))]
    total = kept.groupBy("group").agg(F.max("_all").alias("size"), *(F.sum(c).alias(c) for c in names))
    first, second = F.array(*names[1 : _WIDTH + 1]), F.array(*names[_WIDTH + 1 :])
    return total.select("group", estimated(F.col("n"), F.col("size"), first, second).alias("e")).select("group", "e.*")


def robust_estimates(points: DataFrame, common: np.ndarray | None = None) -> DataFrame:
    """Columns group, parts, size, centre, precision, log_det from points (group, parts, part, x).

    A group's points are dealt out at random into its number of parts. A common covariance is weighted into each group's.

    A group takes a new estimate only if its determinant falls by at least one per cent, and determinants have a lower
    bound, so the steps end.
    """
    best = saved(_first_estimates(points, common))
    while True:
        new = _concentrated(points, best, common).alias("n")
        falls = F.col("n.log_det") < F.col("b.log_det") - _MIN_FALL
        pick = [F.when(falls, F.col(f"n.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in ("centre", "precision", "log_det")]
        best = saved(best.alias("b").join(new, "group").select("group", "parts", "size", *pick, falls.alias("fell")))
        if best.where("fell").isEmpty():
            return best.drop("fell")


def common_covariance(points: DataFrame) -> np.ndarray:
    """Robust covariance of all points around their own group's median; 0 if no group has two points."""
    off = _with_estimates(points, _first_estimates(points, None).where("size > 1"))
    # A median lies nearer to its own few points than the true centre does.
    wider = F.sqrt(F.col("size") / (F.col("size") - 1))
    moved = saved(off.select(F.lit("all").alias("group"), F.lit(_PARTS).cast("long").alias("parts"),
                             (F.monotonically_increasing_id() % _PARTS).alias("part"),
                             F.array(*((F.col("x")[i] - F.col("centre")[i]) * wider for i in range(_WIDTH))).alias("x")))
    estimate = robust_estimates(moved).first()
    return np.linalg.inv(_matrix(estimate["precision"])) - _FLOOR if estimate else np.zeros((_WIDTH, _WIDTH))


def apply_quality_rules(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                        source: str = "source", max_distance: float = 8.0) -> DataFrame:
    """One row per document row: its base counts, base_failed, distance and kept.

    Each language and source is judged by its own estimate, however few documents it has; a missing language or source is
    a value of its own. Missing and empty texts have no words and fail. Repeated rows are judged alike.
    """
    named = documents.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                             F.col(text).alias("text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    own = F.to_json(F.struct("lang", "source"))
    counted = saved(_with_counts(named, "text").withColumns({"base_failed": failed, "group": own}))
    large = counted.groupBy("group").count().where(F.col("count") >= _DEALT_FROM).select(
        "group", F.lit(_PARTS).cast("long").alias("parts"))
    placed = saved(counted.join(saved(large), "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
                   .withColumn("part", F.monotonically_increasing_id() % F.col("parts")))
    points = placed.where("not base_failed").select("group", "parts", "part", "x")
    estimates = robust_estimates(points, common_covariance(points))
    judged = _with_estimates(placed, estimates, "left").withColumn("distance", F.sqrt(_distance()))
    near = F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & near).alias("kept"), "distance")


def run_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Fixed rules and outlier verdict for every document."""
    return apply_quality_rules(spark.read.parquet(f"{tables}/documents.parquet"))
