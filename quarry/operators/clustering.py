"""K-means to a Lloyd fixed point, on standardised features.

Spark ML's ``KMeans`` (k-means|| seeding, distributed Lloyd iterations)
supplies the starting centres. Its final centres are the means of the
previous assignment, so a few more Lloyd rounds run here until no point
changes cluster: then every centre is exactly the mean of its members and
every point sits at its nearest centre. Only the k centres (k x d numbers)
travel through the driver, as literals of the next round's expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


TOLERANCE = 1e-6
"""How much nearer another cluster's mean may be, in standard deviations."""


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column to mean 0 and population standard deviation 1 over all rows (constant columns to 0)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = df
    for c in columns:
        sd = stats[f"s_{c}"] or 1.0
        out = out.withColumn(c, (F.col(c) - F.lit(stats[f"m_{c}"] or 0.0)) / F.lit(sd))
    return out


def _sq_dist(columns: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(columns, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _nearest(columns: Sequence[str], centres: dict[int, Sequence[float]]) -> Column:
    ids = sorted(centres)
    dists = {i: _sq_dist(columns, centres[i]) for i in ids}
    best = F.least(*[dists[i] for i in ids]) if len(ids) > 1 else dists[ids[0]]
    expr = None
    for i in ids:
        expr = F.when(dists[i] == best, F.lit(i)) if expr is None else expr.when(dists[i] == best, F.lit(i))
    return expr


def kmeans_fixed_point(df: DataFrame, columns: Sequence[str], k: int, *, seed: int = 11,
                       start: Sequence[Sequence[float]] | None = None) -> DataFrame:
    """Add ``cluster`` (0..k-1) and ``distance`` (Euclidean, to the mean of the cluster's members).

    Rounds go on until no point is more than ``TOLERANCE`` nearer to another
    cluster's mean than to its own. Each earlier round lowers the sum of squared
    distances, so they end. ``start`` replaces the fitted starting centres. With
    fewer than ``k`` different points, the spare clusters stay empty.
    """
    cols = list(columns)
    points = df.checkpoint(eager=True)
    if start is None:
        vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(points)
        start = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50).fit(vec).clusterCenters()
    centres = {i: [float(v) for v in c] for i, c in enumerate(start)}
    while True:
        assigned = points.withColumn("cluster", _nearest(cols, centres))
        rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        means = {r["cluster"]: [r[c] for c in cols] for r in rows}
        measured = assigned.withColumn("distance", F.sqrt(_own_distance(cols, means)))
        if not means:
            return measured
        free = [i for i in range(k) if i not in means]
        # An empty cluster starts anew at a point that is far from its own centre.
        far = measured.where(F.col("distance") > TOLERANCE).orderBy(F.desc("distance")).limit(len(free)).collect()
        nearest = F.sqrt(F.least(*[_sq_dist(cols, c) for c in means.values()], F.lit(float("inf"))))
        if not far and measured.where(F.col("distance") > nearest + TOLERANCE).isEmpty():
            return measured
        centres = means | {i: [r[c] for c in cols] for i, r in zip(free, far)}


def _own_distance(columns: Sequence[str], centres: dict[int, Sequence[float]]) -> Column:
    expr = F.lit(None).cast("double") if not centres else None
    for i, c in centres.items():
        d = _sq_dist(columns, c)
        expr = F.when(F.col("cluster") == i, d) if expr is None else expr.when(F.col("cluster") == i, d)
    return expr
