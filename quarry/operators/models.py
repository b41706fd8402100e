"""Learned scores with Spark ML: feature tables built by joins and aggregates, fitted on a held-out split.

Rows whose id falls in the held-out fold (``id % folds == 0``) are never used
for fitting; every row is scored. Gradient-boosted trees train on the
executors (one pass over the feature table per tree level), so fitting scales
with the cluster like any other aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5
"""One row in so many, by id, is held out of fitting."""


def fit_and_score(features: DataFrame, id_col: str, label_col: str, numeric: Sequence[str],
                  categorical: Sequence[str] = (), score_col: str = "score", folds: int = HELD_OUT_FOLDS,
                  max_iter: int = 40, max_depth: int = 4, seed: int = 7) -> DataFrame:
    """Fit a boosted-tree classifier on labelled rows outside the held-out fold; score every row.

    ``label_col`` holds 0/1 or NULL (unlabelled rows are scored, never fitted).
    Missing numeric features are read as -1, a value the trees can split off.
    Returns ``(id_col, score_col)`` with the probability of label 1.
    """
    filled = features.fillna(-1.0, subset=list(numeric))
    stages = []
    encoded = []
    for c in categorical:
        idx, vec = f"_{c}_idx", f"_{c}_vec"
        filled = filled.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("missing")))
        stages.append(StringIndexer(inputCol=c, outputCol=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=idx, outputCol=vec, handleInvalid="keep"))
        encoded.append(vec)
    stages.append(VectorAssembler(inputCols=[*numeric, *encoded], outputCol="_features", handleInvalid="keep"))
    stages.append(GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=max_iter, maxDepth=max_depth,
                                seed=seed))
    train = filled.filter(F.col(label_col).isNotNull() & (F.col(id_col) % folds != 0)).withColumn(
        "_label", F.col(label_col).cast("double"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(filled.withColumn("_label", F.lit(0.0)))
    return scored.select(id_col, vector_to_array("probability")[1].alias(score_col))
