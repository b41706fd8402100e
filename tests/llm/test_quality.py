import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import outliers, quality_classifier

# Made up for the test.
ODD_TEXTS = [None, "", " \n ", "one", "a b c d e f g h " * 5, "same line\nsame line\n\n \nsame line", "#$ | <x> é\vü", "To " * 5000,
             "x y z " * 2 + "1 2 3 4 5 6 7 8 9 " + "1 2 3 4 5 6 7 8 9"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_base_counts_of_odd_and_real_texts(spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    for text in ODD_TEXTS + texts:
        assert outliers.base_counts(text) == plain_counts(text)


def test_outliers_are_junk_and_good_documents_stay(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    rows = outliers.run_quality_rules(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("not base_failed").toPandas()
    assert rows[rows.quality == 1].kept.mean() > 0.99
    assert rows[rows.quality == 0].kept.mean() < 0.10


def test_consistency_factor_of_the_nearest_three_quarters():
    points = np.random.default_rng(0).normal(size=(400_000, 5))
    distances = (points**2).sum(axis=1)
    near = points[distances <= np.quantile(distances, 0.75)]
    assert abs(1 / near.var() - outliers._CONSISTENCY) < 0.02


def test_small_sources_are_judged_by_their_own_estimate(spark):
    """Tables are usual in a source of tables, however small it is, and stand out in a small source of prose."""
    draw = np.random.default_rng(3)

    def text(bars):  # made up for the test
        words = ["".join(draw.choice(list("abcdefghij"), draw.integers(2, 9))) for _ in range(300)]
        return " ".join(words + ["|"] * bars)

    rows = [("prose", k, text(0)) for k in range(150)] + [("tables", k, text(55 + k)) for k in range(10)]
    rows += [("notes", k, text(60 if k == 0 else 0)) for k in range(10)]
    documents = spark.createDataFrame([(f"{s}{k}", t, "en", s) for s, k, t in rows], "doc_id string, text string, lang string, source string")
    judged = outliers.apply_quality_rules(documents).collect()
    assert [r.doc_id for r in judged if not r.kept] == ["notes0"]


def test_rules_on_odd_rows(spark):
    rows = [(k, t, None if k % 2 else "en", "s", 1.0) for k, t in enumerate(ODD_TEXTS)] * 2 + [(None, "w " * 3, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, x double")
    judged = outliers.apply_quality_rules(documents).collect()
    assert len(judged) == len(rows)
    assert all(r.kept == (not r.base_failed) for r in judged if r.n_words < 20)
    assert outliers.apply_quality_rules(documents.limit(0)).count() == 0


def test_model_learns_an_interaction():
    values = np.random.default_rng(2).normal(size=(4000, 3))
    labels = (values[:, 0] * values[:, 1] > 0).astype(float)
    model = quality_classifier.fit_additive_model(values[:3000], labels[:3000])
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.93


def test_held_out_documents_are_told_apart(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    rows = quality_classifier.run_quality(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out").toPandas()
    assert rows.score.between(0, 1).all()
    assert rows[rows.quality == 1].predicted.mean() > 0.98
    assert rows[rows.quality == 0].predicted.mean() < 0.08


def test_scores_of_odd_rows_and_without_labels(spark):
    documents = spark.createDataFrame([(k, t, 2.0) for k, t in enumerate(ODD_TEXTS)] * 2, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(0, 1), (3, 0), (4, 1), (None, 1), (5, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scored = quality_classifier.with_quality(documents, quality_classifier.learn_quality(documents, known))
        assert scored.where(F.col("score").between(0, 1)).count() == 2 * len(ODD_TEXTS)
        assert scored.where("doc_id < 3").select("score").distinct().count() == 1
    assert quality_classifier.with_quality(documents.limit(0), quality_classifier.learn_quality(documents, labels)).count() == 0
