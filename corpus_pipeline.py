"""From raw documents to a training mix: quality, near-duplicates, benchmark leaks, personal data, source weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, mixing, personal_data, quality_classifier, simhash
from quarry.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model, learned from labelled ones, scores below 0.7; empty ones are scored too."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~quality_classifier.held_out())
    model = quality_classifier.learn_quality(docs, labels)
    score = max(docs.columns, key=len) + "_score"  # longer than any other name, so it replaces none
    return quality_classifier.with_quality(docs, model, output=score).where(F.col(score) >= 0.7).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group; texts without words are one group."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten words in a row with a benchmark item; a text without words shares none."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind and brings the stored length up to date; missing texts stay missing."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws the training order with evened-out sources, for as many tokens as are left; a missing source is one too."""
    return mixing.mix_sources(docs, target_entropy=0.95, max_repeats=4.0)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table; each stage's result is written and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
