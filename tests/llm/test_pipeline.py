import os

import corpus_pipeline
from quarry.llm import mixing
from quarry.llm.token_counts import with_token_counts


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == documents.dtypes


def test_the_mix_holds_good_documents_once_each_pass(spark, data_root):
    folder = f"{data_root}/sf0.01"
    mixed = corpus_pipeline.run(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = mixed.join(labels, "doc_id").where("quality = 0").count()
    assert mixed.count() > 500 and good <= 5
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()


def test_stages_take_odd_rows_and_clashing_names(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "doc_id _score", "doc_id _id", "source _hash")
    for _, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns[: len(before.columns)] == before.columns
        assert docs.where("not (_score <=> doc_id and _id <=> doc_id and _hash <=> source)").isEmpty()
    assert not docs.isEmpty()


def test_the_mix_rests_on_the_tokens_of_every_document(spark):
    # Made up: a few texts hold most of the tokens, and not in proportion to their bytes.
    texts = "case when id % 700 = 0 then repeat('a ', 3000) else concat('extraordinarily ', id) end"
    docs = spark.range(4200).selectExpr("id doc_id", f"{texts} text", "if(id % 5 = 0, 'small', 'big') source")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    exact = mixing.mix_sources(counted, target_entropy=0.95, max_repeats=4.0, tokens="n_tokens").drop("n_tokens")
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, "")
    assert mixed.exceptAll(exact).isEmpty() and exact.exceptAll(mixed).isEmpty()
