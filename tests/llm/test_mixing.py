import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.llm import mixing
from quarry.llm.token_counts import with_token_counts


def test_weights_reach_the_entropy_or_the_repeat_limit():
    tokens = {"a": 900, "b": 60, "c": 40, "empty": 0}
    weights = mixing.mixing_weights(tokens, target_entropy=0.8, max_repeats=100)
    assert mixing.entropy(weights) == pytest.approx(0.8 * math.log(3)) and weights["empty"] == 0
    limited = mixing.mixing_weights(tokens, target_entropy=0.99, max_repeats=2)
    assert max(limited[s] * 1000 / tokens[s] for s in "abc") == pytest.approx(2)
    assert mixing.mixing_weights(tokens, target_entropy=0.1)["a"] == pytest.approx(0.9)
    with pytest.raises(ValueError):
        mixing.mixing_weights(tokens, budget=9000, max_repeats=4)


def test_sources_get_their_budgets(spark):
    rows = spark.range(6000).selectExpr("id doc_id", "repeat('w ', cast(1 + id % 7 as int)) text",
                                        "1 + id % 7 n_words", "case when id % 10 < 8 then 'big' when id % 10 = 8 then 'small' end source", "id block")
    tokens = {r.source: r.n for r in rows.groupBy("source").agg(F.sum(F.length("text") / 2).cast("long").alias("n")).collect()}
    mixed = mixing.mix_sources(rows, target_entropy=0.98, max_repeats=10, block_tokens=2000, tokens="n_words")
    got = mixed.groupBy("source").agg(F.sum(F.length("text") / 2).cast("long").alias("n"), F.max("epoch").alias("e")).collect()
    weights = mixing.mixing_weights(tokens, target_entropy=0.98, max_repeats=10)
    for r in got:
        assert abs(r.n - weights[r.source] * sum(tokens.values())) <= 7
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mixed.columns == ["doc_id", "text", "n_words", "source", "epoch", "block", "block_order"]
    sizes = [r["count"] for r in mixed.groupBy("block").count().collect()]
    assert len(sizes) == 12 and min(sizes) > 0.7 * max(sizes)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "x y", None), (3, "x y", None), (None, "z", "b"), (5, "word " * 30_000, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(documents, target_entropy=0.0).collect()
    assert len(mixed) == 6
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_shares_are_those_of_exact_token_counts(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact = {r.source: (r.n, r.bytes) for r in with_token_counts(documents, path).groupBy("source").agg(
        F.sum("n_tokens").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()}
    ratios = mixing.tokens_per_byte(documents, path)
    estimated = {s: ratios[s] * size for s, (_, size) in exact.items()}
    for s, (n, _) in exact.items():
        assert abs(estimated[s] / sum(estimated.values()) - n / sum(n for n, _ in exact.values())) < 0.02
    # Made up: a text without spaces has many tokens.
    dense = spark.createDataFrame([(1, "漢字仮名交文" * 50, "a"), (2, "word " * 20, "b"), (3, None, "c")], "doc_id long, text string, source string")
    found = mixing.tokens_per_byte(dense, path)
    assert found["a"] > 0.3 and found["b"] == 0.2 and found["c"] == 0


def test_tokens_of_every_document_are_counted(spark):
    # Made up: a few texts hold most of the tokens, and not in proportion to their bytes.
    texts = "case when id % 700 = 0 then repeat('a ', 3000) else concat('extraordinarily ', id) end"
    documents = spark.range(4200).selectExpr("id doc_id", f"{texts} text", "if(id % 5 = 0, 'small', 'big') source")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = with_token_counts(documents, path)
    mixed = mixing.mix_sources(documents, target_entropy=0.98)
    exact = mixing.mix_sources(counted, target_entropy=0.98, tokens="n_tokens").drop("n_tokens")
    assert mixed.exceptAll(exact).isEmpty() and exact.exceptAll(mixed).isEmpty()


def test_columns_with_clashing_names_come_through(spark):
    names = ["_id", "_hash", "_cut", "_whole", "_mixed", "_row", "_source", "_draw"]
    rows = [(k, f"text {k}", "ab"[k % 2], *range(k, k + len(names))) for k in range(20)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = mixing.mix_sources(documents, target_entropy=0.0)
    assert sorted(tuple(r)[:-3] for r in mixed.collect()) == sorted(rows)
    assert mixed.columns == [*documents.columns, "epoch", "block", "block_order"]
