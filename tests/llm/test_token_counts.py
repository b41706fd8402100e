import os
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.token_counts import count_tokens, load_vocabulary, run_token_counts, with_token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda texts: [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_odd_texts_count_as_the_library_does(expected):
    texts = [None, "", " \n ", "aaaa aaaaa AAAaaa", "it's they'Re 12345 !!??..", "ΣΑΣ ΟΔΟΣ İstanbul ﬁ", "été ñ ñ",
             "a<|endoftext|>b <|startoftext|><|startoftext|>", "<|endoftext", "a\x1c!\x1fb\x00c\x85d", "漢字かな 👩‍👩‍👧 اً",
             "ab" * 5000, "x" * 20_001, "na" * 3000 + "!" * 999, "word " * 20_000, "tick​zero　wide﻿"]
    assert count_tokens(texts, load_vocabulary(VOCABULARY)) == expected(texts)


def test_random_texts_count_as_the_library_does(expected):
    rng = np.random.default_rng(5)
    letters = list("aeinorst hTHE'.,!\n\t09éßИя漢🙂")
    texts = ["".join(rng.choice(letters, rng.integers(0, 300))) for _ in range(800)]
    assert count_tokens(texts, load_vocabulary(VOCABULARY)) == expected(texts)


def test_documents_count_as_the_library_does(spark, data_root, expected):
    rows = run_token_counts(spark, f"{data_root}/sf0.01").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    assert len(rows) == len(texts)
    assert [r.n_tokens for r in rows] == expected([texts[r.doc_id] for r in rows])
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 2048) for r in rows)


def test_repeated_rows_clashing_names_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "one two", 9), (1, "one two", 9), (None, None, None)], "id long, body string, n_tokens int")
    counted = with_token_counts(rows, VOCABULARY, text="body")
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 2, 2]
    assert with_token_counts(rows.limit(0), VOCABULARY, text="body").count() == 0


def test_a_pattern_may_leave_characters_out():
    vocabulary = load_vocabulary(VOCABULARY)
    letters = replace(vocabulary, pattern="[a-z]+", known={})
    assert count_tokens(["some1words 22 left-out", "77"], letters) == count_tokens(["some words left out", ""], vocabulary)
