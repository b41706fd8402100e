"""Token alignment against a merge of one token at a time, with the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import token_alignment
from quarry.llm.token_counts import _byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")

# Made up: odd characters, marks of the tokenizers themselves, long runs and repeats.
TEXTS = ["one two  three", "", None, "<|endoftext|></s><s><unk><0x41>", "a▁b", "日本語のテキスト 🙂🙂 naïve\r\n\t x", " leading and trailing ",
         "z" * 3_000, " " * 2_000 + ".", "the cat sat on the mat. " * 200, "one two  three", "​﻿\x00\x1f"]


@pytest.fixture(scope="module")
def files():
    return token_alignment.Vocabularies.read(f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")


def plain_tokens(texts):
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    byte = {letter: k for k, letter in enumerate(_byte_letters())}
    for text in texts:
        own = [(t, bytes(byte[c] for c in a.id_to_token(t))) for t in a.encode(f" {text}", add_special_tokens=False).ids]
        other = [(t, bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode())
                 for t in b.encode(text or "")]
        same = text and b"".join(x for _, x in own) == b"".join(x for _, x in other) == f" {text}".encode()
        yield (own, other) if same else ([], [])


def plain_alignment(own, other):
    """Written groups and linked pairs of one text."""
    links, groups, left, right = [], [], [], []
    i = j = start_a = start_b = 0
    while i < len(own) and j < len(other):
        end_a, end_b = start_a + len(own[i][1]), start_b + len(other[j][1])
        links.append((own[i][0], other[j][0]))
        if end_a <= end_b:
            left.append(own[i][0])
        if end_b <= end_a:
            right.append(other[j][0])
        if end_a == end_b:
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            left, right = [], []
        i, start_a, j, start_b = i + (end_a <= end_b), end_a if end_a <= end_b else start_a, j + (end_b <= end_a), (
            end_b if end_b <= end_a else start_b)
    return ";".join(groups), links


def test_documents_match_a_plain_merge(spark, files):
    rows = [(k if k != 5 else None, text, "x") for k, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pair string")
    tokens = list(plain_tokens(TEXTS))
    plain = [plain_alignment(*own) for own in tokens]
    count = Counter(pair for _, links in plain for pair in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(highest.get(b, 0), n)
    expected = [(r[0], len(own[0]), len(own[1]), len(groups.split(";")) if groups else 0, len(links),
                 sum(count[p] == highest[p[1]] for p in links), sum(count[p] for p in links),
                 hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                for r, own, (groups, links) in zip(rows, tokens, plain, strict=True)]
    for block_bytes in (16_000_000, 50):
        found = token_alignment.corpus_alignment(documents, files, block_bytes=block_bytes)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    written = token_alignment.with_token_groups(documents, files).collect()
    assert Counter((r.text, r.groups) for r in written) == Counter((t, g) for t, (g, _) in zip(TEXTS, plain, strict=True))
    assert token_alignment.corpus_alignment(documents.limit(0), files).count() == 0


def test_pieces_of_any_length_give_the_same_pairs():
    rng = np.random.default_rng(4)
    for _ in range(60):
        size = int(rng.integers(1, 60))
        a, b = (np.unique(np.r_[rng.integers(1, size + 1, rng.integers(0, size + 1)), size]) for _ in range(2))
        shared = [(i, j) for i in range(len(a)) for j in range(len(b))
                  if max(np.r_[0, a][i], np.r_[0, b][j]) < min(a[i], b[j])]
        for piece in (1, 2, 7, 1_000):
            i, j, closed = token_alignment.overlaps(a, b, piece)
            assert list(zip(i.tolist(), j.tolist(), strict=True)) == sorted(shared)
            assert a[i[closed]].tolist() == np.intersect1d(a, b).tolist()
