import hashlib
import random

import pytest

from quarry.llm import substring_dedup


def brute_force(rows, size):
    """(id, words, removed words, kept text) of each row."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, own in split:
        for k in range(len(own) - size + 1 if i is not None else 0):
            window = tuple(own[k : k + size])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, own in split:
        gone = {k + j for k in range(len(own) - size + 1 if i is not None else 0) if first[tuple(own[k : k + size])] < i for j in range(size)}
        out.append((i, len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    return sorted(out, key=str)


def removed(documents, size, buckets=None):
    rows = substring_dedup.remove_repeated_passages(documents, window_words=size, buckets=buckets).collect()
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows), key=str)


@pytest.mark.parametrize(("group_chars", "parts"), [(8_000_000, 1), (500, 5)])
def test_random_passages_match_brute_force(spark, monkeypatch, group_chars, parts):
    rng = random.Random(group_chars)
    shared = [[rng.choice("abcde") for _ in range(rng.randint(3, 30))] for _ in range(12)]
    rows = []
    for i in rng.sample(range(500), 120):
        text = sum((rng.choice(shared) if rng.random() < 0.6 else [rng.choice("abcdefgh") * 2] for _ in range(9)), [])
        rows.append((i, " \n".join(text)))
    rows += [rows[0], (rows[1][0], rows[2][1]), (None, rows[0][1]), (900, None), (901, ""), (902, "a b"), (903, "tie " * 4000), (904, "tie " * 60)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(parts)
    assert removed(documents, 6, 7) == brute_force(rows, 6)


@pytest.mark.parametrize("phrase_words", [3, 9, 13])
def test_a_phrase_in_every_document_fills_no_bucket(spark, phrase_words):
    import numpy as np

    rng, length, buckets = random.Random(phrase_words), 13, 40
    phrase = [f"p{k}" for k in range(phrase_words)]
    rows = []
    for i in range(400):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for k in (45, 30, 15):
            words[k:k] = phrase
        rows.append((i, " ".join(words)))
    rows += [(500 + i, rows[i][1]) for i in range(0, 400, 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    common = substring_dedup._common_minimisers(documents.select("text"), length, buckets)

    def fullest(keys):
        """Distinct windows in the fullest bucket, as a multiple of the mean."""
        held = {}
        for _, text in rows:
            words = text.encode().split()
            least = substring_dedup._minimisers(substring_dedup._HASHES.of(words), length, keys)
            for k, key in enumerate(least.tolist()):
                held.setdefault(key % buckets, set()).add(tuple(words[k : k + length]))
        return max(map(len, held.values())) * buckets / sum(map(len, held.values()))

    none = [np.empty(0, np.uint64)] * 2
    assert fullest(common) < 2 and (phrase_words == 3 or fullest(none) > 3)
    found = substring_dedup.remove_repeated_passages(documents, window_words=length, buckets=buckets, sample=1.0).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found), key=str) == brute_force(rows, length)


def test_equal_hashes_of_different_windows_are_told_apart(monkeypatch):
    import numpy as np
    import zstandard

    real, calls = substring_dedup.window_hashes, []

    def colliding(values, length, multiplier):
        calls.append(multiplier)
        return np.zeros(len(values) - length + 1, np.uint64) if len(calls) == 1 else real(values, length, multiplier)

    monkeypatch.setattr(substring_dedup, "window_hashes", colliding)
    row = {"doc_id": np.array([1, 2, 3]), "text_hash": np.array([1, 2, 3]), "start": np.array([0, 4, 5]), "count": np.array([1, 1, 1]),
           "packed": zstandard.compress(b"a b c d e  a b c d f  a b c d e")}
    assert [c.tolist() for c in substring_dedup._repeats([row], 5)] == [[3], [3], [5], [10]] and len(calls) == 2


def test_documents_match_brute_force(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    found = substring_dedup.run_substring_dedup(spark, f"{data_root}/sf0.01").collect()
    expected = [(i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in brute_force(rows, 13)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert removed(spark.createDataFrame([], "doc_id long, text string"), 13) == []
