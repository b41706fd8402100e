import random

import numpy as np
import xxhash

from quarry.llm import simhash
from quarry.operators.components import component_roots


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(values, bits=3):
    """Component of each (id, value): the smallest id reachable over pairs within the distance."""
    root = {i: i for i, _ in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, (i, a) in enumerate(values):
        for j, b in values[:n]:
            if (a ^ b).bit_count() <= bits:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i, _ in values}


def test_fingerprints_of_odd_texts():
    for text in (None, "", "  \n", "One", "one TWO", "a b c d a b c", "É é x y z", "tie " * 9, "w x y z " * 3_000):
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(350):  # chains of values a few bits apart
        near = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            near ^= 1 << bit
        values.append(near)
    values = list(dict.fromkeys(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    expected = plain_groups(list(enumerate(values)))
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r.node: r.root for r in component_roots(simhash.fingerprint_links(rows)).collect()}
    groups = {}
    for i, v in enumerate(signed):
        groups.setdefault(found.get(v, v), set()).add(i)
    assert {min(g): g for g in groups.values()} == {r: {i for i in expected if expected[i] == r} for r in set(expected.values())}


def test_long_lists_find_the_same_pairs():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 2**12, 900).astype(np.uint64) | np.uint64(7 << 40))
    free = np.array([0xFFFF], np.uint64)
    starts, sizes = np.array([0]), np.array([len(values)])
    short = simhash.local_roots(len(values), simhash._linked_pairs(values, starts, sizes, free, 3))
    before, simhash._LONG_LIST = simhash._LONG_LIST, 10
    try:
        long = simhash.local_roots(len(values), simhash._linked_pairs(values, starts, sizes, free, 3))
    finally:
        simhash._LONG_LIST = before
    assert np.array_equal(short, long)


def test_a_long_chain_has_one_root(spark):
    links = spark.range(200).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(900, 901), (900, 900), (901, 900)], "a long, b long"))
    assert {r.root for r in component_roots(links).where("node <= 200").collect()} == {0}
    assert component_roots(links).where("node >= 900").count() == 2


def test_documents_match_all_pairs(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    expected = plain_groups([(r.doc_id, plain_fingerprint(r.text)) for r in sorted(texts)])
    rows = simhash.run_near_duplicates(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.fingerprint for r in rows} == {r.doc_id: f"{plain_fingerprint(r.text):016x}" for r in texts}


def test_odd_rows_and_kept_documents(spark):
    rows = [(3, "same words here again", 1), (1, "same words here again", 2), (7, None, 3), (9, " ", 4), (9, " ", 4), (None, "alone in this text", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    groups = simhash.near_duplicate_groups(documents).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (1, 1), (3, 1), (7, 7), (9, 7), (9, 7)]
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 7]
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0
