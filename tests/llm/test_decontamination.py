import hashlib
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(documents, items, size):
    """Number of words, number of hit words and the items found, per document text."""
    cut = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            cut.setdefault(tuple(own[k : k + size]), set()).add("" if item is None else str(item))
    rows = []
    for doc, text in documents:
        own, hit, found = words(text), set(), set()
        for length in {len(w) for w in cut}:
            for k in range(len(own) - length + 1):
                if names := cut.get(tuple(own[k : k + length])):
                    hit |= set(range(k, k + length))
                    found |= names
        rows.append((doc, len(own), len(hit), sorted(found)))
    return sorted(rows, key=str)


def found_rows(documents, benchmark, size):
    rows = decontamination.contamination(documents, benchmark, window_words=size)
    return sorted(((r.doc_id, r.n_words, r.hits, r["items"]) for r in rows.withColumn(
        "hits", decontamination.hit_words(F.col("spans"))).collect()), key=str)


DOCUMENTS = [(1, "The QUICK brown fox; jumps over", 5), (1, "The QUICK brown fox; jumps over", 5), (2, "été À la carte", 5), (6, "Été À la carte", 5),
             (3, None, None), (4, "", 1), (5, "?!", 1), (None, "yes a brown fox jumps", 1), (7, "fox " * 3000 + "brown fox jumps", 1)]
ITEMS = [(0, "quick brown fox jumps"), (1, "brown fox jumps"), (1, "brown fox jumps"), (2, "yes"), (3, None), (4, "..."),
         (None, "été À la"), (10, "brown fox jumps over")]


@pytest.fixture
def tables(spark):
    return (spark.createDataFrame(DOCUMENTS, "doc_id long, text string, start int"),
            spark.createDataFrame(ITEMS, "item_id long, text string"))


@pytest.mark.parametrize("block", [4_000_000, 2])
def test_odd_rows_match_brute_force(tables, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", block)
    assert found_rows(*tables, 3) == brute_force([d[:2] for d in DOCUMENTS], ITEMS, 3)


def test_documents_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
    expected = brute_force(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 10)
    rows = decontamination.run_contamination(spark, folder).collect()
    digest = lambda items: hashlib.sha256(",".join(items).encode()).hexdigest()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows), key=str) == sorted(
        ((d, n, hit, len(items), digest(items), hit > 0) for d, n, hit, items in expected), key=str)
    assert any(r.contaminated for r in rows)


def test_removal_of_documents_and_spans(tables):
    documents, benchmark = tables
    kept = decontamination.decontaminate(documents, benchmark, window_words=3)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    cleaned = decontamination.decontaminate(documents, benchmark, window_words=3, remove="spans")
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert (cleaned.count(), texts[1], texts[2], texts[3], texts[None]) == (9, "The ", "carte", None, "a ")


def test_empty_tables(tables):
    documents, benchmark = tables
    assert decontamination.contamination(documents.limit(0), benchmark).count() == 0
    assert {len(r.spans) for r in decontamination.contamination(documents, benchmark.limit(0)).collect()} == {0}


def test_the_scan_runs_on_built_in_functions(tables):
    plan = decontamination.contamination(*tables)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
