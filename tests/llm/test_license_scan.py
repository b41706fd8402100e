import re

from quarry.llm.license_scan import NOTICES, PHRASES, prepare_templates, scan_licenses, scan_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up texts around real notice wordings.
TEXTS = [None, "", "...", "All rights reserved. ALL RIGHTS RESERVED", "by CC BY, cc-by cc", "rights all reserved",
         "under the GNU General Public License, version 3", "w " * 11 + "all rights reserved " + "w " * 20_000 + "general public license",
         "Released under MIT license terms", "released the dog"]


def plain_places(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_and_notices_in_odd_rows(spark):
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)] * 2, "doc_id long, text string, license string")
    rows = scan_licenses(documents).select("doc_id", "license.*").collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_places(TEXTS[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert {r.doc_id: r.labels for r in rows}[8] == "mit"
    assert scan_licenses(documents.limit(0)).count() == 0


def test_filters_lose_no_block():
    """Every block that holds enough of a notice's words is found, whatever the word order is."""
    for frequency in ({}, {w.encode(): len(w) * 31 % 7 for t in NOTICES for w in t.split()}):
        templates, order = prepare_templates(frequency, 0.8, naming=frozenset())
        for text, label in NOTICES.items():
            words = text.split()
            for left_out in range(len(words)):
                part = words[:left_out] + ["x"] + words[left_out + 1 :]
                held = len(set(part) & set(words)) / len(set(words))
                assert (label in scan_text(" ".join(part[::-1]), templates, order)[5].split(",")) == (held >= 0.8)


def test_notices_need_the_words_that_name_the_licence():
    templates, order = prepare_templates({}, 0.8)
    for text, labels in [
        ("Released under the BSD License", "bsd"), ("Licensed under CC BY 4.0", "cc-by,cc-by-4.0"), ("Licensed under CC BY-NC 3.0", "cc-by"),
        ("licensed under the GNU General Public License, version 2", "gpl,gpl-2.0"), ("Licensed under the Apache License, Version 1.0", ""),
        ("subject to the terms of the Eclipse Public License", ""), ("Released under MIT license", "mit"),
        ("Licensed under the Apache License 2.0", "apache-2.0"), ("Licensed CC BY-NC 4.0", "cc-by,cc-by-nc-4.0"),
        ("licensed under the GNU Public License, version 3", "gpl-3.0"),
        ("licensed under the GNU Lesser General Public License, version 3", "gpl,lgpl-3.0"),
        ("licensed under the GNU Affero General Public License, version 3", "agpl-3.0,gpl"),
        ("under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc-4.0"),
        ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa-4.0"),
        ("licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", ""),
        ("Licensed under CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa-4.0"), ("Licensed under CC BY-SA 4.0", "cc-by,cc-by-sa-4.0"),
        ("The MIT License (MIT)", "mit"), ("// SPDX-License-Identifier: MIT", "mit"), ("the licence of MIT students", ""),
        ("Licensed under the GNU General Public License, version 3, or the GNU Lesser General Public License, version 3",
         "gpl,gpl-3.0,lgpl-3.0")]:
        assert scan_text(text, templates, order)[5] == labels
    for text, label in NOTICES.items():
        assert label in scan_text(text, templates, order)[5].split(",")


def test_documents_match_plain_search(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    for r in scan_licenses(documents).collect():
        assert tuple(r.license)[:5] == plain_places(r.text)
