"""Licence notices in documents, by an exact set-similarity join of text blocks with notice templates.

The templates' words are ordered by how many documents hold them, rarest first. To hold enough of a template's words, a
block must hold one of its first few, so only blocks with such a word are looked at. Length and positional filters then
drop blocks that can't reach the threshold, and the rest are counted exactly. A block must also hold the words by which a
notice names its licence, and no word in between that names another, since notices may differ in that word only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import over_texts, plain_words

#: Phrases that count wherever their words stand one after another, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further phrases that name a licence but don't count as places.
NAMES = {
    "the mit license mit": "mit",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache-2.0",
    "spdx license identifier gpl 2 0": "gpl-2.0",
    "spdx license identifier gpl 3 0": "gpl-3.0",
    "spdx license identifier lgpl 2 1": "lgpl-2.1",
    "spdx license identifier lgpl 3 0": "lgpl-3.0",
    "spdx license identifier agpl 3 0": "agpl-3.0",
    "spdx license identifier mpl 2 0": "mpl",
    "spdx license identifier bsd 2 clause": "bsd",
    "spdx license identifier bsd 3 clause": "bsd",
}

#: Opening words of common notices, with their labels. Wording may vary within the containment threshold.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining": "mit",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license version 2 1": "lgpl-2.1",
    "licensed under the gnu lesser general public license version 3": "lgpl-3.0",
    "licensed under the gnu affero general public license version 3": "agpl-3.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0",
    "licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa-4.0",
    "released under the bsd license": "bsd",
    "redistribution and use in source and binary forms with or without": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
}

#: Words that make a licence another one of its family. A notice doesn't reach across those that it lacks.
VARIANT_WORDS = frozenset({"lesser", "library", "affero", "noncommercial", "commercial", "nc", "sharealike", "alike", "sa",
                           "noderivatives", "derivatives", "nd"})

#: Words that tell a licence or its version from others; a notice that has some counts only where all of them stand.
#: "gnu" and "general" are not among them: either one is often left out.
NAMING_WORDS = frozenset({"apache", "mit", "bsd", "mozilla", "attribution", "2", "3", "4", *VARIANT_WORDS})

_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


@dataclass(frozen=True)
class Template:
    words: tuple[bytes, ...]
    label: str
    phrase: bool
    place: bool
    ordered: tuple[bytes, ...]
    least: int
    naming: frozenset[bytes]
    rivals: frozenset[bytes]


def prepare_templates(frequency: dict[bytes, int], threshold: float, phrases: dict[str, str] = PHRASES,
                      notices: dict[str, str] = NOTICES, naming: frozenset[str] = NAMING_WORDS,
                      names: dict[str, str] = NAMES) -> tuple[list[Template], dict[bytes, int]]:
    """Templates with their distinct words in global order, rarest first, and each word's place in that order."""
    split = [(tuple(plain_words(text)), label, kind) for kind, texts in enumerate((notices, names, phrases))
             for text, label in texts.items()]
    order = {w: k for k, w in enumerate(sorted({w for words, *_ in split for w in words},
                                               key=lambda w: (frequency.get(w, 0), w)))}
    telling, variants = ({w.encode() for w in words} for words in (naming, naming & VARIANT_WORDS))
    return [Template(words, label, kind > 0, kind == 2, own := tuple(sorted(set(words), key=order.get)),
                     len(own) if kind else math.ceil(threshold * len(own) - 1e-9), frozenset(telling & set(own)),
                     frozenset(variants - set(own)))
            for words, label, kind in split], order


def _overlap(template: Template, held: list[bytes], order: dict[bytes, int]) -> int:
    """Words that template and block share, or 0 as soon as they can't reach the least number. Both are in order."""
    i = j = shared = 0
    while i < len(template.ordered) and j < len(held):
        if shared + min(len(template.ordered) - i, len(held) - j) < template.least:
            return 0
        a, b = order[template.ordered[i]], order[held[j]]
        shared += a == b
        i, j = i + (a <= b), j + (b <= a)
    return shared if shared >= template.least else 0


def _notice_words(template: Template, words: list[bytes], order: dict[bytes, int]) -> int:
    """Words that a notice shares with the best stretch of the block that has no word of another variant, or 0."""
    stretches, start = [], 0
    for end in [k for k, w in enumerate(words) if w in template.rivals] + [len(words)]:
        stretches.append(sorted(order.keys() & set(words[start:end]), key=order.get))
        start = end + 1
    return max(_overlap(template, held, order) if template.naming.issubset(held) else 0 for held in stretches)


def scan_text(text: str | None, templates: list[Template], order: dict[bytes, int]) -> tuple:
    """The values of _COLUMNS for one whole text."""
    words = plain_words(text)
    index: dict[bytes, list[Template]] = {}
    for t in templates:
        for word in t.ordered[: len(t.ordered) - t.least + 1]:
            index.setdefault(word, []).append(t)
    if index.keys().isdisjoint(words):
        return len(words), 0, None, None, "", "", 0.0
    # Blocks overlap by half, so that a notice of up to half a block lies within one wherever it stands.
    half = max(len(t.words) for t in templates)
    blocks = sorted({b for k, w in enumerate(words) if w in index for b in (k // half, max(0, k // half - 1))})
    places, base, labels, score = set(), set(), set(), 0.0
    for block in blocks:
        own = words[block * half : (block + 2) * half]
        held = sorted(order.keys() & set(own), key=order.get)
        for template in {t for w in held for t in index.get(w, ())}:
            possible = len(held) >= template.least and template.naming.issubset(held)
            shared = _overlap(template, held, order) if possible else 0
            if shared and not template.phrase:
                shared = _notice_words(template, own, order)
            elif shared:
                size = len(template.words)
                found = {(block * half + k, template.words) for k in range(len(own) - size + 1)
                         if tuple(own[k : k + size]) == template.words}
                shared = shared if found else 0
                if found and template.place:
                    places |= found
                    base.add(template.label)
            if shared:
                labels.add(template.label)
                score = max(score, shared / len(template.ordered))
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score)


def scan_licenses(documents: DataFrame, *, text: str = "text", threshold: float = 0.8,
                  output: str = "license") -> DataFrame:
    """Adds a struct: words, places of phrases with their first and last word index, labels, greatest containment.

    Missing, empty and wordless texts have no places, no labels and a score of 0. Repeated rows are scanned alike.
    """
    vocabulary = sorted({w for t in (*PHRASES, *NAMES, *NOTICES) for w in plain_words(t)})

    @F.pandas_udf("array<int>")
    def held(texts: pd.Series) -> pd.Series:
        wanted = {w: k for k, w in enumerate(vocabulary)}
        return pd.Series([[wanted[w] for w in wanted.keys() & set(plain_words(t))] for t in texts])

    counts = documents.select(F.explode(held(F.col(text))).alias("word")).groupBy("word").count().collect()
    frequency = {vocabulary[r["word"]]: r["count"] for r in counts}  # one row per template word at most
    templates, order = prepare_templates(frequency, threshold)

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                  "score double")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        table = over_texts(lambda t: scan_text(t, templates, order), texts.tolist(), _COLUMNS)
        return table.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.withColumn(output, scanned(F.col(text)))


def run_license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return scan_licenses(documents).select("doc_id", "license.*")
