"""Exact token counts of whole texts for byte-pair vocabularies that mark word ends.

The texts' distinct words are held together as one ragged array of symbols. Each round finds, for all words at
once, the pair with the lowest merge rank in each word and joins it; words without a known pair leave the array.
What remains of a word is its number of tokens.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# White space as the vocabularies' own patterns understand it; Python's also has \x1c to \x1f.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = re.compile(f"[{SPACE}]+")
_NO_PAIR = np.iinfo(np.int64).max
_GROUP_CHARS = 2_000_000
_CACHED_WORDS = 300_000


@dataclass
class Vocabulary:
    """Merges of a byte-pair vocabulary as sorted arrays, and the words counted so far."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    size: int
    pattern: str
    special: list[str]
    known: dict[str, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a tokenizer's JSON file: lower case, white space dropped, byte-level symbols and a word-end mark.

    Raises ValueError for other kinds, and where a merge builds on a later one, since equal pairs of a word
    could then not be joined in one step.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, splitter = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
    end = model.get("end_of_word_suffix")
    if model["type"] != "BPE" or not end or splitter["type"] != "Split":
        raise ValueError(f"{path} has no byte-pair vocabulary with word ends")
    ids = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        made.setdefault(left + right, rank)
        if made.get(left, -1) >= rank or made.get(right, -1) >= rank or made[left + right] != rank:
            raise ValueError(f"{path}: merge {rank} builds on a later one")
    size = max(ids.values()) + 1
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    letters = _byte_letters()
    return Vocabulary(
        pairs=pairs[order],
        ranks=order.astype(np.int64),
        merged=np.array([ids[a + b] for a, b in merges], np.int64),
        inner=np.array([ids[c] for c in letters], np.int64),
        final=np.array([ids[c + end] for c in letters], np.int64),
        size=size,
        pattern=splitter["pattern"]["Regex"].replace(r"\s", SPACE),
        special=[t["content"] for t in spec["added_tokens"]],
    )


def _byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def count_symbols(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Number of symbols left of each non-empty word when no known pair remains."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = lengths.copy()
    raw = np.frombuffer(b"".join(words), np.uint8)
    symbols, last = vocabulary.inner[raw], np.cumsum(lengths) - 1
    symbols[last] = vocabulary.final[raw[last]]
    word = np.arange(len(words))
    rank = np.empty(len(symbols), np.int64)
    changed = np.arange(len(symbols))
    while len(word):
        ends = np.cumsum(lengths)
        starts = ends - lengths
        rank[changed] = _ranks(symbols, changed, vocabulary)
        rank[ends - 1] = _NO_PAIR  # no pair reaches into the next word
        lowest = np.minimum.reduceat(rank, starts)
        open_words = lowest != _NO_PAIR
        hits = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != _NO_PAIR))
        # In a run such as "aaaa" the pairs overlap: every second one is joined, from the left.
        place = np.arange(len(hits))
        begins = np.r_[True, np.diff(hits) != 1] if len(hits) else np.empty(0, bool)
        hits = hits[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
        symbols[hits] = vocabulary.merged[rank[hits]]
        keep = np.repeat(open_words, lengths)
        keep[hits + 1] = False
        joined = np.add.reduceat(np.bincount(hits, minlength=len(symbols)), starts)
        counts[word] = lengths - joined
        moved = (np.cumsum(keep) - 1)[hits]
        changed = np.concatenate([moved, np.maximum(moved - 1, 0)])  # only pairs with a joined symbol are new
        symbols, rank, lengths, word = symbols[keep], rank[keep], (lengths - joined)[open_words], word[open_words]
    return counts


def _ranks(symbols: np.ndarray, at: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The merge rank of the symbols at the given places, each with the one that follows."""
    pair = symbols[at] * vocabulary.size + symbols[np.minimum(at + 1, len(symbols) - 1)]
    found = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
    return np.where(vocabulary.pairs[found] == pair, vocabulary.ranks[found], _NO_PAIR)


def _chunks(text: str, vocabulary: Vocabulary) -> tuple[list[str], int]:
    """The text's parts between white space, normalised, and the number of special tokens written out in it."""
    parts = [text]
    if any(token in text for token in vocabulary.special):
        parts = re.split("|".join(map(re.escape, vocabulary.special)), text)
    chunks: list[str] = []
    for part in parts:
        # A capital sigma is lowered by itself, not by its place in the word as str.lower() does.
        part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        odd = any(c in part for c in "\x1c\x1d\x1e\x1f")
        chunks += filter(None, _SPACES.split(part)) if odd else part.split()
    return chunks, len(parts) - 1


def count_tokens(texts: list[str | None], vocabulary: Vocabulary) -> list[int]:
    """Tokens of each text; a missing text has none."""
    counts: list[int] = []
    first = 0
    while first < len(texts):
        chars, end, group = 0, first, []
        while end < len(texts) and (chars < _GROUP_CHARS or end == first):
            group.append(_chunks(texts[end] or "", vocabulary))
            chars += len(texts[end] or "")
            end += 1
        if len(vocabulary.known) > _CACHED_WORDS:
            vocabulary.known.clear()
        _learn({c for chunks, _ in group for c in chunks}.difference(vocabulary.known), vocabulary)
        counts += [sum(map(vocabulary.known.__getitem__, chunks)) + special for chunks, special in group]
        first = end
    return counts


def _learn(chunks: set[str], vocabulary: Vocabulary) -> None:
    if not chunks:
        return
    split = regex.compile(vocabulary.pattern).findall
    new = list(chunks)
    words = split(" ".join(new))
    if "".join(words) == "".join(new):
        last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) - 1
        chunk = np.searchsorted(np.cumsum(np.fromiter(map(len, new), np.int64, len(new))), last, side="right")
    else:  # the pattern leaves characters out, so words don't tell by their lengths where they belong
        each = [split(text) for text in new]
        words = list(itertools.chain.from_iterable(each))
        chunk = np.repeat(np.arange(len(new)), [len(own) for own in each])
    tokens = count_symbols(list(map(str.encode, words)), vocabulary)
    vocabulary.known.update(zip(new, np.bincount(chunk, tokens, len(new)).astype(np.int64).tolist(), strict=True))


_LOADED: dict[str, Vocabulary] = {}


def with_token_counts(documents: DataFrame, tokenizer_path: str, *, text: str = "text",
                      output: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each row's whole text.

    The file is read where the job is started and travels with it. Missing and empty texts count 0; repeated rows are
    counted like any other; an existing column named ``output`` is replaced.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        own = _LOADED.setdefault(tokenizer_path, vocabulary)  # a worker keeps its counted words between tasks
        return pd.Series(count_tokens(texts.tolist(), own), dtype="int64")

    return documents.withColumn(output, counted(F.col(text)))


def run_token_counts(spark: SparkSession, tables: str, *, tokenizer_path: str | None = None,
                     context_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context.

    The vocabulary is word_bpe_49k.json in the folder named by TOKENIZER_DIR unless another is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return with_token_counts(documents, path).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_tokens).alias("over_limit"),
    )
