"""Which tokens of two vocabularies stand for the same text, and how often each pair of them meets.

Both tokenizers cut the same bytes, so the ends of their tokens are two rising lists. Merging these shows every pair of
tokens that overlaps, and the places where both end, which cut a text into groups. The merge is divided by its path:
binary searches on evenly spaced diagonals find where equally long pieces begin, and all pieces of a block of texts are
then merged side by side, one step at a time. Put one after another, their pairs run on across the seams, which stitches
groups that lie on several pieces together.

Corpus-wide counts of pairs are summed from the distinct pairs of each block, and only those return to it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECE = 1_024
_END = np.iinfo(np.int64).max
_BLOCK_BYTES = 4_000_000


@dataclass(frozen=True)
class Vocabularies:
    """The files of a byte-level vocabulary (A) and a piece vocabulary (B), read where the job starts."""

    ranks: bytes
    pieces: bytes

    @classmethod
    def read(cls, ranks_path: str, pieces_path: str) -> Vocabularies:
        with open(ranks_path, "rb") as ranks, open(pieces_path, "rb") as pieces:
            return cls(ranks.read(), pieces.read())


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, files: Vocabularies):
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, files.ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.a_bytes = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode()
                        for k, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, own), np.int64) for own in (self.a_bytes, self.b_bytes))
        self.written = _written_numbers(max(len(self.a_bytes), len(self.b_bytes)))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a space and the text; none where it is missing or empty, or a token changes its bytes."""
        if text:
            a, b, data = self.a.encode_ordinary(f" {text}"), self.b.encode(text), f" {text}".encode()
            if b"".join(map(self.b_bytes.__getitem__, b)) == data == self.a.decode_bytes(a):
                return np.array(a, np.int32), np.array(b, np.int32)
        return np.empty(0, np.int32), np.empty(0, np.int32)


def _written_numbers(size: int) -> np.ndarray:
    """Numbers in decimal followed by nothing, a comma, a bar or a semicolon, padded with zero bytes."""
    width = len(str(size)) + 1
    rows = [f"{k}{mark}".encode().ljust(width, b"\0") for mark in ("", ",", "|", ";") for k in range(size)]
    return np.frombuffer(b"".join(rows), np.uint8).reshape(4, size, width)


def _diagonals(a: np.ndarray, b: np.ndarray, piece: int) -> np.ndarray:
    """How many ends of ``a`` are among the first 0, piece, 2 x piece ... ends of both; of equal ends a's comes first."""
    at = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(at - len(b), 0), np.minimum(at, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        more = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(at - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(searching & more, middle + 1, low), np.where(searching & ~more, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = _PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, in order, and whether both end at one place.

    ``a`` and ``b`` are the rising ends of the tokens of one text or of several after one another; the last are equal.
    """
    steps = len(a) + len(b)
    if not steps:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    i = _diagonals(a, b, piece)
    j = np.arange(0, steps, piece) - i
    spare = np.full(piece + 1, _END)  # the last piece may be shorter than the others
    a_start, a_end, b_start, b_end = np.r_[0, a, spare], np.r_[a, spare], np.r_[0, b, spare], np.r_[b, spare]
    left, right = np.empty((piece, len(i)), np.int32), np.empty((piece, len(i)), np.int32)
    shared, closed = np.empty(left.shape, bool), np.empty(left.shape, bool)
    for step in range(piece):
        left[step], right[step] = i, j
        end_a, end_b = a_end[i], b_end[j]
        shared[step] = (a_start[i] < end_b) & (b_start[j] < end_a)
        closed[step] = end_a == end_b
        first = end_a <= end_b
        i, j = i + first, j + ~first
    kept = np.flatnonzero(shared.T.ravel()[:steps])
    return left.T.ravel()[kept], right.T.ravel()[kept], closed.T.ravel()[kept]


@dataclass
class Aligned:
    """Texts cut by both tokenizers: tokens and groups per text, the groups written out, and all linked tokens."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]
    link_text: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(texts: list[str | None], tokenizers: Tokenizers) -> Aligned:
    """Groups are written as a1,a2|b1;a3|b2,b3: the numbers of A's tokens, then of B's."""
    tokens = list(zip(*map(tokenizers.encode, texts), strict=True))
    n_a, n_b = (np.fromiter(map(len, own), np.int64, len(texts)) for own in tokens)
    a, b = map(np.concatenate, tokens)
    i, j, closed = overlaps(np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b]))
    text_of = np.repeat(np.arange(len(texts)), n_a)
    last_a, last_b = i[closed], j[closed]
    n_groups = np.bincount(text_of[last_a], minlength=len(texts))

    # In writing, each group's tokens of A come before those of B.
    group_a, group_b = (np.cumsum(np.bincount(last + 1, minlength=n + 1))[:n] for last, n in ((last_a, len(a)), (last_b, len(b))))
    place_a = np.arange(len(a)) + np.r_[0, last_b + 1][group_a]
    place_b = np.arange(len(b)) + (last_a + 1)[group_b]
    number, mark = np.empty(len(a) + len(b), np.int32), np.ones(len(a) + len(b), np.int8)
    number[place_a], number[place_b] = a, b
    mark[place_a[last_a]], mark[place_b[last_b]] = 2, 3
    ends = np.cumsum(n_a + n_b)
    mark[ends[n_a > 0] - 1] = 0
    digits = tokenizers.written[mark, number]
    lengths = np.r_[0, np.cumsum((digits != 0).sum(axis=1))]
    line = digits[digits != 0].tobytes()
    cuts = lengths[np.r_[0, ends]].tolist()
    return Aligned(n_a, n_b, n_groups, [line[x:y] for x, y in zip(cuts, cuts[1:], strict=False)], text_of[i], a[i], b[j])


_LOADED: dict[int, Tokenizers] = {}


def _loaded(files: Vocabularies) -> Tokenizers:
    """The tokenizers of this worker, which keeps them between tasks."""
    key = hash((files.ranks, files.pieces))
    if key not in _LOADED:
        _LOADED[key] = Tokenizers(files)
    return _LOADED[key]


def with_token_groups(documents: DataFrame, files: Vocabularies, *, text: str = "text",
                      output: str = "groups") -> DataFrame:
    """Adds the written groups of each text; '' where it is missing or empty or has no common tokens."""

    @F.pandas_udf("string")
    def written(texts: pd.Series) -> pd.Series:
        return pd.Series([g.decode() for g in align(texts.tolist(), _loaded(files)).groups])

    return documents.withColumn(output, written(F.col(text)))


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.int64)


def _blocks(files: Vocabularies, block_bytes: int):
    """One row per block of texts: its documents, its distinct pairs, and packed, which of them each document has."""

    def block(number: int, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        tokenizers = _loaded(files)
        own = align(texts, tokenizers)
        pair, which = np.unique(own.link_a.astype(np.int64) * len(tokenizers.b_bytes) + own.link_b, return_inverse=True)
        held, times = np.unique(own.link_text * max(len(pair), 1) + which, return_counts=True)
        text, place = np.divmod(held, max(len(pair), 1))
        digests = [hashlib.sha256(g).hexdigest() if g else "" for g in own.groups]
        per_text = [ids, *map(pa.array, (own.n_a, own.n_b, own.n_groups, np.bincount(own.link_text, minlength=len(ids)),
                                         np.bincount(text, minlength=len(ids)), digests))]

        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *map(one, per_text), one(pa.array(pair)), one(pa.array(np.bincount(which, minlength=len(pair)))),
             pa.array([_packed(np.diff(place, prepend=0) % 2**32)], pa.binary()), pa.array([_packed(times)], pa.binary())],
            names=["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_pairs", "groups_sha256", "pair", "times",
                   "places", "repeats"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            start = size = 0
            for k, text in enumerate(texts):
                size += len(text or "")
                if size >= block_bytes or k == len(texts) - 1:
                    yield block(number, batch["doc_id"][start : k + 1], texts[start : k + 1])
                    number, start, size = number + 1, k + 1, 0

    return blocks


def _summed(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their pairs added up."""
    row = {name: block[name][0] for name in block.column_names}
    order = np.argsort(pairs["pair"].to_numpy())
    total, best = pairs["total"].to_numpy()[order], pairs["best"].to_numpy()[order]
    times = _unpacked(row["repeats"].as_py())
    place = np.cumsum(_unpacked(row["places"].as_py())) % 2**32
    text = np.repeat(np.arange(len(row["doc_id"])), row["n_pairs"].values.to_numpy())
    n_best, count_sum = np.zeros(len(row["doc_id"]), np.int64), np.zeros(len(row["doc_id"]), np.int64)
    if len(place):
        np.add.at(n_best, text, times * best[place])
        np.add.at(count_sum, text, times * total[place])
    kept = {c: row[c].values for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    return pa.table(kept | {"n_best": n_best, "count_sum": count_sum, "groups_sha256": row["groups_sha256"].values})


def corpus_alignment(documents: DataFrame, files: Vocabularies, *, doc_id: str = "doc_id", text: str = "text",
                     block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """One row per document row: tokens of both vocabularies, groups, links, and how common its links are in the corpus.

    A link is a pair of tokens that share bytes; n_best counts those whose pair is as frequent as any with the same token
    of B, and count_sum adds up the corpus-wide counts of the pairs. Texts that are missing or empty, or whose bytes a
    tokenizer changes, have zeros and no checksum. Repeated rows count once each.
    """
    spark = documents.sparkSession
    kind = documents.select(doc_id).dtypes[0][1]
    numbers = ", ".join(f"{c} array<long>" for c in ("n_a", "n_b", "n_groups", "n_links", "n_pairs"))
    path = f"{new_work_dir(spark, 'alignment')}/blocks"
    documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _blocks(files, block_bytes), f"block long, doc_id array<{kind}>, {numbers}, groups_sha256 array<string>, "
        "pair array<long>, times array<long>, places binary, repeats binary").write.parquet(path)
    blocks = spark.read.parquet(path)

    pairs = blocks.select("block", F.explode(F.arrays_zip("pair", "times")).alias("p")).select("block", "p.*")
    width = len(_loaded(files).b_bytes)
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.col("pair") % width))  # no more rows than A has tokens
    known = pairs.select(F.col("block").alias("home"), "pair").join(
        totals.select("pair", "total", (F.col("total") == highest).alias("best")), "pair")
    return blocks.drop("pair", "times").groupBy("block").cogroup(known.groupBy("home")).applyInArrow(
        _summed, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups_sha256 string")


def run_token_alignment(spark: SparkSession, tables: str, *, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document.

    The vocabularies are byte_bpe_50k, by its ranks, and piece_bpe_32k in the folder ``tokenizers`` or TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = Vocabularies.read(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    return corpus_alignment(spark.read.parquet(f"{tables}/documents.parquet"), files)
