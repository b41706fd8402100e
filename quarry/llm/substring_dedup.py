"""Removal of passages that an earlier document already holds.

Every window of words has a minimiser: the run of a few words within it whose hash is least. Consecutive windows mostly
share it and travel together, as one string of packed words, to the bucket that the minimiser names. Equal windows have
equal minimisers, so they meet in one bucket, where sorting groups them and shows the first document of each.

A common phrase can be the minimiser of more windows than a bucket should hold. A sample shows such minimisers before the
texts are cut. Their windows go by a longer run of words instead, and where that is too common as well, by all their
words. The choice follows from a window's words alone, so equal windows still meet.

Strings that several documents repeat within one input batch are settled there and then: all but the first document's
copies are known to be repeats, and only that one travels on. So a passage's bucket gets one copy of it per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import WordHashes, spaced_words, window_hashes

_GROUP_CHARS = 8_000_000
_MINIMISER_WORDS = 3
# A minimiser is common only if the sample holds at least so many of its windows.
_LEAST_COMMON = 100
_HASHES = WordHashes()
_SENT = pa.schema([("bucket", pa.int32()), ("doc_id", pa.list_(pa.int64())), ("text_hash", pa.list_(pa.int32())),
                   ("start", pa.list_(pa.int32())), ("count", pa.list_(pa.int32())), ("packed", pa.binary())])
_SENT_TYPE = ("bucket int, doc_id array<long>, text_hash array<int>, start array<int>, count array<int>, "
              "packed binary")


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    total = len(values) - width + 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:total], values[width - size : width - size + total])


def _rows(bucket: np.ndarray, columns: list[np.ndarray], packed: list[bytes | None], starts: np.ndarray):
    """A record batch with one row per stretch of ``columns`` that begins at one of ``starts``."""
    offsets = pa.array(np.r_[starts, len(columns[0])].astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), *lists, pa.array(packed, pa.binary())],
                                      schema=_SENT)


def _merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unites spans of one owner that touch. Spans come sorted by owner and start, with rising ends."""
    if not len(owner):
        return owner, start, end
    new = np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])]
    last = np.r_[new[1:], True]
    return owner[new], start[new], end[last]


def _run_lengths(length: int) -> tuple[int, int]:
    """Words in a minimiser, and in the longer run that takes its place where it is too common."""
    return _MINIMISER_WORDS, (_MINIMISER_WORDS + length + 1) // 2


def _minimisers(hashes: np.ndarray, length: int, common: list[np.ndarray]) -> np.ndarray:
    """What each window of word hashes goes by. ``common`` has the sorted keys that are too common, by run length."""
    short, long = _run_lengths(length)
    least = _least_in_window(window_hashes(hashes, short), length - short + 1)
    if len(common[0]):
        busy = np.isin(least, common[0])
        longer = _least_in_window(window_hashes(hashes, long), length - long + 1)
        least = np.where(busy, longer, least)
        busy &= np.isin(longer, common[1])
        if busy.any():
            least = np.where(busy, window_hashes(hashes, length), least)
    return least


def _common_minimisers(texts: DataFrame, length: int, buckets: int) -> list[np.ndarray]:
    """Minimisers, and longer runs, that stand for more of the windows than an average bucket holds.

    There can be no more than ``buckets`` of either kind. They only decide where windows meet, never what is found.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch["text"]:
                hashes = _HASHES.of(spaced_words(value.as_py()))
                if len(hashes) < length:
                    continue
                for kind, run in enumerate(_run_lengths(length)):
                    least, counts = np.unique(_least_in_window(window_hashes(hashes, run), length - run + 1), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(least), kind, np.int32)), pa.array(least.view(np.int64)), pa.array(counts)],
                        ["kind", "least", "windows"])

    per_key = texts.mapInArrow(counted, "kind int, least long, windows long").groupBy("kind", "least").agg(
        F.sum("windows").alias("windows"))
    totals = per_key.groupBy("kind").agg(F.sum("windows").alias("total"))
    common = per_key.join(F.broadcast(totals), "kind").where(
        (F.col("windows") > F.col("total") / buckets) & (F.col("windows") >= _LEAST_COMMON)).select("kind", "least").collect()
    return [np.sort(np.array([r.least for r in common if r.kind == kind], np.int64).view(np.uint64)) for kind in (0, 1)]


def _cut(ids: np.ndarray, keys: np.ndarray, texts: list[str], length: int, buckets: int,
         common: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Super windows of some texts by bucket, and, with a null string, word spans already known to be repeats."""
    each = [spaced_words(t) for t in texts]
    words = [w for own in each for w in own]
    if len(words) < length:
        return
    counts = np.fromiter(map(len, each), np.int64, len(each))
    owner, first_word = np.repeat(np.arange(len(each)), counts), np.cumsum(counts) - counts
    del each
    least = _minimisers(_HASHES.of(words), length, common)
    starts = np.flatnonzero(owner[: len(least)] == owner[length - 1 :])
    if not len(starts):
        return
    new = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (np.diff(least[starts]) != 0)])
    first, windows = starts[new], np.diff(np.r_[new, len(starts)])
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.r_[0, ends[:-1] + 1]
    del words
    spans = zip(begins[first].tolist(), ends[first + windows + length - 2].tolist(), strict=True)
    pieces = [line[a:b] for a, b in spans]

    digest = np.fromiter(map(xxhash.xxh64_intdigest, pieces), np.uint64, len(pieces))
    doc = owner[first]
    order = np.lexsort((ids[doc], digest))
    leads = np.r_[True, np.diff(digest[order]) != 0]
    lead = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    later = np.flatnonzero(ids[doc[order]] > ids[doc[lead]])
    same = np.fromiter((pieces[a] == pieces[b] for a, b in zip(order[later], lead[later], strict=True)), bool, len(later))
    known = np.sort(order[later[same]])
    place = first - first_word[doc]
    whose, start, end = _merged(doc[known], place[known], (place + windows)[known] + length - 1)
    if len(whose):
        yield _rows(np.array([int(keys[whose[0]]) % buckets]),
                    [ids[whose], keys[whose], start.astype(np.int32), end.astype(np.int32)], [None], np.array([0]))

    travels = np.ones(len(pieces), bool)
    travels[known] = False
    bucket = (least[first] % np.uint64(buckets)).astype(np.int64)
    sent = np.flatnonzero(travels)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    at = np.flatnonzero(np.r_[True, np.diff(bucket[sent]) != 0])
    pack = zstandard.ZstdCompressor(level=3).compress
    packed = [pack(b" ".join([pieces[k] for k in sent[a:b].tolist()])) for a, b in zip(at, [*at[1:], len(sent)], strict=True)]
    yield _rows(bucket[sent[at]], [ids[doc[sent]], keys[doc[sent]], place[sent].astype(np.int32),
                                   windows[sent].astype(np.int32)], packed, at)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def _repeats(rows: list[dict], length: int) -> tuple[np.ndarray, ...]:
    """Of one bucket's windows those that a smaller id also holds, as spans of words: id, text hash, start, end."""
    ids, keys, place, windows = (np.concatenate([r[c] for r in rows]) for c in ("doc_id", "text_hash", "start", "count"))
    unpack = zstandard.ZstdDecompressor().decompress
    numbers = _Numbers()
    words = np.concatenate([np.fromiter(map(numbers.__getitem__, unpack(r["packed"]).split()), np.int64) for r in rows])
    del numbers
    sizes = windows.astype(np.int64) + length - 1
    piece = np.repeat(np.arange(len(ids)), windows)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(windows, dtype=np.int64) - windows, windows)
    starts = (np.cumsum(sizes) - sizes)[piece] + inside
    scattered = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    multiplier = 0x9E3779B97F4A7C15
    while True:
        hashes = window_hashes(scattered ^ (scattered >> np.uint64(32)), length, np.uint64(multiplier))[starts]
        order = np.argsort(hashes, kind="stable")
        equal = np.flatnonzero(np.diff(hashes[order]) == 0)
        a, b = starts[order[equal]], starts[order[equal + 1]]
        if all(np.array_equal(words[a + k], words[b + k]) for k in range(length)):
            break
        multiplier = (multiplier * 6364136223846793005 + 2) % 2**64  # two different windows met: hash anew
    runs = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    least = np.repeat(np.minimum.reduceat(ids[piece[order]], runs), np.diff(np.r_[runs, len(order)]))
    found = np.sort(order[ids[piece[order]] > least])
    start = place[piece[found]] + inside[found]
    owner, start, end = _merged(piece[found], start, start + length)
    return ids[owner], keys[owner], start, end


def repeated_spans(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window_words: int = 13,
                   buckets: int | None = None, sample: float = 0.01) -> DataFrame:
    """Spans (doc_id, text_hash, start, end) of words in windows that a document with a smaller id also holds.

    Words are counted from 0; spans of one document may overlap. There are four buckets for each shuffle partition
    unless given; one bucket's text is held in memory. Documents without an id take no part. ``sample`` is the share of
    documents that is searched for minimisers too common for one bucket; it has no effect on the spans.
    """
    if window_words <= _MINIMISER_WORDS:
        raise ValueError(f"windows need more than {_MINIMISER_WORDS} words")
    buckets = buckets or 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = documents.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.hash(text).alias("text_hash"), F.col(text).alias("text"))
    common = _common_minimisers(own.select("text").sample(sample, seed=1), window_words, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            limits = np.flatnonzero(np.diff(sizes // _GROUP_CHARS)) + 1
            for a, b in zip([0, *limits], [*limits, len(ids)], strict=True):
                yield from _cut(ids[a:b], keys[a:b], batch["text"][a:b].to_pylist(), window_words, buckets, common)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(_repeats(rows, window_words), kinds, strict=True)], names)

        names, kinds = ["doc_id", "text_hash", "start", "end"], [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        waiting, current = [], None
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch[c][k].values.to_numpy() for c in ("doc_id", "text_hash", "start", "count")}
                row["packed"] = batch["packed"][k].as_py()
                if row["packed"] is None:
                    yield pa.RecordBatch.from_arrays([pa.array(row[c]) for c in ("doc_id", "text_hash", "start", "count")], names)
                    continue
                if waiting and current != batch["bucket"][k].as_py():
                    yield spans(waiting)
                    waiting = []
                current = batch["bucket"][k].as_py()
                waiting.append(row)
        if waiting:
            yield spans(waiting)

    dealt = own.mapInArrow(cut, _SENT_TYPE).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(found, "doc_id long, text_hash int, start int, end int")


def remove_repeated_passages(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                             window_words: int = 13, buckets: int | None = None,
                             sample: float = 0.01) -> DataFrame:
    """One row per document row: doc_id, n_words, n_removed and text, its kept words joined by single spaces.

    Missing and empty texts have no words, and rows without an id are kept whole. Rows that share an id are one
    document's: neither is earlier.
    """
    spans = repeated_spans(documents, doc_id=doc_id, text=text, window_words=window_words, buckets=buckets,
                           sample=sample)
    by_text = spans.groupBy("doc_id", "text_hash").agg(F.collect_list("start").alias("starts"),
                                                       F.collect_list("end").alias("ends"))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor(level=1).compress
        return texts.map(lambda t: pack(t.encode()), na_action="ignore")

    # Every text crosses the network to meet its spans; packed one by one, they take two thirds of Spark's own form.
    own = documents.select(F.col(doc_id).alias("doc_id"), F.hash(text).alias("text_hash"),
                           packed(F.col(text)).alias("packed"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def kept(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        rows = []
        for value, a, b in zip(texts, starts, ends, strict=True):
            words = unpack(value).split() if value else []
            total = len(words)
            if a is not None:
                change = np.bincount(a, minlength=total + 1) - np.bincount(b, minlength=total + 1)
                words = [w for w, depth in zip(words, np.cumsum(change).tolist(), strict=False) if not depth]
            rows.append((total, total - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return own.join(by_text, ["doc_id", "text_hash"], "left").select("doc_id", kept("packed", "starts", "ends").alias("k")).select(
        "doc_id", "k.*")


def run_substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeat 13 words of an earlier one, and a checksum of what stays."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"), window_words=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
