"""Word splitting and window hashes shared by the corpus operators; all of it works on UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 500_000

_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_LETTERS = bytes(b if b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def spaced_words(text: str | None) -> list[bytes]:
    """Everything between ASCII white space, unchanged; a missing text has no words."""
    return text.encode().split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased."""
    return text.encode().translate(_LETTERS).split() if text else []


class WordHashes(dict):
    """Remembers the 64-bit hash of every word asked for; emptied when it grows past a fixed size."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, length: int, multiplier: np.uint64 = _MULTIPLIER) -> np.ndarray:
    """A hash for each run of ``length`` consecutive values; empty if there are fewer."""
    count = len(values) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = values[:count].copy()
    for k in range(1, length):
        total *= multiplier
        total += values[k : k + count]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Marks the positions below ``size`` that lie in a window of ``length`` from one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0


def over_texts(function: Callable[[str | None], tuple], texts: list[str | None], columns: list[str]):
    """Applies a function of one text to each of them and returns a pandas table with the given columns."""
    import pandas as pd

    return pd.DataFrame([function(text) for text in texts], columns=columns)
