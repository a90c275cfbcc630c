"""Word splitting and word hashing shared by the operators that run on NumPy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

# Hashes of words already seen by this worker are reused; the table is emptied when it
# reaches this many entries, which bounds its memory and changes no result.
REMEMBERED_WORDS = 100_000


class WordHashes(dict):
    """Maps a word (bytes) to its 64-bit hash, computing each only once."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and other letters untouched."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that sums of hashes hash well again."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A shorter, non-empty text counts as one run; a text without words has none.
    """
    n = len(word_hashes)
    if not n:
        return word_hashes
    size = min(size, n)
    runs = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        runs = mixed(runs + word_hashes[k:n - size + 1 + k])
    return np.unique(runs)
