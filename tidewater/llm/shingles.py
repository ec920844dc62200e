"""Word and shingle hashes of one text, as numpy arrays.

Words are the runs between white space of the lower-cased text.  Hashes are
64 bits wide and the same in every process.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order; an absent text has no words."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` successive words; a shorter text has none."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    hashes = words[:count].copy()
    for k in range(1, n):
        hashes ^= hashes >> _SHIFT
        hashes *= _MIX
        hashes += words[k : k + count]
    hashes ^= hashes >> _SHIFT
    return hashes * _MIX


def shingle_set(text: str | None, n: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's word ``n``-grams.

    A text of fewer than ``n`` words is one shingle; one without words has none.
    """
    words = word_hashes(text)
    hashes = np.sort(ngram_hashes(words, min(n, max(len(words), 1))))
    if len(hashes) < 2:
        return hashes
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
