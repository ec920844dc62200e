"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Each word shingle is hashed once.  The high bits of the hash choose one of
``BINS`` bins, which keeps its smallest value.  An empty bin takes the value of
a filled one that a fixed pseudo-random sequence of its own leads to, so
two texts that fill the same bins borrow alike (optimal densification).  The
fingerprint holds the lowest four bits of every bin, one hexadecimal digit each,
after a hash with the bin number, so that bins with a borrowed value agree by
chance one by one and not all at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
_LOW = 63 - BINS.bit_length() + 1  # bits of a hash below its bin number
_LAST = (1 << _LOW) - 1  # the largest value in a bin marks it as empty
_TRIES = 8
#: For each try, the bin that an empty bin looks into.
_PROBES = np.random.default_rng(20240601).integers(0, BINS, (_TRIES, BINS)).tolist()


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(text: Column, words: int) -> Column:
    """Hashes from 0 to 2^63 of all runs of ``words`` words; a shorter text is one shingle, one without words has none."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")
    hashed = F.transform(found, lambda word: F.xxhash64(word))

    def runs(hashes: Column) -> Column:
        run = lambda start: F.xxhash64(*[F.get(hashes, start + k) for k in range(words)])
        return F.when(F.size(hashes) >= words, F.transform(F.sequence(F.lit(0), F.size(hashes) - words), run)).when(
            F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))

    return F.transform(_with(hashed, runs), lambda value: F.shiftrightunsigned(value, 1))


def _bins(shingles: Column) -> Column:
    """The smallest hash of each bin in order, null for an empty bin."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), _LOW) + F.lit(_LAST))
    in_bin = lambda value: F.shiftright(value, _LOW)
    first = lambda ordered: F.filter(ordered, lambda x, i: (i == 0) | (in_bin(x) != in_bin(F.get(ordered, i - 1))))
    smallest = _with(F.sort_array(F.concat(shingles, ends)), first)
    return F.transform(smallest, lambda x: F.when(x.bitwiseAND(F.lit(_LAST)) != _LAST, x))


def _densified(bins: Column) -> Column:
    probes = [F.lit(row) for row in _PROBES]

    def fill(bins: Column) -> Column:
        numbered = F.transform(bins, lambda x, i: F.struct(i.alias("bin"), x.alias("value")))
        return _with(F.filter(numbered, lambda b: b["value"].isNotNull()), lambda full: F.transform(bins, lambda x, i: F.coalesce(
            x, *[F.get(bins, F.get(row, i)) for row in probes],
            # Few bins are full: the one that comes first in an order of this bin's own.
            F.array_min(F.transform(full, lambda b: F.struct(F.xxhash64(i, b["bin"]).alias("order"), b["value"].alias("value"))))["value"])))

    return _with(bins, fill)


def fingerprint(text: Column, words: int = 5) -> Column:
    """The fingerprint of a text, a string of 256 hexadecimal digits.

    Words are what white space separates, in lower case.  Equal texts have equal
    fingerprints; a null text counts as empty, and an empty one has only zeros.
    """
    low = lambda x, i: F.when(x.isNull(), 0).otherwise(F.xxhash64(x, i).bitwiseAND(F.lit(15)))
    return F.lower(F.array_join(F.transform(_densified(_bins(_shingles(text, words))), lambda x, i: F.hex(low(x, i))), ""))


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity of two texts from their fingerprints, from 0 to 1.

    Of the bins that differ, one in 16 agrees by chance in its four bits; the
    estimate is corrected for that.
    """
    same = F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b)
    share = F.size(F.filter(same, lambda x: x)) / F.lit(float(BINS))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), (share - 1 / 16) / (1 - 1 / 16)))


def with_fingerprint(documents: DataFrame, text_col: str = "text", into: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of each text; a column named ``into`` is replaced."""
    return documents.withColumn(into, fingerprint(F.col(text_col)))
