"""Fixed phrases of a corpus: runs of two or three words that stand together more often than their parts.

Phrases are mined with a sample first.  Whatever the sample repeats is proposed.
A pass over all texts then counts, exactly, every word, every pair of proposed
words and every triple of proposed pairs: the proposals and their border, that is
the phrases just outside them.  A frequent phrase in the border shows that the
proposals were too few; it joins them, and another pass counts what that brings
into reach, until no frequent phrase lies outside.  As a phrase is never more
frequent than its parts, none is missed.

Proposals reach the workers as bit maps of fixed size.  Two phrases that share a
bit only cost some needless counting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.tables import read
from tidewater.session import run_folder

_BITS = 26  # of a key; 2 to this power is the size of a bit map
_BATCH_BYTES, _HELD, _ROWS = 1_000_000, 1_500_000, 100_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KINDS = np.zeros(256, np.uint8)  # of bytes: 0 in a word, 1 between words, 2 between pieces of text
_KINDS[[0x20, 0x09]] = 1
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
_COUNTS = "size int, key long, n long"
_NAMES = "key long, size int, lang string, language long, phrase string, left1 long, right1 long, left2 long, right2 long"


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2 to the 64."""
    inverse = pow(int(_FACTOR), -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.full(length, factor, np.uint64)) for factor in (_FACTOR, np.uint64(inverse)))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


class _Scan:
    """The words of some texts, the keys of all runs of one to three of them, and where each run may stand."""

    def __init__(self, texts: list[str], langs: list[str]):
        raw = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
        self.data, self.langs = b"\n".join(raw) + b"\n", langs
        data = np.frombuffer(self.data, np.uint8)
        powers, inverses = _powers(1 << (len(data) + 1).bit_length())
        kinds = _KINDS[data]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[: len(data)]))
        self.text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), self.starts, "right")
        self.languages = np.array([hash_text(lang) for lang in langs], np.uint64)
        words = _mixed((sums[self.ends] - sums[self.starts]) * inverses[self.starts] + self.languages[self.text])
        piece = np.cumsum(kinds == 2)[self.starts]
        joined = piece[1:] == piece[:-1]
        self.keys = [words]
        for length in (1, 2):
            self.keys.append(_mixed(self.keys[-1][:-1] * np.uint64(0xA0761D6478BD642F) + words[length:]))
        self.valid = [joined, joined[1:] & joined[:-1]]


def hash_text(text: str) -> int:
    """A 64-bit hash of a short text, the same in every process."""
    data = text.encode("utf-8", "surrogatepass")
    return sum((byte + 1) * pow(int(_FACTOR), i + 1, 1 << 64) for i, byte in enumerate(data)) * 0xD6E8FEB86659FD93 % (1 << 64)


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` a bit map holds: those for which both bits are set."""
    held = np.ones(len(keys), bool)
    for skipped in (0, _BITS):
        place = (keys << np.uint64(skipped)) >> np.uint64(64 - _BITS)
        held &= (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return held


def _bit_map(keys: DataFrame) -> np.ndarray:
    """The bit map of a table of keys, put together by Spark; its size doesn't depend on their number."""
    places = [F.shiftrightunsigned(F.shiftleft("key", skipped), 64 - _BITS) for skipped in (0, _BITS)]
    places = keys.select(F.explode(F.array(*places)).alias("place"))
    found = places.groupBy((F.shiftright("place", 6)).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << _BITS - 6, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _scans(batches: Iterator[pa.RecordBatch]) -> Iterator[_Scan]:
    for batch in batches:
        texts, langs, size = [], [], 0
        for lang, text in zip(batch.column(0), batch.column(1)):
            texts.append(text.as_py())
            langs.append(lang.as_py())
            size += len(texts[-1])
            if size > _BATCH_BYTES:
                yield _Scan(texts, langs)
                texts, langs, size = [], [], 0
        if texts:
            yield _Scan(texts, langs)


def _reach(scan: _Scan, proposed: list[np.ndarray] | None) -> list[np.ndarray]:
    """For pairs and triples of words, which have only proposed parts; without proposals, all."""
    if proposed is None:
        return scan.valid
    held = [_holds(bits, keys) for bits, keys in zip(proposed, scan.keys)]
    return [valid & parts[1:] & parts[:-1] for valid, parts in zip(scan.valid, held)]


def _counts(texts: DataFrame, proposed: list[np.ndarray] | None, before: list[np.ndarray] | None, longest: int = 3) -> DataFrame:
    """How often each phrase in reach of ``proposed``, but not of ``before``, occurs; words if there is no ``before``.

    The number of words of each language stands under size 0.
    """
    sent = texts.sparkSession.sparkContext.broadcast((proposed, before))

    def summed(sizes: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for size, held in enumerate(sizes):
            keys, times = np.unique(np.concatenate(held), return_counts=True) if held else ((), ())
            held.clear()
            for start in range(0, len(keys), _ROWS):
                part = keys[start : start + _ROWS].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), size, np.int32)), pa.array(part),
                                                  pa.array(times[start : start + _ROWS].astype(np.int64))], ["size", "key", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, before = sent.value
        sizes: list[list[np.ndarray]] = [[] for _ in range(longest + 1)]
        for scan in _scans(batches):
            reach = _reach(scan, proposed)
            if before is None:
                sizes[0].append(scan.languages[scan.text])
                sizes[1].append(scan.keys[0])
            else:
                reach = [now & ~then for now, then in zip(reach, _reach(scan, before))]
            for size in range(2, longest + 1):
                sizes[size].append(scan.keys[size - 1][reach[size - 2]])
            if sum(len(keys) for held in sizes[1:] for keys in held) > _HELD:
                yield from summed(sizes)
        yield from summed(sizes)

    return texts.mapInArrow(counted, _COUNTS).groupBy("size", "key").agg(F.sum("n").alias("n"))


def _named(texts: DataFrame, frequent: list[np.ndarray]) -> DataFrame:
    """The wording of the phrases whose keys ``frequent`` holds, and the keys of their parts when cut after one word or two."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)
    names = [field.split()[0] for field in _NAMES.split(", ")]

    def rows(scan: _Scan, size: int, at: np.ndarray) -> pa.RecordBatch:
        words, pairs, _ = keys = [keys.view(np.int64) for keys in scan.keys]
        phrases = [b" ".join([scan.data[scan.starts[j] : scan.ends[j]] for j in range(i, i + size)]).decode("utf-8", "replace") for i in at.tolist()]
        second = [pairs[at], words[at + 2]] if size == 3 else [np.zeros(len(at), np.int64)] * 2
        text = scan.text[at]
        columns = [keys[size - 1][at], np.full(len(at), size, np.int32), [scan.langs[i] for i in text.tolist()], scan.languages[text].view(np.int64),
                   phrases, words[at], (words if size == 2 else pairs)[at + 1], *second]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for scan in _scans(batches):
            for size in (2, 3):
                places = np.flatnonzero(scan.valid[size - 2] & _holds(sent.value[size - 2], scan.keys[size - 1]))
                keys, first = np.unique(scan.keys[size - 1][places], return_index=True)
                new = ~np.isin(keys, seen, assume_unique=True)
                seen = np.union1d(seen, keys[new]) if len(seen) < _HELD else keys[new]
                places = places[first[new]]
                for start in range(0, len(places), _ROWS // 10):
                    yield rows(scan, size, places[start : start + _ROWS // 10])

    return texts.mapInArrow(named, _NAMES).groupBy("key").agg(*[F.any_value(name).alias(name) for name in names[1:]])


def frequent_phrases(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", *, min_count: int = 10,
                     one_in: int = 16) -> tuple[DataFrame, DataFrame]:
    """Counts of all words and phrases that occur ``min_count`` times, and the wording of the phrases.

    The sample is one document ``one_in`` so many; it decides how many passes
    are needed, not what is found.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = _counts(texts.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0), None, None, 2).where("n > 1")
    sample.write.parquet(f"{folder}/sample")
    sample = spark.read.schema(_COUNTS).parquet(f"{folder}/sample")
    proposed, before, paths = [_bit_map(sample.where(F.col("size") == size)) for size in (1, 2)], None, []
    while True:
        paths.append(f"{folder}/pass-{len(paths)}")
        _counts(texts, proposed, before).where((F.col("n") >= min_count) | (F.col("size") == 0)).write.parquet(paths[-1])
        counts = spark.read.schema(_COUNTS).parquet(*paths)
        frequent = [_bit_map(counts.where(F.col("size") == size)) for size in (1, 2)]
        wider = [now | found for now, found in zip(proposed, frequent)]
        if all(np.array_equal(now, then) for now, then in zip(wider, proposed)):
            break
        proposed, before = wider, proposed
    unnamed, found = counts.where("size > 1").select("size", "key"), []
    for share in (64, 8, 1):  # most phrases are named by few documents, so that few are named again and again
        chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
        bits = [_bit_map(unnamed.where(F.col("size") == size)) for size in (2, 3)]
        found.append(f"{folder}/names-{share}")
        _named(chosen, bits).join(unnamed.select("key"), "key", "left_semi").write.parquet(found[-1])
        names = spark.read.schema(_NAMES).parquet(*found)
        unnamed = counts.where("size > 1").select("size", "key").join(names.select("key"), "key", "left_anti")
    return counts, names


def _score(whole: Column, left: Column, right: Column) -> Column:
    """A millionth of the share that ``whole`` has in both its parts, rounded down, in whole numbers of up to 38 digits."""
    whole, left, right = (count.cast("decimal(19,0)") for count in (whole, left, right))
    return F.call_function("div", whole * whole * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", *, min_count: int = 10, top: int = 2000, **options) -> DataFrame:
    """The ``top`` phrases of each language with their counts and scores.

    Words are runs without blanks, A to Z in lower case; phrases don't cross
    marks such as commas or line breaks.  ``a`` counts the phrase, ``l`` and
    ``r`` its parts at the cut where it holds together least, ``n`` all words of
    the language.  A phrase is left out if a longer one holds it at least every
    other time.  Repeated rows count as often as they occur; null texts are
    empty, and null languages count as ``und``.
    """
    counts, names = frequent_phrases(documents, text_col, lang_col, min_count=min_count, **options)
    phrases = names.join(counts.where("size > 1").select("key", F.col("n").alias("a")), "key")
    cuts = [F.struct(F.lit(cut).alias("cut"), F.lit(side).alias("side"), F.col(f"{side}{cut}").alias("of")) for cut in (1, 2) for side in ("left", "right")]
    parts = phrases.select("key", "size", "a", F.explode(F.slice(F.array(*cuts), 1, 2 * F.col("size") - 2)).alias("part")).select("key", "size", "a", "part.*")
    known = parts.join(counts.where("size > 0").select(F.col("key").alias("of"), "n"), "of")
    sides = known.groupBy("key", "a", "cut").agg(*[F.max(F.when(F.col("side") == side, F.col("n"))).alias(side[0]) for side in ("left", "right")])
    scored = sides.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    best = scored.groupBy("key").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    longer = parts.where("size = 3").groupBy(F.col("of").alias("key")).agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, "key", "left").where("size = 3 or longer is null or 100 * longer < 50 * a").join(best, "key")
    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    # Ranking parts of a language first leaves the last step a number of rows that doesn't grow.
    kept = kept.withColumn("part", F.pmod("key", F.lit(32)))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select(F.col("key").alias("language"), "n")
    return ranked.join(totals, "language").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n",
                                                  F.col("best.score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of every language of the documents."""
    return collocations(read(spark, tables_dir, "documents"))
