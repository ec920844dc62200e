"""Language-model scores of documents: stupid backoff over word n-grams, counted over the whole corpus.

Texts are dealt into parts of bounded size.  A part asks for the corpus count of
each of its distinct runs of one to three words once: the runs, as sorted hashes, are
split by range, and whoever holds a range adds up what all parts have seen and
answers each of them.  Every part then scores its texts with exact counts, so no
table of all runs has to fit anywhere, and a very common run costs no more than
a rare one.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read
from tidewater.session import run_folder

ORDER = 3
_BITS = 52  # of a run's hash: few runs in a million share one even among ten billion, and sorted ones pack well
_SPACE, _MARK, _LETTER, _WORD = range(4)
_CODES = 0x33000  # the code points below this hold every letter in common use
#: Scripts written without spaces; each of their characters counts as a word.
_UNSPACED = ((0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0x20000, _CODES))


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    kinds = np.fromiter((_SPACE if chr(c).isspace() else _LETTER if unicodedata.category(chr(c))[0] in "LMN" else _MARK
                         for c in range(_CODES)), np.uint8, _CODES)
    for start, end in _UNSPACED:
        kinds[start:end][kinds[start:end] == _LETTER] = _WORD
    return kinds


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def words(text: str | None) -> np.ndarray:
    """A hash for each word of a text; case is ignored.

    A word is a run of letters and digits or a run of other marks.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[np.minimum(codes, _CODES - 1)] if len(codes) else np.empty(0, np.uint8)
    kinds = np.where(codes < _CODES, kinds, _MARK)
    starts = ((kinds != _SPACE) & ((kinds == _WORD) | (kinds != np.concatenate(([_SPACE], kinds[:-1]))))).nonzero()[0]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(codes)))
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(place.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
    letters = np.where(kinds != _SPACE, codes + np.uint64(1), np.uint64(0))[starts[0]:]
    return _mixed(np.add.reduceat(letters * powers[place], starts - starts[0]))


def runs(text: str | None) -> list[np.ndarray]:
    """For each length from 1 to ``ORDER``, the hashes of the text's runs of so many words, in text order."""
    found = [words(text)]
    for length in range(1, ORDER):
        found.append(_mixed(found[-1][:-1] * np.uint64(0xA0761D6478BD642F) + found[0][length:]))
    return [hashes >> np.uint64(64 - _BITS) for hashes in found]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, first the lowest byte of all, without the high bytes that none of them uses."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + np.ascontiguousarray(numbers, np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    numbers = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1).T
    return numbers.view(np.uint64).ravel()


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays or [np.empty(0, np.uint64)])


def _elsewhere(runs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each run occurs outside its own text."""
    _, place, own = np.unique(runs, return_inverse=True, return_counts=True)
    return totals.astype(np.int64) - own[place]


def _log_scores(counts: list[np.ndarray], backoff: float) -> tuple[float, int]:
    """The summed log scores of a text's words, given how often its runs of each length occur elsewhere.

    For words scored on their own the logarithm of the corpus size is still to
    be taken off; their number comes second.
    """
    scores, alone = np.log(np.maximum(counts[0], backoff)), np.ones(len(counts[0]), bool)
    for length in range(1, ORDER):
        seen = counts[length] > 0
        share = np.log(np.maximum(counts[length], 1) / np.maximum(counts[length - 1][:-1], 1))
        scores[length:] = np.where(seen, share, scores[length:] + np.log(backoff))
        alone[length:] &= ~seen
    return float(scores.sum()), int(alone.sum())


def score_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, backoff: float = 0.4,
                    part_chars: int = 8_000_000) -> DataFrame:
    """``n_words``, ``log_score`` (the sum over the text) and ``mean_log_score`` of every row's text.

    A word's score is its share after the two words before it, as counted in all
    other texts.  If they never have that run, the score is ``backoff`` times the
    one with a word less before it, and a word that they lack counts as seen
    ``backoff`` times.  A text without words
    has a sum of 0 and no mean.  Rows that repeat an id are scored as one text;
    rows without an id are counted but not scored.
    """
    number = F.col(id_col).cast("long")
    texts = documents.select(F.coalesce(number, F.lit(0)).alias("id"), number.isNotNull().alias("named"), F.col(text_col).alias("text"))
    parts = int((texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) // part_chars) + 1
    texts = texts.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int"))

    def asked(part: pd.DataFrame) -> pd.DataFrame:
        found, times = np.unique(_joined([hashes for text in part["text"] for hashes in runs(text)]), return_counts=True)
        edges = np.searchsorted(found, np.array([(i << _BITS) // parts for i in range(parts + 1)], np.uint64))
        rows = [(i, part["part"].iloc[0], int(found[a]), _packed(np.diff(found[a:b])), _packed(times[a:b]))
                for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
        return pd.DataFrame(rows, columns=["range", "part", "first", "steps", "times"])

    def answered(asked: pd.DataFrame) -> pd.DataFrame:
        found = [np.cumsum(np.append(np.uint64(first), _unpacked(steps))) for first, steps in zip(asked["first"], asked["steps"])]
        _, place = np.unique(np.concatenate(found), return_inverse=True)
        totals = np.bincount(place, np.concatenate([_unpacked(times) for times in asked["times"]]))[place].astype(np.uint64)
        ends = np.cumsum([len(hashes) for hashes in found])[:-1]
        return pd.DataFrame({"part": asked["part"], "range": asked["range"], "totals": [_packed(t) for t in np.split(totals, ends)]})

    def scored(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = [runs(text) for text in part["text"]]
        _, place = np.unique(_joined([hashes for text in found for hashes in text]), return_inverse=True)
        totals = _joined([_unpacked(data) for data in answers.sort_values("range")["totals"]])
        rows, start = [], 0
        for number, named, text in zip(part["id"], part["named"], found):
            counts = []
            for hashes in text:
                counts.append(_elsewhere(hashes, totals[place[start : start + len(hashes)]]))
                start += len(hashes)
            rows.append((number, named, len(text[0]), *_log_scores(counts, backoff)))
        return pd.DataFrame(rows, columns=["id", "named", "n_words", "log_score", "alone"])

    questions = texts.groupBy("part").applyInPandas(asked, "range int, part int, first long, steps binary, times binary")
    answers = questions.groupBy("range").applyInPandas(answered, "part int, range int, totals binary")
    schema = "id long, named boolean, n_words long, log_score double, alone long"
    path = f"{run_folder(documents.sparkSession, 'language-model')}/scores"
    texts.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(scored, schema).write.parquet(path)
    rows = documents.sparkSession.read.schema(schema).parquet(path)
    size = float(np.log(rows.agg(F.sum("n_words")).first()[0] or 1))
    sums = rows.where("named").groupBy("id").agg(
        F.sum("n_words").alias("n_words"), F.sum(F.col("log_score") - F.col("alone") * size).alias("log_score"))
    return sums.select(F.col("id").alias(id_col), "n_words", "log_score",
                       F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is under a language model of all documents."""
    return score_documents(read(spark, tables_dir, "documents"))
