"""Tokenising, letter counts and neighbourhood scores on small texts."""

import unicodedata
from collections import Counter

from tidewater.operators import text as ops
from tidewater.plans import text as jobs
from tidewater.sources.tables import read_table


def _lines(spark, texts, doc="d"):
    return spark.createDataFrame([(doc, i + 1, t) for i, t in enumerate(texts)], "doc_id string, line_no int, line string")


def _scores(spark, mapping):
    return ops.score_map(spark.createDataFrame(list(mapping.items()), "letter string, score int"))


def test_tokenize_deletes_non_letters(spark):
    out = [r["word"] for r in ops.tokenize(_lines(spark, ["Don't - stop 42 now", "café  x"])).orderBy("line_no", "pos").collect()]
    assert out == ["dont", "stop", "now", "caf", "x"]


def test_letter_counts_fold_case(spark):
    out = {r["letter"]: r["n"] for r in ops.letter_counts(_lines(spark, ["aab", "Ab"])).collect()}
    assert out == {"a": 3, "b": 2}


def test_letter_bands(spark):
    counts = spark.createDataFrame(list(zip("abcdefgh", [137, 20, 16, 12, 8, 4, 2, 1])), "letter string, n long")
    out = [r["score"] for r in ops.letter_scores(counts).orderBy("letter").collect()]
    assert out == [0, 0, 1, 2, 4, 8, 16, 32]


def test_line_and_corpus_neighbourhoods(spark):
    lines = _lines(spark, ["a b c a b c a"])
    scores = _scores(spark, {"a": 1, "b": 2, "c": 4})
    line = sorted((r["word"], r["score"]) for r in ops.line_neighbourhoods(lines, scores).collect())
    assert line == [("a", 12), ("b", 10), ("c", 6)]
    corpus = {r["word"]: r["mean_score"] for r in ops.corpus_neighbourhood_mean(lines, scores).collect()}
    assert corpus == {"a": 8.0, "b": 8.0, "c": 5.0}


def test_corpus_frames_cross_lines_and_files(spark):
    lines = spark.createDataFrame(
        [("d1", 1, "a"), ("d1", 2, ""), ("d1", 3, "b c"), ("d2", 1, "a"), ("d3", 1, "c")],
        "doc_id string, line_no int, line string",
    )
    scores = _scores(spark, {"a": 1, "b": 2, "c": 4})
    # sequence a b c a c (scores 1 2 4 1 4)
    want = {"a": (6 + 10) / 2, "b": 6.0, "c": (8 + 5) / 2}
    for parts in (1, 2, 4):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        got = {r["word"]: r["mean_score"] for r in ops.corpus_neighbourhood_mean(lines, scores).collect()}
        assert got == want
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_median_even_count(spark):
    values = spark.createDataFrame([("w", s) for s in [1, 2, 3, 10]] + [("v", 5)], "word string, score int")
    out = {r["word"]: (r["median_score"], r["positions"]) for r in ops.neighbourhood_median(values).collect()}
    assert out == {"w": (2.5, 4), "v": (5.0, 1)}


def test_unicode_letter_counts_brute_force(spark, sf001):
    lines = [r["line"] for r in read_table(spark, sf001, "corpus_lines").select("line").collect()]
    want = Counter()
    for line in lines:
        for ch in line:
            if unicodedata.category(ch).startswith("L"):
                low = ch.lower()
                want[low if len(low) == 1 else ch] += 1
    got = {r["letter"]: r["n"] for r in jobs.letter_counts_unicode(spark, sf001).collect()}
    assert got == dict(want)


def test_corpus_mean_ordered(spark, sf001):
    words = [r["word"] for r in jobs.corpus_neighborhood_mean(spark, sf001).select("word").collect()]
    assert words == sorted(words)


def test_small_batches_of_lines_change_nothing(spark, odd):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    whole = jobs.corpus_neighborhood_mean(spark, odd).collect()
    spark.conf.set(setting, "3")
    try:
        assert jobs.corpus_neighborhood_mean(spark, odd).collect() == whole and whole
    finally:
        spark.conf.set(setting, before)
