"""Letter rarity and the rarity of the words around each word.

Letters are scored by their share of all letter occurrences (rare letters
score high), a word scores the sum of its letters, and a word's
neighbourhood score is the sum of the scores of the two words on each side.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share thresholds and the score of a letter whose share reaches each one;
# a letter below the last threshold scores 32.
SCORE_BANDS = [(0.10, 0), (0.08, 1), (0.06, 2), (0.04, 4), (0.02, 8), (0.01, 16)]
RARE_SCORE = 32

LETTERS = string.ascii_lowercase


def line_words(line: Column) -> Column:
    """Array of the lower-case ASCII words of a line.

    Every character but ASCII letters and the space is deleted (``Don't``
    becomes ``dont``; digits, tabs and accented letters vanish), then the line
    is split on single spaces and empty tokens dropped.
    """
    cleaned = F.lower(F.regexp_replace(line, "[^A-Za-z ]", ""))
    return F.filter(F.split(cleaned, " "), lambda w: F.length(w) > 0)


def tokenize(lines: DataFrame) -> DataFrame:
    """(doc_id, line_no, pos, word): one row per kept token, pos from 0 per line."""
    return lines.select("doc_id", "line_no", F.posexplode(line_words(F.col("line"))).alias("pos", "word")).select(
        "doc_id", "line_no", F.col("pos").cast("int").alias("pos"), "word"
    )


def letter_counts(lines: DataFrame) -> DataFrame:
    """Case-folded counts of a-z over all lines.

    Counted per line as 26 length differences, summed in one aggregate: no
    row per character is ever produced.
    """
    folded = F.lower(F.regexp_replace(F.col("line"), "[^A-Za-z]", ""))
    per_line = lines.select(
        *[(F.length(folded) - F.length(F.replace(folded, F.lit(ch), F.lit("")))).alias(ch) for ch in LETTERS]
    )
    totals = per_line.agg(*[F.sum(ch).alias(ch) for ch in LETTERS])
    stacked = ", ".join(f"'{ch}', `{ch}`" for ch in LETTERS)
    return totals.select(F.expr(f"stack({len(LETTERS)}, {stacked}) as (letter, n)")).filter(
        F.col("n") > 0
    ).select("letter", F.col("n").cast("long").alias("n"))


def letter_counts_unicode(lines: DataFrame) -> DataFrame:
    """Case-folded counts of every letter of any alphabet.

    A letter whose lower-case form is longer than one character counts as
    itself.  Partial aggregation keeps one row per letter per task.
    """
    letters = lines.select(F.explode(F.regexp_extract_all(F.col("line"), F.lit(r"(\p{L})"), 1)).alias("c"))
    folded = F.when(F.length(F.lower("c")) == 1, F.lower("c")).otherwise(F.col("c"))
    return letters.groupBy(folded.alias("letter")).agg(F.count(F.lit(1)).alias("n"))


def band_score(share: Column) -> Column:
    out = F.lit(RARE_SCORE)
    for threshold, score in reversed(SCORE_BANDS):
        out = F.when(share >= threshold, F.lit(score)).otherwise(out)
    return out


def letter_scores(counts: DataFrame) -> DataFrame:
    """(letter, n, share, score) from letter counts (at most one row per letter)."""
    from pyspark.sql.window import Window

    total = F.sum("n").over(Window.partitionBy())
    shared = counts.withColumn("share", F.col("n") / total)
    return shared.select("letter", "n", "share", band_score(F.col("share")).cast("int").alias("score"))


def score_map(scores: DataFrame) -> Column:
    """The letter scores as a literal map column.

    The table has at most 26 rows (one per letter a-z), so it is collected
    and inlined into the expressions instead of joined.
    """
    rows = scores.select("letter", "score").collect()
    if len(rows) > len(LETTERS):
        raise ValueError("letter score table is larger than the alphabet")
    if not rows:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[item for r in rows for item in (F.lit(r["letter"]), F.lit(int(r["score"])))])


def word_score(word: Column, scores: Column) -> Column:
    """Sum of the letter scores of a word, repeats included."""
    return F.aggregate(
        F.split(word, ""), F.lit(0), lambda acc, ch: acc + F.coalesce(F.element_at(scores, ch), F.lit(0))
    )


def line_neighbourhoods(lines: DataFrame, scores: Column, k: int = 2) -> DataFrame:
    """(word, score) for every token with ``k`` words on both sides in its line.

    Computed on each line's array of word scores: no shuffle, no window.
    """
    words = lines.select(line_words(F.col("line")).alias("w"))
    scored = words.select("w", F.transform("w", lambda x: word_score(x, scores)).alias("s")).filter(
        F.size("w") > 2 * k
    )
    positions = scored.select("w", "s", F.explode(F.sequence(F.lit(k), F.size("w") - 1 - k)).alias("p"))
    total = None
    for off in [o for o in range(-k, k + 1) if o != 0]:
        term = F.element_at("s", F.col("p") + 1 + off)
        total = term if total is None else total + term
    return positions.select(F.element_at("w", F.col("p") + 1).alias("word"), total.alias("score"))


def neighbourhood_mean(values: DataFrame) -> DataFrame:
    return values.groupBy("word").agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("positions"))


def neighbourhood_median(values: DataFrame) -> DataFrame:
    """Exact median per word without holding a word's values in one buffer.

    Scores are small integers, so values first collapse to (word, score,
    count) in a partially aggregated shuffle; a frequent word then holds one
    row per distinct score, and the two middle values are found from running
    counts over those rows.
    """
    from pyspark.sql.window import Window

    hist = values.groupBy("word", "score").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("word").orderBy("score")
    running = hist.withColumn("_end", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("c").over(Window.partitionBy("word"))
    )
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)
    start = F.col("_end") - F.col("c")
    marked = running.select(
        "word", "_total",
        F.when((start <= lo) & (lo < F.col("_end")), F.col("score")).alias("_lo"),
        F.when((start <= hi) & (hi < F.col("_end")), F.col("score")).alias("_hi"),
    )
    return marked.groupBy("word").agg(
        ((F.max("_lo") + F.max("_hi")) / 2.0).alias("median_score"),
        F.max("_total").cast("long").alias("positions"),
    )


def corpus_neighbourhoods(lines: DataFrame, scores: Column, k: int = 2) -> DataFrame:
    """(word, sum, count) of neighbourhood scores with the corpus as one sequence.

    Tokens are ordered by (doc_id, line_no, pos); frames cross line and file
    ends and are clipped at the two ends of the corpus.  Lines are
    range-partitioned on (doc_id, line_no) and checkpointed.  A first narrow
    pass (no shuffle) takes the first and last ``k`` token scores of every
    partition, from which the driver works out, per partition, the ``k``
    scores just before and after it (a handful of numbers per partition,
    broadcast to the executors).  Each partition then computes its sums in
    one vectorised pass and adds them up by word within every batch of lines,
    so its memory does not grow with the partition.
    """
    from tidewater.operators.sequence import range_sorted

    words = lines.select("doc_id", "line_no", line_words(F.col("line")).alias("w")).filter(F.size("w") > 0)
    scored = words.select("doc_id", "line_no", "w", F.transform("w", lambda x: word_score(x, scores)).alias("s"))
    ranged = range_sorted(scored, ["doc_id", "line_no"])

    def edge_rows(batches):
        """Per partition: its part id, first ``k`` token scores and last ``k`` token scores."""
        import pandas as pd

        part, head, tail = None, [], []
        for b in batches:
            if len(b) == 0:
                continue
            part = int(b["_part"].iloc[0])
            # every line holds at least one token, so k lines at each end suffice
            for scores in b["s"].iloc[:k]:
                if len(head) < k:
                    head.extend(list(scores)[: k - len(head)])
            for scores in b["s"].iloc[-k:]:
                tail = (tail + list(scores)[-k:])[-k:]
        if part is not None:
            yield pd.DataFrame({"_part": [part], "head": [head], "tail": [tail]})

    edges = ranged.select("_part", "s").mapInPandas(edge_rows, "_part int, head array<int>, tail array<int>").collect()
    parts = sorted(r["_part"] for r in edges)
    first = {r["_part"]: list(r["head"]) for r in edges}
    last = {r["_part"]: list(r["tail"]) for r in edges}
    contexts: dict[int, tuple[list[int], list[int]]] = {}
    running: list[int] = []
    for p in parts:
        contexts[p] = (list(running), [])
        running = (running + last[p])[-k:]
    running = []
    for p in reversed(parts):
        contexts[p] = (contexts[p][0], list(running))
        running = (first[p] + running)[:k]
    # 2k scores per partition: shipped once per executor, not inside every task's closure.
    shared_contexts = lines.sparkSession.sparkContext.broadcast(contexts)

    def sums(batches):
        import numpy as np
        import pandas as pd

        left = right = None
        pend_w = np.array([], dtype=object)
        pend_s = np.zeros(0)

        def window_sums(seq: np.ndarray, count: int) -> np.ndarray:
            c = np.concatenate([[0.0], np.cumsum(seq)])
            j = np.arange(k, k + count)
            return c[j + k + 1] - c[j - k] - seq[j]

        def by_word(words: np.ndarray, totals: np.ndarray) -> pd.DataFrame:
            grouped = pd.DataFrame({"word": words, "score": totals}).groupby("word", sort=False)["score"]
            return grouped.agg(total="sum", n="count").reset_index().astype({"n": "int64"})

        for b in batches:
            if len(b) == 0:
                continue
            if left is None:
                ctx_left, ctx_right = shared_contexts.value[int(b["_part"].iloc[0])]
                left = np.array([0.0] * (k - len(ctx_left)) + [float(v) for v in ctx_left])
                right = np.array([float(v) for v in ctx_right] + [0.0] * (k - len(ctx_right)))
            w = np.concatenate([pend_w, np.concatenate(b["w"].to_numpy())])
            s = np.concatenate([pend_s, np.concatenate(b["s"].to_numpy()).astype(float)])
            ready = len(s) - k
            if ready > 0:
                seq = np.concatenate([left, s])
                yield by_word(w[:ready], window_sums(seq, ready))
                left = seq[ready:ready + k]
                pend_w, pend_s = w[ready:], s[ready:]
            else:
                pend_w, pend_s = w, s
        if left is not None and len(pend_s):
            seq = np.concatenate([left, pend_s, right])
            yield by_word(pend_w, window_sums(seq, len(pend_s)))

    partial = ranged.select("_part", "w", "s").mapInPandas(sums, "word string, total double, n long")
    return partial.groupBy("word").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def corpus_neighbourhood_mean(lines: DataFrame, scores: Column, k: int = 2) -> DataFrame:
    sums = corpus_neighbourhoods(lines, scores, k)
    return sums.select("word", (F.col("total") / F.col("n")).alias("mean_score"), F.col("n").alias("positions")).orderBy("word")
