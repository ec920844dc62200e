"""Phrases against counts of all word runs on small rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm.phrases import collocations

MARKS = re.compile("[.,;:!?\n-\r]")


def _expected(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in MARKS.split(lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < min_count:
                continue
            if any(len(t) == 3 and phrase in (t[:2], t[1:]) and len(phrase) == 2 and 100 * c >= 50 * a and c >= min_count for t, c in f.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("one_in", [1, 7, 10**9])
def test_matches_counts_of_all_runs(spark, one_in):
    rng = random.Random(one_in)
    words = ["New", "york", "city", "the", "of", "Éa", "é", "x\x85y", "-", "rare", "ends.", "a,b", "tab\there"]
    rows = []
    for _ in range(400):
        text = rng.choice([" ", "  ", "\t"]).join(rng.choices(words, range(20, 7, -1), k=rng.randrange(12)))
        rows.append((text.replace("New", "New york") if rng.random() < 0.5 else text, rng.choice(["en", "de", None, "und"])))
    rows += [(None, "en"), ("", None), ("word " * 5000, "en"), ("same old story", "de"), *[("same old story", "de")] * 12, ("one", "fr")]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, key int").repartition(4)
    got = collocations(documents, min_count=10, top=25, one_in=one_in).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 10, 25)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
