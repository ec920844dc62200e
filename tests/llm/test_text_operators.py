"""Operators that give each document or page a result of its own."""

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import fingerprints, html_text, language_id, lm_scoring, token_counts

ODD_TEXTS = [None, "", " \n\t ", "a", "one two", "ﬁ 中文 \U0001f600 É", "word " * 30_000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd_texts(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score string")


def test_language_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf001).join(known, "doc_id").where("held_out")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 200 and right > 0.97


def test_language_of_odd_texts(spark, odd_texts):
    teach = spark.createDataFrame([("der die und das", "de"), ("the and of that", "en"), ("le la et les", "fr"), (None, "es"), ("x", None)],
                                  "text string, lang string")
    rows = language_id.identify(odd_texts, language_id.fit(teach)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:3]] == ["und"] * 3 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["lang_pred"] in ("de", "en", "fr") for r in rows[3:])
    nothing = language_id.fit(teach.where("false"))
    assert {r["lang_pred"] for r in language_id.identify(odd_texts, nothing).collect()} == {"und"}
    assert language_id.identify(odd_texts.where("false"), nothing).count() == 0


def test_unidentified_documents_go_and_labels_are_filled_in(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "123 !!", "en"), (4, "the dog and the cat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["lang"] for r in language_id.keep_identified(docs).collect()}
    assert kept == {1: "en", 2: "de", 4: "en"}


def test_few_labels_follow_the_same_rule(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").where("lang is not null and n_chars > 1000").limit(16)
    other = spark.createDataFrame([(-3, "Все люди рождаются свободными и равными", None)], known.schema)
    assert -3 not in {r["doc_id"] for r in language_id.keep_identified(known.union(other)).collect()}


def test_documents_in_an_unlearned_language_go(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    letters = np.random.default_rng(0).choice(list("abcdefghijklmnopqrstuvwxyz     "), 2000)
    finnish = ("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, "
               "ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.")
    others = spark.createDataFrame([(-1, finnish, None), (-2, "".join(letters), None), (-3, "Все люди рождаются свободными", None)], known.schema)
    kept = {r["doc_id"] for r in language_id.keep_identified(known.union(others)).select("doc_id").collect()}
    assert not kept & {-1, -2, -3} and len(kept) >= 0.99 * known.count()


# The pages below are made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="with-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu</a></ul></nav><div id="cookie-notice">We use cookies, do accept.</div>
<article><h1>Title</h1><p>First &amp; long   paragraph of the article, with a <a href="x">link</a> in it.<br>Next line.<p><b>Second one,
which is not closed, with enough words to count.<form>Search <input></form><section class="comments"><p>I like this!</p></section></article>
<aside>More</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == (
        "Title\n\nFirst & long paragraph of the article, with a link in it. Next line.\n\n"
        "Second one, which is not closed, with enough words to count.")


def test_main_text_without_semantic_elements():
    page = ("<div class=top-menu><a href=/>Home</a> <a href=/b>Blog</a></div><div><div><p>A paragraph with a good number of words in it.</p>"
            "<p>And another one that goes on for a while longer.</p></div></div><div class=footer>Imprint</div>")
    assert html_text.main_text(page) == "A paragraph with a good number of words in it.\n\nAnd another one that goes on for a while longer."


def test_main_text_in_several_blocks_under_the_body():
    one, two, three = (f"Paragraph {n} has a good number of words in it, and it goes on for a while." for n in ("one", "two", "three"))
    page = (f"<body><div><a href=/>Home</a> <a href=/b>Blog</a></div><h1>Title</h1><div><p>{one}</p><p>{two}</p></div>"
            f"<h2>Part</h2><div><p>{three}</p><p>{one}</p><p>{two}</p></div><div><a href=/c>More</a></div></body>")
    assert html_text.main_text(page) == "\n\n".join(["Title", one, two, "Part", three, one, two])


@pytest.mark.parametrize("tag", ["article", "section"])
def test_a_longer_sidebar_is_no_article(tag):
    text = "The article is short, but it has some words to say and says them in a single paragraph."
    side = "".join(f"<p>Teaser number {n} is about something else that could be of interest to you.</p>" for n in range(2))
    page = f'<body><{tag}><h1 id="Social_impact">Title</h1><p id="ad-hoc">{text}</p></{tag}><div class="left-sidebar">{side}</div></body>'
    assert html_text.main_text(page) == f"Title\n\n{text}"


def test_names_and_titles_of_parts_cost_no_text():
    page = """<body class="sidebar"><div id="nav"><article><p class="notice">A paragraph that is named like a notice, with words.</p>
<p>See <a title="The hidden fortress" href="/x?aria-hidden=true">the film</a> and what it says about banners.</p>
<p hidden>Not this.</p><div style="display: none">Nor this.</div></article></div></body>"""
    assert html_text.main_text(page) == ("A paragraph that is named like a notice, with words.\n\n"
                                         "See the film and what it says about banners.")


def test_deep_pages_take_seconds():
    start = time.monotonic()
    assert html_text.main_text("<table><tr><td>" + "<div>" * 100_000 + "deep<p>er") == "deep\n\ner"
    assert time.monotonic() - start < 20


def test_main_text_of_no_pages(spark):
    assert html_text.extract_text(spark.createDataFrame([], "html string")).count() == 0


def test_main_text_of_odd_pages(spark):
    pages = ["", None, "plain words", "<p>cut off in a t", "<p>a<", "<div>" * 3000 + "deep" + "</div>" * 3000, "<script>never closed"]
    rows = html_text.extract_text(spark.createDataFrame([(p, 1) for p in pages], "html string, text int")).collect()
    assert [r["text"] for r in rows] == ["", "", "plain words", "cut off in a t", "a<", "deep", ""]


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprint_likeness_follows_jaccard(spark):
    rng = np.random.default_rng(5)
    words = [f"w{n}" for n in rng.integers(0, 5000, 800)]
    pairs = [(" ".join(words), " ".join(words[cut:] + [f"x{n}" for n in range(cut)])) for cut in range(0, 800, 40)]
    pairs += [("one two", "one two"), ("one two", "two one"), ("", " \n")]
    one, two = (fingerprints.fingerprint(F.col(c)) for c in ("a", "b"))
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("near", fingerprints.likeness(one, two)).collect()
    errors = []
    for row in rows:
        a, b = _shingles(row["a"]), _shingles(row["b"])
        errors.append(row["near"] - (len(a & b) / len(a | b) if a | b else 1))
    assert max(map(abs, errors)) < 0.15 and abs(np.mean(errors)) < 0.03


def test_fingerprints_of_odd_texts(spark, odd_texts):
    rows = fingerprints.with_fingerprint(odd_texts).orderBy("doc_id").collect()
    marks = [r["fingerprint"] for r in rows]
    assert all(len(m) == 256 for m in marks) and marks[0] == marks[1] == marks[2] == "0" * 256 and marks[7] == marks[8] != marks[4]


def _stupid_backoff(texts):
    """Log scores by the definition, one word after the other, from the runs of all other texts."""
    split = [re.findall(r"[一-鿿]|[^\W_一-鿿]+|[^\w\s]+", (t or "").lower()) for t in texts]
    runs = [Counter(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1)) for w in split]
    grams, size = sum(runs, Counter()), sum(map(len, split))

    def score(gram, own):
        elsewhere = grams[gram] - own[gram]
        if len(gram) == 1:
            return math.log(max(elsewhere, 0.4) / size)
        return math.log(elsewhere / (grams[gram[:-1]] - own[gram[:-1]])) if elsewhere else math.log(0.4) + score(gram[1:], own)

    return [sum(score(tuple(w[max(0, i - 2) : i + 1]), own) for i in range(len(w))) for w, own in zip(split, runs)]


def test_language_model_scores_match_the_definition(spark, odd_texts):
    texts = ODD_TEXTS + ["Same text, here... and same text there!", "one two three", "one two four", "one two three five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chars in (10**6, 10_000):  # in one part, and in several
        rows = lm_scoring.score_documents(docs, part_chars=chars).orderBy("doc_id").collect()
        assert [r["log_score"] for r in rows] == pytest.approx(_stupid_backoff(texts), rel=1e-9)
        assert rows[0]["mean_log_score"] is None and rows[0]["n_words"] == 0


def test_common_words_in_a_senseless_order_score_low(spark):
    fluent = "the old man went down to the river and sat on a stone until the sun was gone".split()
    shuffled = list(np.random.default_rng(1).permutation(fluent))
    docs = spark.createDataFrame([(i, " ".join(fluent)) for i in range(20)] + [(20, " ".join(shuffled))], "doc_id long, text string")
    scores = {r["doc_id"]: r["mean_log_score"] for r in lm_scoring.score_documents(docs).collect()}
    assert scores[20] < scores[0] - 3


def test_texts_that_occur_twice_score_apart(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 50, 60)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], None])), "doc_id long, text string")
    scores = {r["doc_id"]: r["mean_log_score"] for r in lm_scoring.score_documents(docs).collect()}
    assert scores[0] == scores[40] > max(scores[i] for i in range(1, 40)) + 2
    assert lm_scoring.score_documents(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks(spark):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def test_token_counts_add_up_to_the_encoding(spark, odd_texts, ranks):
    docs = odd_texts.union(spark.createDataFrame([(20, "Ein Satz.\n\n\nNoch  einer\n", "x")], odd_texts.schema))
    counted = {r[0]: r[1] for r in token_counts.count_tokens(docs, ranks).groupBy("doc_id").agg(F.sum("n_tokens")).collect()}
    encoder, _ = token_counts._encoder(ranks.value)
    assert counted == {r["doc_id"]: len(encoder.encode_ordinary(r["text"] or "")) for r in docs.collect()}


def test_a_token_belongs_to_the_section_of_its_first_character(spark, ranks):
    text = "hello world, hello"
    starts = token_counts.token_starts(text, ranks.value)
    docs = spark.createDataFrame([(1, text, [(0, 7), (9, 12)]), (2, text, None), (3, "", [])], "doc_id long, text string, parts array<struct<start:int,end:int>>")
    rows = {(r["doc_id"], r["section"]): r["n_tokens"] for r in token_counts.count_tokens(docs, ranks, sections_col="parts").collect()}
    first, second = int((starts < 7).sum()), int(((starts >= 9) & (starts < 12)).sum())
    assert rows == {(1, 0): first, (1, 1): second, (1, -1): len(starts) - first - second, (2, -1): len(starts)}


def test_token_places_beyond_ascii(ranks):
    encoder, _ = token_counts._encoder(ranks.value)
    for text in ("naïve Ünïcode, 中文字 und 👩‍👩‍👧 mixed", "é" * 50, "日本語" * 20 + " ascii"):
        bytes_before = np.cumsum([0] + [len(c.encode()) for c in text])
        starts = np.cumsum([0] + [len(t) for t in encoder.decode_tokens_bytes(encoder.encode_ordinary(text))])[:-1]
        assert token_counts.token_starts(text, ranks.value).tolist() == [int(np.searchsorted(bytes_before, b, "right")) - 1 for b in starts]


def test_long_runs_of_blanks(spark, ranks):
    encoder, _ = token_counts._encoder(ranks.value)
    for text in ("a" + " " * 30_000 + "b", " " * 20_000, "\n" * 20_000 + "x", "x \n" + " \n\t" * 9_000 + "\n", "a" + "\n" * 15_000 + " b" + " " * 12_000):
        assert token_counts._encoded(encoder, text) == encoder.encode_ordinary(text)
    docs = spark.createDataFrame([(2**60 + 1, "a" + " " * 1_000_000 + "b"), (None, "one")], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, ranks).collect()}
    assert got.keys() == {2**60 + 1, None} and got[2**60 + 1] > 100
    assert token_counts.count_tokens(docs.limit(0), ranks).count() == 0
