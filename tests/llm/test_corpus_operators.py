"""Operators that compare documents with each other, against brute force on small rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import jaccard_join, line_dedup, mixing, nearest, packing
from tidewater.llm.components import connected_components
from tidewater.llm.shingles import shingle_set

LONG = "This line is long enough to count as a repeated one."
SCHEMA = "doc_id long, text string, source string, n_lines string"


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies of three texts, one of them in a large group, with odd rows between them."""
    rng = random.Random(3)
    rows = []
    for number, (size, words) in enumerate([(90, 60), (20, 200), (5, 30)]):
        base = [f"t{number}w{k}" for k in range(words)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(words)] = f"new{rng.randrange(10**6)}"
            rows.append(" ".join(copy))
    rows += [None, "", " ", "one", "one", "one two", "alone " * 2000, LONG] + [f"{LONG.upper()}  \nown {k}" for k in range(6)]
    rng.shuffle(rows)
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3 % 2}", "x") for i, t in enumerate(rows)], SCHEMA)


def _linked(texts, threshold=0.8):
    """Links and the smallest connected id of each text, from all pairs."""
    sets = {i: set(shingle_set(t).tolist()) for i, t in texts.items()}
    links, root = Counter(), {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] | sets[b])
            if a < b and (not both or len(sets[a] & sets[b]) / both >= threshold):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


@pytest.mark.parametrize("block", [512, 16])
def test_similar_documents_match_all_pairs(docs, block):
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.similar_documents(docs, block=block).collect()}
    assert found == _linked({r["doc_id"]: r["text"] for r in docs.collect()})


def test_one_document_of_each_class_stays(docs):
    kept = jaccard_join.one_of_each_class(docs)
    classes = {c for c, _ in _linked({r["doc_id"]: r["text"] for r in docs.collect()}).values()}
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(classes)


def test_pruning_keeps_pairs_at_the_threshold():
    fewest = jaccard_join.fewest_matches(0.8, 1e-4)
    assert list(fewest) == sorted(fewest) and fewest[-1] < 0.8 * jaccard_join.SIGNATURE


def test_no_documents(spark, docs):
    none = docs.where("false")
    assert jaccard_join.similar_documents(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack(none).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**{k: 1 for k in range(1, 61)}, 99: 99, 100: 99}


def test_repeated_lines_go_except_in_the_newest_document(docs):
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs, batches=3, fanout=2).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    newest = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    assert newest
    for i, text in texts.items():
        stay = [line for line in text.split("\n") if newest.get(key(line), i) == i]
        assert (rows[i]["kept"], rows[i]["n_lines"], rows[i]["n_dropped"]) == ("\n".join(stay), len(text.split("\n")), len(text.split("\n")) - len(stay))
    changed = line_dedup.without_repeated_lines(docs)
    assert changed.columns == docs.columns and {r["n_lines"] for r in changed.collect()} == {"x"}


def test_mix_reads_every_document_and_meets_the_repetition_limit(spark):
    rows = [(i, "w " * (i % 9), "big" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, max_passes=3.0, block_tokens=2000, shard_rows=100)
    assert mixed.select("doc_id").distinct().count() == 3000
    tokens = {r["source"]: r["t"] for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("t")).collect()}
    own = {r["source"]: r["t"] for r in mixed.where("pass = 0").groupBy("source").agg(F.sum("n_tokens").alias("t")).collect()}
    assert tokens["big"] == own["big"] and tokens["small"] / own["small"] == pytest.approx(3, abs=0.05)
    blocks = mixed.groupBy("block").agg((F.sum(F.when(F.col("source") == "small", F.col("n_tokens"))) / F.sum("n_tokens")).alias("share")).collect()
    assert len(blocks) > 5 and all(abs(b["share"] - tokens["small"] / sum(tokens.values())) < 0.03 for b in blocks)


def test_mix_to_an_entropy_within_a_budget(spark):
    docs = spark.createDataFrame([(i, "w", "big" if i % 10 else "small") for i in range(2000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, entropy=0.6, budget=2000)
    shares = np.array([r["t"] for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("t")).collect()], float)
    assert abs(shares.sum() - 2000) <= 4
    shares /= shares.sum()
    assert -(shares * np.log(shares)).sum() == pytest.approx(0.6, abs=0.01)


def test_packed_sequences_keep_every_text_and_no_conflict(docs):
    packed = packing.pack(docs, capacity=256, task_rows=50).collect()
    bins, pieces = defaultdict(list), defaultdict(dict)
    for row in packed:
        bins[row["bin_id"]].append(row)
        pieces[row["doc_id"]][row["piece"]] = row["text"]
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert {i: "".join(p[k] for k in sorted(p)) for i, p in pieces.items()} == texts
    same = lambda row: " ".join(texts[row["doc_id"]].lower().split())
    for rows in bins.values():
        assert sum(r["n_tokens"] for r in rows) <= 256
        assert len({r["source"] for r in rows}) == len(rows) == len({same(r) for r in rows})


def test_tightest_bin_without_conflict_matches_a_full_search():
    rng = random.Random(1)
    bins, plain = packing.Bins(50), []
    for _ in range(400):
        length, bits = rng.randint(1, 50), 1 << rng.randrange(4) | rng.choice([0, 16, 32])
        fits = [b for b in plain if b[0] >= length and not b[1] & bits]
        room = min((b[0] for b in fits), default=None)
        number = bins.place(length, bits)
        if room is None:
            assert number == len(plain)
            plain.append([50, 0])
        assert room is None or plain[number][0] == room and not plain[number][1] & bits
        plain[number][0] -= length
        plain[number][1] |= bits


def _vectors(spark, count=3000):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.5 * rng.normal(size=16)).astype("float32").tolist()) for i in range(count)]
    rows += [(count + i, rows[0][1]) for i in range(30)]  # many equal vectors
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0] * 5]
    return rows, spark.createDataFrame(rows + [(5000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")


def test_nearest_vectors_against_brute_force(spark):
    rows, vectors = _vectors(spark)
    found = defaultdict(list)
    for r in nearest.nearest(vectors, F.col("vec_id") % 50 == 0, entries=600, share=0.2, block_rows=100, query_rows=25).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert set(found) == {i for i in ids.tolist() if i % 50 == 0}
    hits = 0
    for i, near in found.items():
        scores = np.round(x @ x[ids == i][0], 12)
        scores[ids == i] = -2
        best = ids[np.lexsort((ids, -scores))[:5]].tolist()
        hits += len(set(best) & {v for v, _ in near})
        assert len(near) == 5 and all(abs(s - scores[ids == v][0]) < 1e-9 for v, s in near)
    assert hits >= 0.9 * 5 * len(found)
    assert [v for v, _ in found[0]] == [3000, 3001, 3002, 3003, 3004]


def test_nearest_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, None)], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest.nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.0)]
    assert nearest.nearest(few.where("vec_id = 2"), F.lit(True)).count() == 0


def test_cells_come_in_order_of_summed_distance():
    one, two = np.array([0.3, 0.1, 0.9]), np.array([0.2, 0.0])
    order = list(nearest.cells_by_distance(one, two))
    assert len(order) == 6 and [one[i] + two[j] for i, j in order] == sorted(a + b for a in one for b in two)


def test_repeated_rows_do_not_hide_other_ids_with_the_same_vector(spark):
    rows = [(1, [1.0, 2.0])] * 8 + [(2, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [2.0, -1.0])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, k=2).collect()
    assert sorted(r["vec_id"] for r in found) == [2, 3]


def test_ids_survive_beside_a_missing_one(spark):
    rows = [(2**60 + 1, "one text", "a"), (2**60 + 3, "another text", "b"), (None, "no id", None), (None, None, "a")]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in packed) == [(0, ""), (0, "no id"), (2**60 + 1, "one text"), (2**60 + 3, "another text")]


def test_texts_under_one_id_are_documents_of_their_own(spark):
    one, two = ("first " * 3 + "text of its own kind here", "second text that has nothing in common with it at all")
    rows = [(1, one, "x"), (1, two, "y"), (1, two, "y"), (2, two, "z"), (3, one + " indeed", "w"), (None, one, "v")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [r.text for r in jaccard_join.one_of_each_class(documents).collect()]
    assert sorted(kept) == sorted([one, one, two] if one + " indeed" not in kept else [one, one, two, one + " indeed"])
    assert jaccard_join.one_of_each_class(documents.limit(0)).count() == 0
