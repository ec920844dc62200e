"""Hash trees and proofs against trees built by hand from lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm.merkle_manifest import folded_root, path_digest, record_digest, with_proofs


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root, and for each leaf the siblings on its way up."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for pair in (nodes[i : i + 2] for i in range(0, len(nodes), 2)):
            for (_, held), (other, _) in zip(pair, pair[::-1]) if len(pair) == 2 else ():
                for i in held:
                    proofs[i].append(other)
            above.append((_hash(*[digest for digest, _ in pair]), [i for _, held in pair for i in held]))
        nodes = above
    return nodes[0][0], proofs


def _expected(rows):
    trees = {}
    for doc, lang, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        trees.setdefault(lang, []).append((doc, leaf))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: _tree([leaf for _, leaf in trees[lang]]) for lang in langs}
    root, upper = _tree([built[lang][0] for lang in langs])
    return sorted(((doc, lang or "", leaf, built[lang][0], root, _hash(*below, *above)) for lang, above in zip(langs, upper)
                   for (doc, leaf), below in zip(trees[lang], built[lang][1])), key=repr)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 5, None: 2, "": 1, "é": 3, "zz": 4}, {"en": 2050, "de": 1025, "fr": 1024, "es": 7}])
def test_proofs_match_trees_of_lists(spark, sizes):
    rows = [(i * 3 + 1, lang, _hash(str(i), str(lang))) for lang, size in sizes.items() for i in range(size)]
    rows += [(1, "zz", _hash("again")), (1, "zz", _hash("again")), (None, "zz", _hash("no id"))] if "zz" in sizes else []
    leaves = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, lang string, leaf string, path string").repartition(5)
    proofs = with_proofs(leaves)
    checked = proofs.select("doc_id", F.coalesce("lang", F.lit("")), "leaf", "subroot", "root", path_digest(F.col("path")),
                            folded_root(F.col("leaf"), F.col("path")), folded_root(F.lit("other"), F.col("path"))).collect()
    assert sorted((tuple(r)[:6] for r in checked), key=repr) == _expected(rows)
    assert all(r[6] == r[4] != r[7] for r in checked)


def test_no_rows(spark):
    assert with_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string")).count() == 0


def test_rows_are_written_without_ambiguity(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "-", "1:a"), (12, "", "")], "a long, b string, c string")
    got = [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [_hash("1:12:é-"), _hash("-1:-3:1:a"), _hash("2:120:0:")]
