"""Similarity join on word n-grams: MinHash candidates, Bayesian pruning, exact verification.

1. Documents with the same set of word n-grams form a class, and one
   representative stands for it from here on.
2. Representatives whose MinHash signatures agree in a whole band meet in a
   bucket.  There, signatures are compared a few values at a time, and a pair
   goes as soon as the posterior probability that its similarity reaches the
   threshold falls below the tolerance.
3. The surviving pairs only serve to group representatives.  Within each group
   the exact similarity of every pair is worked out from the n-gram sets.

No pair becomes a row.  A bucket or group yields at most one edge for each
member and the members' counts of links; large ones are dealt out as pairs of
blocks, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.shingles import shingle_set
from tidewater.llm.tables import read
from tidewater.session import run_folder

SIGNATURE, BAND, STEP = 128, 4, 16
_FACTORS = np.random.default_rng(20240601).integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set of hashes, as 32-bit numbers."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096, None] * _FACTORS).min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


@lru_cache
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """The fewest matches among the first 16, 32, ... values with which a pair stays a candidate.

    With a uniform prior on the similarity, m matches among n values give a
    Beta(m + 1, n - m + 1) posterior; its tail above the threshold is the
    probability of at most m successes in n + 1 trials.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return tuple(next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(STEP, SIGNATURE + 1, STEP))


def surviving_pairs(signatures: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float,
                    tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs ``left[i], right[i]`` of rows that are still likely to reach the threshold."""
    matches = np.zeros(len(left), np.int32)
    for start, fewest in zip(range(0, SIGNATURE, STEP), fewest_matches(threshold, tolerance)):
        part = signatures[:, start : start + STEP]
        matches += (part[left] == part[right]).sum(1, dtype=np.int32)
        stay = matches >= fewest
        left, right, matches = left[stay], right[stay], matches[stay]
    return left, right


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item that the pairs connect it with."""
    root = np.arange(size)
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _by_group(batches: Iterator[pd.DataFrame], keys: list[str], solve: Callable[[pd.DataFrame], pd.DataFrame],
              columns: list[str]) -> Iterator[pd.DataFrame]:
    """Applies ``solve`` to each run of rows with equal ``keys``, also where a run spans batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        change = (batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(1).nonzero()[0] + 1
        starts = [0, *change]
        done = [solve(batch.iloc[a:b]) for a, b in zip(starts, starts[1:])]
        rest = batch.iloc[starts[-1]:]
        yield pd.concat(done, ignore_index=True) if done else pd.DataFrame(columns=columns)
    if rest is not None and len(rest):
        yield solve(rest)


def _in_blocks(members: DataFrame, sizes: DataFrame, key: str, block: int) -> DataFrame:
    """Each member once for every pair of blocks that it takes part in: columns ``one``, ``two`` and its own block ``side``."""
    blocks = F.ceil(F.col("size") / block).cast("int")
    dealt = members.join(sizes.select(key, blocks.alias("blocks")), key)
    dealt = dealt.withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("other", other).drop("blocks")
    return dealt.withColumns({"one": F.least("side", "other"), "two": F.greatest("side", "other")}).drop("other")


def _block_pairs(side: np.ndarray, one: int, two: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within a block, or between the two blocks of a pair of blocks."""
    if one == two:
        return np.triu_indices(len(side), 1)
    left, right = np.meshgrid((side == one).nonzero()[0], (side == two).nonzero()[0], indexing="ij")
    return left.ravel(), right.ravel()


def _classes(documents: DataFrame, words: int) -> DataFrame:
    """``id``, the key of its n-gram set and the signature of every document."""
    def sketch(batches):
        for batch in batches:
            keys, signatures = [], []
            for text in batch["text"]:  # one text at a time becomes a Python string, not the whole batch
                shingles = shingle_set(text.as_py(), words)
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signatures.append(signature(shingles).tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                                             ["id", "set_key", "signature"])

    return documents.mapInArrow(sketch, "id long, set_key binary, signature binary")


def _candidate_edges(classes: DataFrame, threshold: float, tolerance: float, block: int) -> DataFrame:
    """Edges that connect all representatives whose signatures make them likely partners."""
    def bands(batches):
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"]), np.uint64).reshape(len(batch), -1, BAND // 2)
            mixed = np.arange(values.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            for k in range(BAND // 2):
                mixed = (mixed ^ (mixed >> np.uint64(31)) ^ values[:, :, k]) * np.uint64(0xC2B2AE3D27D4EB4F)
            yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), values.shape[1]), "band": mixed.ravel().astype(np.int64)})

    banded = classes.select("id", "signature").mapInPandas(bands, "id long, band long")
    # Bands that hold the same members bring the same pairs together: one of them is enough.
    shared = banded.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("x"),
                                        F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y")).where("size > 1")
    buckets = shared.groupBy("size", "x", "y").agg(F.min("band").alias("band"))
    members = _in_blocks(banded, buckets, "band", block).join(classes.select("id", "signature"), "id")

    def likely(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, side = group["id"].to_numpy(), group["side"].to_numpy()
        values = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(group), SIGNATURE)
        left, right = _block_pairs(side, group["one"].iat[0], group["two"].iat[0])
        left, right = surviving_pairs(values, left, right, threshold, tolerance)
        root = _roots(len(ids), left, right)
        linked = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    keys = ["band", "one", "two"]
    ordered = members.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(lambda batches: _by_group(batches, keys, likely, ["a", "b"]), "a long, b long")


def _shared_shingles(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """The number of shingles that each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        part = slice(*np.searchsorted(column, [start, start + columns]))
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[part], column[part] - start] = 1
        shared += held @ held.T
    return shared


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5,
                      threshold: float = 0.8, tolerance: float = 1e-4, block: int = 512) -> DataFrame:
    """One row per document: ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of word
    ``words``-grams is at least ``threshold``.  ``n_links`` counts a document's
    links, copies included; ``class_id`` is the smallest id that links lead to.
    A text with fewer words is one n-gram.  Texts without words, null ones too,
    equal each other.  Rows that repeat an id count as one more copy each.  Rows
    without an id are left out.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "similar-documents")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    _classes(texts, words).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema("id long, set_key binary, signature binary").parquet(f"{folder}/sketches")
    sets = sketches.groupBy("set_key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    sets.write.parquet(f"{folder}/classes")
    classes = spark.read.schema("set_key binary, id long, copies long, signature binary").parquet(f"{folder}/classes")

    groups = connected_components(_candidate_edges(classes, threshold, tolerance, block))
    groups = groups.join(classes.select(F.col("id").alias("node"), "copies"), "node").withColumnRenamed("node", "id")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = _in_blocks(groups, sizes, "component", block).join(texts.dropDuplicates(["id"]), "id")

    def verified(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, copies, side = (group[c].to_numpy() for c in ("id", "copies", "side"))
        one, two = group["one"].iat[0], group["two"].iat[0]
        found = [shingle_set(text, words) for text in group["text"]]
        shared, length = _shared_shingles(found), np.array([len(s) for s in found])
        linked = shared >= threshold * (length[:, None] + length - shared) - 1e-6
        linked &= (side[:, None] != side) if one != two else ~np.eye(len(ids), dtype=bool)
        root = _roots(len(ids), *linked.nonzero())
        return pd.DataFrame({"id": ids, "other": ids[root], "links": linked @ copies})

    keys = ["component", "one", "two"]
    ordered = members.select("id", "text", "copies", "side", *keys).repartition(*keys).sortWithinPartitions(*keys)
    columns = ["id", "other", "links"]
    exact = ordered.mapInPandas(lambda batches: _by_group(batches, keys, verified, columns), "id long, other long, links long")
    exact.write.parquet(f"{folder}/links")
    exact = spark.read.schema("id long, other long, links long").parquet(f"{folder}/links")

    joined = connected_components(exact.select("id", "other")).withColumnRenamed("node", "id")
    links = exact.groupBy("id").agg(F.sum("links").alias("links"))
    result = (sketches.select(F.col("id").alias(id_col), "set_key")
              .join(classes.select("set_key", "id", "copies"), "set_key").join(links, "id", "left").join(joined, "id", "left"))
    return result.select(id_col, F.coalesce("component", "id").alias("class_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return similar_documents(read(spark, tables_dir, "documents"))


def one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: the smallest id of each class stays, once.

    Different texts under one id are different documents: the first of them, by
    hash, stands for the id, the others come after all ids.  Rows without an id
    can't be compared; they all stay.
    """
    digest = F.xxhash64("text")
    path = f"{run_folder(documents.sparkSession, 'repeated-ids')}/ids"
    shared = documents.where("doc_id is not null").groupBy("doc_id").agg(F.min(digest).alias("_first"), F.max(digest).alias("_last"))
    shared.where("_first <> _last").select("doc_id", "_first").coalesce(1).write.parquet(path)
    # From a file, Spark knows that these ids are few and joins them without moving the texts.
    shared = documents.sparkSession.read.schema("doc_id long, _first long").parquet(path)
    other = F.lit(1 << 62) + F.shiftrightunsigned(digest, 2)
    keyed = documents.where("doc_id is not null").join(shared, "doc_id", "left")
    keyed = keyed.withColumn("_key", F.when(F.col("_first") != digest, other).otherwise(F.col("doc_id").cast("long")))
    similar = similar_documents(keyed, "_key").where("class_id = _key").select("_key").distinct()
    kept = keyed.dropDuplicates(["_key"]).join(similar, "_key", "left_semi").select(*documents.columns)
    return kept.unionByName(documents.where("doc_id is null"))
