"""Hash trees over the rows of a table, with a proof for each row that it belongs to the table.

Rows are the leaves, in order; every two successive nodes are hashed into one.
Each node carries the interval of leaf ranks that it covers.  The nodes of one
level start at multiples of their width, so a leaf finds the ancestors that
contain it by level and start, and an ancestor's interval without the half that
holds the leaf is the sibling that the proof needs.  Blocks of 1,024 nodes are
hashed together and stand for themselves in the block above, so no join key
meets more rows than that, however many rows a tree has.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.tables import read
from tidewater.operators.sequence import range_sorted
from tidewater.session import run_folder

LEVELS = 10  # of a block
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_PARENTS = "tree string, block long, level int, start long, middle long, left string, right string, digest string"


def record_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values, each written with its length before it, so that no two rows are written alike."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``rank`` in their tree, from 0, and the tree's ``size``."""
    parts = range_sorted(leaves, ["tree", *order, "leaf"])
    counts = parts.groupBy("tree", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy("tree")).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "_part").orderBy(*order, "leaf"))
    return (parts.withColumn("_inside", inside - 1).join(counts, ["tree", "_part"])
            .withColumn("rank", F.col("_before") + F.col("_inside")).drop("_part", "_before", "_inside"))


def _hashed(nodes: pd.DataFrame) -> pd.DataFrame:
    """The nodes above those of one block, up to its top; the top alone carries its own digest."""
    nodes = nodes.sort_values("rank")
    tree, block, size = nodes["tree"].iloc[0], nodes["block"].iloc[0], nodes["size"].iloc[0]
    starts, digests, level, rows = nodes["rank"].tolist(), nodes["digest"].tolist(), 0, []
    while len(digests) > 1 or (size > 1 << LEVELS and level < LEVELS):
        level, below = level + 1, digests
        digests = [hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)]
        rights = below[1::2] + [None] * (len(below) % 2)
        starts = starts[::2]
        rows += [(level, start, start + (1 << level - 1), left, right) for start, left, right in zip(starts, below[::2], rights)]
    parents = pd.DataFrame(rows or [(0, starts[0], starts[0], None, None)], columns=["level", "start", "middle", "left", "right"])
    parents["digest"] = [None] * (len(parents) - 1) + digests
    return parents.assign(tree=tree, block=block)[["tree", "block", "level", "start", "middle", "left", "right", "digest"]]


class _Forest:
    """Trees over ``nodes`` (tree, rank, size, digest), built in floors of blocks until each tree has one node."""

    def __init__(self, nodes: DataFrame, folder: str):
        spark, self.floors = nodes.sparkSession, []
        largest = nodes.agg(F.max("size")).first()[0] or 0
        while largest > 1:
            blocks = nodes.withColumn("block", F.shiftright("rank", LEVELS)).groupBy("tree", "block")
            path = f"{folder}/floor-{len(self.floors)}"
            blocks.applyInPandas(_hashed, _PARENTS).write.parquet(path)
            parents = spark.read.schema(_PARENTS).parquet(path)
            self.floors.append((nodes.select("tree", "rank", "size"), parents))
            upper = F.ceil(F.col("size") / (1 << LEVELS)).alias("size")
            sizes = nodes.where("rank % 1024 = 0").select("tree", F.shiftright("rank", LEVELS).alias("block"), upper)
            tops = parents.where("digest is not null").select("tree", "block", "digest")
            nodes = tops.join(sizes, ["tree", "block"]).withColumnRenamed("block", "rank")
            largest = -(-largest >> LEVELS) if largest > 1 << LEVELS else 1
        self.roots = nodes.select("tree", "digest")

    def paths(self, above: DataFrame) -> DataFrame:
        """For each leaf the siblings on its way up, followed by the ``path`` that ``above`` has for its tree's root."""
        for floor, (nodes, parents) in reversed(list(enumerate(self.floors))):
            levels = F.least(F.length(F.bin(F.col("size") - 1)), F.lit(LEVELS))
            steps = nodes.where("size > 1").select("tree", "rank", F.explode(F.sequence(F.lit(1), levels)).alias("level"))
            steps = steps.withColumn("start", F.expr("shiftleft(shiftright(rank, level), level)"))
            inside = steps.join(parents.drop("block", "digest"), ["tree", "level", "start"])
            on_right = F.col("rank") >= F.col("middle")
            sibling = F.struct((F.col("level") + floor * LEVELS).alias("level"), on_right.alias("left"),
                               F.when(on_right, F.col("left")).otherwise(F.col("right")).alias("digest"))
            own = inside.groupBy("tree", "rank").agg(F.array_sort(F.collect_list(sibling)).alias("own"))
            nodes = nodes.select("tree", "rank", F.shiftright("rank", LEVELS).alias("block")).join(own, ["tree", "rank"], "left")
            joined = nodes.join(above.withColumnRenamed("rank", "block"), ["tree", "block"])
            above = joined.withColumn("path", F.when(F.col("own").isNull(), F.col("path")).otherwise(F.concat("own", "path"))).drop("own", "block")
        return above


def with_proofs(rows: DataFrame, leaf_col: str = "leaf", tree_col: str = "lang", order_cols: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``rows`` with the ``subroot`` of their tree, the ``root`` of all trees and a ``path`` that proves their leaf.

    Each value of ``tree_col`` has a tree over its leaves in the order of
    ``order_cols`` (nulls first, then by leaf).  The subroots in byte order of
    that value, null first, are the leaves of the last tree.  A path lists the
    siblings from the leaf to the root: ``left`` says on which side one stands,
    and its ``digest`` is null where a node was hashed alone.  Repeated rows are
    leaves of their own.  Columns named like the new ones are replaced.
    """
    folder = run_folder(rows.sparkSession, "merkle")
    given = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "path")])
    order = {f"_{i}": F.col(c) for i, c in enumerate(order_cols)}
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(leaf_col).alias("leaf"), given.alias("given"), *[c.alias(k) for k, c in order.items()])
    path = f"{folder}/leaves"
    ranked = _ranked(leaves, list(order)).select("tree", "rank", "size", F.col("leaf").alias("digest"), "given")
    ranked.write.parquet(path)
    ranked = rows.sparkSession.read.schema(ranked.schema).parquet(path)
    trees = _Forest(ranked.drop("given"), f"{folder}/trees")
    tops = trees.roots.select(F.lit("").alias("tree"), F.col("digest").alias("leaf"), F.col("tree").alias("_0"))
    tops = _ranked(tops, ["_0"]).withColumnRenamed("leaf", "digest")
    top = _Forest(tops.drop("_0"), f"{folder}/top")
    steps = "array<struct<level:int,left:boolean,digest:string>>"
    start = top.roots.select("tree", F.lit(0).cast("long").alias("rank"), F.col("digest").alias("root"), F.array().cast(steps).alias("path"))
    subroots = top.paths(start).join(tops, ["tree", "rank"])
    above = subroots.select(F.col("_0").alias("tree"), F.lit(0).cast("long").alias("rank"), F.col("digest").alias("subroot"), "root", "path")
    proofs = trees.paths(above)
    return ranked.select("tree", "rank", "given").join(proofs, ["tree", "rank"]).select("given.*", "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along the siblings of ``path``; it differs from the tree's if the leaf does."""
    def step(node: Column, sibling: Column) -> Column:
        other = F.coalesce(sibling["digest"], F.lit(""))
        return F.sha2(F.when(sibling["left"], F.concat(other, node)).otherwise(F.concat(node, other)).cast("binary"), 256)

    return F.aggregate(path, leaf, step)


def path_digest(path: Column) -> Column:
    """One digest of all siblings of ``path``, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda sibling: sibling["digest"]), "").cast("binary"), 256)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, to check later copies of the documents against."""
    documents = read(spark, tables_dir, "documents")
    return with_proofs(documents.select("doc_id", "lang", record_digest(*map(F.col, FIELDS)).alias("leaf")))
