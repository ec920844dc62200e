"""Mixing of sources to target weights: tempered shares, realised as block permutations.

The share of each source in all tokens is raised to an exponent between 0
(all sources alike) and 1 (as they are).  The exponent is found by bisection,
so that the mix just meets a limit on repetition or a target entropy.  The
weights and the token budget say how many passes each source makes.  A pass
is a fixed pseudo-random permutation of the source's documents; the passes of
every source are stretched over the same number of blocks, so each block holds
the sources in their target weights.

Everything is DataFrame code.  A document's place in the permutation of its
source is a running sum of tokens, taken within hash-ordered shards of bounded
size and over the sums of the shards before, so no source is sorted by one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.tables import read
from tidewater.session import run_folder

_STEPS = 20  # halvings of the exponent's range


def _bisect(passes: Callable[[float], bool]) -> float:
    """The largest exponent in [0, 1] with which the mix passes; it must pass with 0 and fail from some point on."""
    if passes(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if passes(middle) else (low, middle)
    return low


def exponent_for_entropy(sources: DataFrame, entropy: float) -> float:
    """The exponent with which the weights have ``entropy`` (in nats), or the nearest to it in [0, 1]."""
    def enough(exponent: float) -> bool:
        power = F.pow("share", F.lit(exponent))
        total, spread = sources.agg(F.sum(power), F.sum(power * F.log("share") * exponent)).first()
        if total is None:
            return True
        from math import log

        return log(total) - spread / total >= entropy

    return _bisect(enough)


def exponent_for_repetition(sources: DataFrame, most: float) -> float:
    """The smallest exponent with which no source makes more than ``most`` times the passes of another."""
    def too_often(exponent: float) -> bool:
        passes = F.pow("share", F.lit(exponent - 1))
        ratio = sources.agg(F.max(passes) / F.min(passes)).first()[0]
        return ratio is not None and ratio > most

    if not too_often(0.0):
        return 0.0
    return min(1.0, _bisect(too_often) + 2.0**-_STEPS)


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
                max_passes: float = 2.0, entropy: float | None = None, budget: int | None = None,
                block_tokens: int = 1 << 20, shard_rows: int = 2_000, seed: int = 0) -> DataFrame:
    """``documents`` as the mix reads them: a row for each time that a document is read.

    New columns (replaced if present): ``n_tokens`` (words and an end mark),
    ``pass`` from 0, ``block`` and ``place``; the order of reading is by
    ``block``, then ``place``.  With ``entropy`` the weights have that entropy,
    otherwise they are as even as ``max_passes`` lets them be.  ``budget`` is
    the number of tokens to read; by default it is the smallest with which
    every document is read at least once.  Documents without a source form a
    source of their own; an empty text counts as its end mark.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mix")
    shard_of = F.floor((F.col("_draw") / 2.0**64 + 0.5) * F.col("_shards")).cast("int")
    drawn = documents.withColumns({
        "n_tokens": F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")).cast("long") + 1,
        "_draw": F.xxhash64(F.lit(seed), F.col(id_col)), "_source": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))})

    # A row per source; from files, Spark knows its size and broadcasts it only if it is small.
    totals = drawn.groupBy("_source").agg(F.sum("n_tokens").alias("_tokens"), F.ceil(F.count("*") / shard_rows).alias("_shards"))
    totals.coalesce(1).write.parquet(f"{folder}/sources")
    totals = spark.read.schema("_source string, _tokens long, _shards long").parquet(f"{folder}/sources")
    everything = totals.agg(F.sum("_tokens")).first()[0] or 1
    shares = totals.select("_source", "_tokens", "_shards", (F.col("_tokens") / everything).alias("share"))
    exponent = exponent_for_repetition(shares, max_passes) if entropy is None else exponent_for_entropy(shares, entropy)
    weight = F.pow("share", F.lit(exponent))
    norm, fewest = shares.agg(F.sum(weight), F.min(weight / F.col("_tokens"))).first()
    size = budget or (norm or 1) / (fewest or 1)
    passes = F.lit(size) * weight / F.lit(norm or 1.0) / F.col("_tokens")
    # Rounding must not cost the largest source a part of its only pass.
    passes = F.when(F.abs(passes - 1) < 1e-9, 1.0).otherwise(passes)
    plan = shares.select("_source", "_tokens", "_shards", passes.alias("_passes"))

    dealt = drawn.join(plan, "_source").withColumn("_shard", shard_of)
    sums = dealt.groupBy("_source", "_shard").agg(F.sum("n_tokens").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_source").orderBy("_shard")) - F.col("_sum")
    sums.select("_source", "_shard", before.alias("_before")).coalesce(1).write.parquet(f"{folder}/shards")
    starts = spark.read.schema("_source string, _shard int, _before long").parquet(f"{folder}/shards")

    order = Window.partitionBy("_source", "_shard").orderBy("_draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.join(starts, ["_source", "_shard"])
    placed = placed.withColumn("_at", (F.col("_before") + F.sum("n_tokens").over(order) - F.col("n_tokens")) / F.col("_tokens"))
    times = F.ceil(F.col("_passes") - F.col("_at")).cast("int")
    read_ = placed.where(times > 0).withColumn("pass", F.explode(F.sequence(F.lit(0), times - 1)))
    blocks = max(1, round(size / block_tokens))
    along = (F.col("pass") + F.col("_at")) / F.col("_passes")
    return read_.withColumns({
        "block": F.least(F.floor(along * blocks), F.lit(blocks - 1)).cast("long"), "place": F.xxhash64("_draw", "pass"),
    }).drop("_draw", "_source", "_tokens", "_shards", "_passes", "_shard", "_before", "_at")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mix reads, how often and where."""
    mixed = mix_sources(read(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "n_tokens", "pass", "block", "place")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents with the rows of small sources repeated as the mix reads them; none is left out."""
    own = {"n_tokens", "pass", "block", "place"} & set(documents.columns)
    mixed = mix_sources(documents.withColumnsRenamed({c: f"own_{c}" for c in own}))
    return mixed.drop("n_tokens", "pass", "block", "place").withColumnsRenamed({f"own_{c}": c for c in own}).select(*documents.columns)
