"""Neighbours in a global sort order, computed without a single-task window.

A window ordered over a whole table runs in one task.  Here the table is
range-partitioned on the sort key (Spark samples the key to balance the
ranges), each partition finds its rows' predecessors locally, and the first
row of every partition takes the last value of the nearest non-empty earlier
partition from a table with one row per partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import checkpoint_dir


def range_sorted(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order_cols``, with ``_part``.

    The result is checkpointed to the shared folder so the partition
    boundaries stay fixed if tasks are recomputed after an executor loss.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    return ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def with_previous(df: DataFrame, order_cols: list[str], value_col: str, prev_col: str = "prev_value",
                  partitions: int | None = None) -> DataFrame:
    """Adds ``prev_col``: ``value_col`` of the previous row in ``order_cols`` order."""
    ranged = range_sorted(df, order_cols, partitions)
    w = Window.partitionBy("_part").orderBy(*order_cols)
    local = ranged.withColumn("_pos", F.row_number().over(w)).withColumn("_lag", F.lag(value_col).over(w))
    lasts = ranged.groupBy("_part").agg(F.max_by(value_col, F.struct(*order_cols)).alias("_last"))
    carry = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_part", "left")
    out = joined.withColumn(prev_col, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag")))
    return out.drop("_part", "_pos", "_lag", "_carry")


def with_running_max_before(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                            initial=None, partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` over all earlier rows in order.

    ``initial`` is the greatest value seen before ``df`` (NULL when none).
    Each range partition computes its running maximum locally; the maximum
    of all earlier partitions comes from a table with one row per partition.
    """
    ranged = range_sorted(df, order_cols, partitions)
    w = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value_col).over(w))
    maxima = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    carry = maxima.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = local.join(F.broadcast(carry), "_part", "left")
    # As text, a time without a zone keeps its clock time wherever the driver runs.
    start = F.lit(str(initial) if isinstance(initial, datetime) else initial)
    best = F.greatest(F.col("_local"), F.col("_carry"), start.cast(df.schema[value_col].dataType))
    return joined.withColumn(out_col, best).drop("_part", "_local", "_carry")


def medians(df: DataFrame, group_col: str, value_col: str, median_col: str = "median") -> DataFrame:
    """The exact median of ``value_col`` in each group; a large group is spread over many ranges."""
    parts = range_sorted(df.select(group_col, value_col), [group_col, value_col])
    group = Window.partitionBy(group_col)
    sizes = parts.groupBy(group_col, "_part").agg(F.count(F.lit(1)).alias("_size")).withColumns({
        "_total": F.sum("_size").over(group),
        "_earlier": F.sum("_size").over(group.orderBy("_part")) - F.col("_size"),
    })
    place = F.row_number().over(Window.partitionBy(group_col, "_part").orderBy(value_col))
    placed = parts.withColumn("_place", place).join(sizes, [group_col, "_part"])
    middle = (F.col("_earlier") + F.col("_place")) * 2 - F.col("_total")
    return placed.filter(middle.between(0, 2)).groupBy(group_col).agg(F.avg(value_col).alias(median_col))


def numbered(df: DataFrame, column: str, number_col: str = "number") -> DataFrame:
    """The distinct values of ``column``, numbered from 0 in ascending order without gaps."""
    parts = range_sorted(df.select(column).distinct(), [column])
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return parts.withColumn(number_col, place).join(F.broadcast(offsets), "_part").select(column, (F.col("_offset") + F.col(number_col)).alias(number_col))
