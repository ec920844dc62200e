"""How late the jams are that the daily counts set aside, to choose the lateness limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sequence import medians, with_running_max_before
from tidewater.session import run_folder
from tidewater.sources.tables import read_table
from tidewater.streaming.jobs import LATE_AFTER_DAYS


def with_lag(jams: DataFrame) -> DataFrame:
    """Adds ``day`` and ``lag``: days that a jam lies behind the latest one received before it (NULL for the first)."""
    seen = with_running_max_before(jams, ["received_at", "jam_id"], "jammed_at", "_seen")
    lag = F.timestamp_diff("MICROSECOND", F.col("jammed_at"), F.col("_seen")) / 86_400_000_000
    return seen.withColumns({"day": F.to_date("jammed_at"), "lag": lag}).drop("_seen")


def late_jams(lagging: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per day with a late jam: all jams, the late ones, and the median and greatest lag of those."""
    late = F.col("lag") > late_after_days
    days = lagging.groupBy("day").agg(
        F.count(F.lit(1)).alias("jams"), F.count_if(late).alias("late"), F.max(F.when(late, F.col("lag"))).alias("max_lag"))
    middle = medians(lagging.filter(late), "day", "lag", "median_lag")
    return days.join(middle, "day").select("day", "jams", "late", "median_lag", "max_lag")


def late_jam_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the jams that the trending stream sets aside as too late.

    A limit of at least ``max_lag`` days would have kept all of a day's jams.
    """
    lagging = with_lag(read_table(spark, tables_dir, "jams")).select("day", "lag")
    out = f"{run_folder(spark, 'late_jam_report')}/lags"
    lagging.write.parquet(out)
    return late_jams(spark.read.schema(lagging.schema).parquet(out))


# Reference SQL (DuckDB) over ``jams``.
LATE_JAM_REPORT_SQL = """
WITH seen AS (
    SELECT jammed_at, max(jammed_at) OVER (ORDER BY received_at, jam_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM jams
), lags AS (SELECT jammed_at::DATE AS day, (epoch_us(latest) - epoch_us(jammed_at)) / 86400000000 AS lag FROM seen)
SELECT day, count(*)::BIGINT AS jams, count(*) FILTER (WHERE lag > 7)::BIGINT AS late,
       median(lag) FILTER (WHERE lag > 7) AS median_lag, max(lag) FILTER (WHERE lag > 7) AS max_lag
FROM lags GROUP BY day HAVING count(*) FILTER (WHERE lag > 7) > 0
"""
