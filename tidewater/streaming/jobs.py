"""Streaming jobs over flight and jam records.

Each job reads its table's files as a stream, processes what has arrived
(``availableNow``), and keeps progress in a checkpoint so a restarted job
neither loses nor repeats input.  Results are merged into versioned tables
(see ``tidewater.operators.upsert``) inside ``foreachBatch``; every merge is
keyed by the micro-batch id, so a batch replayed after a failure is skipped.
Called again with the same ``folder``, a job goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import flights as fl
from tidewater.operators.sequence import with_running_max_before
from tidewater.operators.upsert import VersionedTable
from tidewater.session import run_folder
from tidewater.sources.tables import read_table_stream

LATE_AFTER_DAYS = 7


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's values as 32 bytes; equal rows (as grouping sees them) get equal digests.

    Values are written as JSON, which keeps NULL apart from every value and
    field boundaries unambiguous; -0.0 is first made 0.0, as grouping does.
    """
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = c.cast("string")  # JSON would cut it to milliseconds
        cols.append(c.alias(f.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256))


def _run(stream, folder: str, handler, name: str) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()


def run_flight_activity(spark: SparkSession, flights_stream: DataFrame, folder: str) -> VersionedTable:
    """Running counts per carrier and destination, published after every batch.

    The stream aggregation keeps the counts in its state; each batch's
    updated counts replace the published ones (counts only grow, so the
    merge keeps the larger value and replays change nothing).
    """
    table = VersionedTable(f"{folder}/counts")

    def reduce(df: DataFrame) -> DataFrame:
        return df.groupBy("kind", "code").agg(F.max("n").alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(spark, batch, reduce, batch_id)

    _run(fl.flight_activity(flights_stream), folder, handle, f"flight_activity_{folder.rsplit('-', 1)[-1]}")
    return table


def run_latest_flights(spark: SparkSession, flights_stream: DataFrame, folder: str) -> VersionedTable:
    """Merge each batch of flight records into the table of latest versions."""
    table = VersionedTable(f"{folder}/latest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(spark, batch, fl.latest_versions, batch_id)

    stream = flights_stream.select(*fl.VERSION_COLUMNS)
    query = (
        stream.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(handle).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return table


def run_carrier_monthly_delay(spark: SparkSession, flights_stream: DataFrame, folder: str) -> VersionedTable:
    """Mean normalised delay per carrier and month over distinct valid rows.

    Exact repeats must count once however far apart they arrive, so the
    deduplication state remembers every distinct valid row seen.  It keeps
    only a SHA-256 digest of each row (32 bytes instead of all 37 columns;
    a collision is out of reach at any feed size), spread over state
    partitions by digest; the aggregate state keeps (sum, count) per key.
    """
    table = VersionedTable(f"{folder}/delays")
    valid = flights_stream.filter(fl.is_valid())
    valid = valid.withColumn("_row", row_digest(valid)).dropDuplicates(["_row"]).drop("_row")
    sums = valid.select("carrier", "year", "month", fl.normalized_delay().alias("delay")).groupBy(
        "carrier", "year", "month"
    ).agg(F.sum("delay").alias("total"), F.count("delay").alias("flights"))

    def reduce(df: DataFrame) -> DataFrame:
        best = df.groupBy("carrier", "year", "month").agg(F.max(F.struct("flights", "total")).alias("b"))
        return best.select("carrier", "year", "month", "b.total", "b.flights")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(spark, batch, reduce, batch_id)

    _run(sums, folder, handle, f"carrier_delay_{folder.rsplit('-', 1)[-1]}")
    return table


def run_trending_tracks(spark: SparkSession, jams_stream: DataFrame, folder: str,
                        late_after_days: int = LATE_AFTER_DAYS) -> tuple[VersionedTable, str]:
    """Daily jam counts per track; events far behind the stream are set aside.

    A jam is late when its event time is more than ``late_after_days`` days
    before the greatest event time of all jams received before it (in
    (received_at, jam_id) order).  Each batch's running maximum is found in
    parallel and seeded with the maximum of earlier batches, stored per batch
    so a replayed batch sees the same history.  Late jams go to a side
    output; the rest are counted per (day, track) and added to the table.
    """
    table = VersionedTable(f"{folder}/counts")
    horizon = f"{folder}/horizon"
    late_path = f"{folder}/late"

    def reduce(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "track_id").agg(F.sum("n").alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = table.last_commit(spark)
        if last is not None and batch_id <= last[1]:
            return
        seen = None
        if last is not None:  # every committed batch has stored its greatest time
            seen = spark.read.parquet(horizon).filter(F.col("batch_id") < batch_id).agg(F.max("max_event")).collect()[0][0]
        flagged = with_running_max_before(batch, ["received_at", "jam_id"], "jammed_at", "_before", seen)
        late_cond = F.coalesce(
            F.col("jammed_at") < F.col("_before") - F.expr(f"INTERVAL {late_after_days} DAYS"), F.lit(False)
        )
        flagged = flagged.withColumn("_late", late_cond)
        flagged.filter("_late").drop("_late", "_before").write.mode("overwrite").parquet(f"{late_path}/batch_id={batch_id}")
        kept = flagged.filter(~F.col("_late") & F.col("track_id").isNotNull())
        counts = kept.groupBy(F.to_date("jammed_at").alias("day"), "track_id").agg(F.count(F.lit(1)).alias("n"))
        top = batch.agg(F.max("jammed_at").alias("max_event")).withColumn("batch_id", F.lit(batch_id))
        top.write.mode("overwrite").parquet(f"{horizon}/batch_id={batch_id}")
        table.merge(spark, counts, reduce, batch_id)

    query = (
        jams_stream.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(handle).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return table, late_path


def streaming_flight_activity(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "stream_flight_activity")
    table = run_flight_activity(spark, read_table_stream(spark, tables_dir, "flights"), folder)
    return table.read(spark).select("kind", "code", "n")


def streaming_latest_flights(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "stream_latest_flights")
    table = run_latest_flights(spark, read_table_stream(spark, tables_dir, "flights"), folder)
    return table.read(spark).select(*fl.VERSION_COLUMNS)


def streaming_carrier_monthly_delay(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "stream_carrier_delay")
    table = run_carrier_monthly_delay(spark, read_table_stream(spark, tables_dir, "flights"), folder)
    out = table.read(spark).filter(F.col("flights") > 0)
    return out.select("carrier", "year", "month", (F.col("total") / F.col("flights")).alias("mean_delay"), "flights")


def streaming_trending_tracks(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "stream_trending_tracks")
    table, _ = run_trending_tracks(spark, read_table_stream(spark, tables_dir, "jams"), folder)
    return table.read(spark).select("day", "track_id", F.col("n").cast("long").alias("n"))
