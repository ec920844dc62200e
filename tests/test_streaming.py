"""Streaming jobs reach the batch answers, and restarts neither lose nor repeat rows."""

from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal
from tidewater.operators import flights as fl
from tidewater.plans import flights as batch_flights
from tidewater.sources.tables import FLIGHTS, JAMS, read_table
from tidewater.streaming import jobs


def _land_batches(spark, df, folder, name, order, pieces=3):
    """Write ``df`` as ``pieces`` files in ``order`` to simulate arrivals."""
    local = df.toPandas().sort_values(order, kind="stable").reset_index(drop=True)
    size = -(-len(local) // pieces)
    paths = []
    for i in range(pieces):
        part = local.iloc[i * size:(i + 1) * size]
        d = f"{folder}/p{i}"
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(d)
        paths.append(d)
    return paths


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def test_flight_activity_with_restart(spark, sf001, tmp_path):
    flights = read_table(spark, sf001, "flights")
    staged = _land_batches(spark, flights, str(tmp_path / "staged"), "flights", ["loaded_at"])
    landing = tmp_path / "landing"
    landing.mkdir()
    import shutil
    for i, p in enumerate(staged[:2]):
        for f in __import__("glob").glob(f"{p}/*.parquet"):
            shutil.copy(f, landing / f"f{i}.parquet")
    folder = str(tmp_path / "job")
    jobs.run_flight_activity(spark, _stream(spark, str(landing), FLIGHTS), folder)
    for f in __import__("glob").glob(f"{staged[2]}/*.parquet"):
        shutil.copy(f, landing / "f2.parquet")
    table = jobs.run_flight_activity(spark, _stream(spark, str(landing), FLIGHTS), folder)
    assert_rows_equal(table.read(spark).collect(), fl.flight_activity(flights).collect())


def test_latest_flights_any_order(spark, sf001, tmp_path):
    flights = read_table(spark, sf001, "flights")
    landing = str(tmp_path / "landing")
    _land_batches(spark, flights, landing, "flights", ["loaded_at"], pieces=3)
    table = jobs.run_latest_flights(spark, _stream(spark, landing + "/*", FLIGHTS), str(tmp_path / "job"))
    assert_rows_equal(table.read(spark).select(*fl.VERSION_COLUMNS).collect(), batch_flights.latest_flight_versions(spark, sf001).collect())


def test_carrier_delay_counts_repeats_once(spark, sf001, tmp_path):
    flights = read_table(spark, sf001, "flights")
    landing = str(tmp_path / "landing")
    _land_batches(spark, flights.unionByName(flights.limit(500)), landing, "flights", ["loaded_at"], pieces=3)
    table = jobs.run_carrier_monthly_delay(spark, _stream(spark, landing + "/*", FLIGHTS), str(tmp_path / "job"))
    got = table.read(spark).select("carrier", "year", "month", (F.col("total") / F.col("flights")).alias("m"), "flights")
    want = fl.monthly_delay(fl.valid_flights(flights), "carrier", "year").drop("year").withColumnRenamed("carrier", "c")
    want = fl.valid_flights(flights).groupBy("carrier", "year", "month").agg(
        F.avg(fl.normalized_delay()).alias("m"), F.count(fl.normalized_delay()).alias("flights")).filter("flights > 0")
    assert_rows_equal(got.filter("flights > 0").collect(), want.collect())


def test_trending_tracks_drops_late_jams(spark, tmp_path):
    from datetime import datetime, timedelta
    t0 = datetime(2014, 1, 10)
    # made-up jams: J3 arrives after a newer event and is more than a week behind it
    rows = [("J1", "U", "T1", t0, t0), ("J2", "U", "T1", t0 + timedelta(days=9), t0 + timedelta(days=9)),
            ("J3", "U", "T2", t0 + timedelta(days=1), t0 + timedelta(days=10)),
            ("J4", "U", "T2", t0 + timedelta(days=3), t0 + timedelta(days=11)), ("J5", "U", None, t0, t0)]
    df = spark.createDataFrame(rows, JAMS)
    landing = str(tmp_path / "landing")
    _land_batches(spark, df, landing, "jams", ["received_at", "jam_id"], pieces=2)
    table, late = jobs.run_trending_tracks(spark, _stream(spark, landing + "/*", JAMS), str(tmp_path / "job"))
    got = sorted((str(r["day"]), r["track_id"], r["n"]) for r in table.read(spark).collect())
    assert got == [("2014-01-10", "T1", 1), ("2014-01-13", "T2", 1), ("2014-01-19", "T1", 1)]
    assert [r["jam_id"] for r in spark.read.parquet(late).collect()] == ["J3"]


def test_row_digest_tells_rows_apart_like_distinct(spark):
    # NULLs in different places, a comma inside text, and -0.0 next to 0.0
    rows = [(0.0, None, "a"), (-0.0, None, "a"), (None, 1.0, "a"), (1.0, None, "a"), (None, None, "a,b"),
            (None, None, "a"), (None, None, "a"), (float("nan"), None, "a"), (float("nan"), None, "a")]
    df = spark.createDataFrame(rows, "x double, y double, s string")
    digests = df.select(jobs.row_digest(df).alias("h"))
    assert digests.distinct().count() == df.distinct().count() == 6
    assert dict(digests.schema.fields[0].jsonValue())["type"] == "binary"
    assert {len(r["h"]) for r in digests.collect()} == {32}
