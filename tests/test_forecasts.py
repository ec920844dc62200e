"""Chances of late flights and forecasts for unsold tracks."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import run_folders
from tidewater.operators import late_flights as ops
from tidewater.operators.features import suggest_matches
from tidewater.operators.sequence import medians
from tidewater.plans import downloads, flights


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_flight_of_the_latest_year_has_a_chance(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = flights.predict_late_flights(spark, tables_dir).cache()
    valid = flights.clean_flights(spark, tables_dir)
    latest = valid.agg(F.max("year")).first()[0]
    now, past = valid.filter(F.col("year") == latest), valid.filter(F.col("year") < latest)
    assert got.count() == now.count() and got.filter("chance between 0 and 1").count() == got.count()
    kinds = ["month", "carrier", "origin", "dest", "crs_dep", "crs_arr"]
    assert got.select(*kinds, "chance").distinct().count() == now.select(*kinds).distinct().count()
    if now.count() >= 1000:
        share = past.agg(F.avg(ops.late().cast("int"))).first()[0]
        mine, plain = got.agg(*[F.avg((F.col("late").cast("int") - guess) ** 2) for guess in (F.col("chance"), F.lit(share))]).first()
        assert mine < plain


def test_chances_follow_carriers_and_hours(spark):
    # made-up flights: carrier AA is late in the evening only, BB always
    rows = [(2000, 1, 1, c, n, "X", "Y", dep, dep + 100, c == "BB" or dep > 1200) for c in ("AA", "BB") for dep in (800, 1800) for n in range(100)]
    columns = ", ".join(f"{c} {'string' if c in ('carrier', 'origin', 'dest') else 'int'}" for c in ops.COLUMNS) + ", late boolean"
    past = spark.createDataFrame(rows, columns)
    new = spark.createDataFrame([(2001, 1, 1, "CC", 1, "Z", "Y", 800, 900, False)], columns)
    chance = {(r.carrier, r.crs_dep): r.chance for r in ops.with_chance(ops.fit_lateness(past), past.union(new)).distinct().collect()}
    assert chance["AA", 800] < 0.5 < chance["AA", 1800] and chance["BB", 800] > chance["AA", 800]
    assert 0 < chance["CC", 800] < 1


def test_every_track_is_sold_or_forecast(spark, sf001):
    before = run_folders(spark, "models")
    got = downloads.forecast_unsold_tracks(spark, sf001)
    (folder,) = run_folders(spark, "models") - before
    first = {r.track_id: r.prediction for r in got.collect()}
    sold = {r.track_id for r in downloads.link_downloads(spark, sf001).select("track_id").distinct().collect()}
    tracks = [r.track_id for r in downloads.impute_song_features(spark, sf001).select("track_id").collect()]
    assert sorted([*first, *sold]) == sorted(tracks) and all(map(math.isfinite, first.values()))
    again = downloads.forecast_unsold_tracks(spark, sf001, mode="load", folder=folder)
    assert {r.track_id: pytest.approx(r.prediction) for r in again.collect()} == first


def test_misspelled_sales_find_their_track(spark):
    # made-up names, each sale with a slip; "beatles" has two equally near titles, "abba" none near enough
    tracks = [("thebeatles", "yesterday"), ("thebeatles", "yesterdax"), ("thebeatles", "help"), ("abba", "waterloo"), ("", "yesterday"), (None, "help")]
    sales = [("thebeatle", "yesterdaz", 3), ("thebeatle", "yesterdaz", 4), ("abba", "fernando", 5), ("abbba", "waterlo", 1)]
    got = suggest_matches(spark.createDataFrame(sales, "artist_key string, title_key string, downloads long"),
                          spark.createDataFrame(tracks, "artist_key string, title_key string"))
    assert {tuple(r)[:5] for r in got.collect()} == {
        ("thebeatle", "yesterdaz", 7, "thebeatles", "yesterdax"), ("abba", "fernando", 5, None, None), ("abbba", "waterlo", 1, "abba", "waterloo")}


def test_medians_of_groups_over_several_ranges(spark):
    rows = [("a", float(i * 37 % 101)) for i in range(100)] + [("b", 3.0), ("c", 1.0), ("c", 1.0), ("c", 9.0), ("d", 2.0), ("d", 5.0)]
    got = {r["g"]: r["median"] for r in medians(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    values = sorted(v for g, v in rows if g == "a")
    assert got == {"a": (values[49] + values[50]) / 2, "b": 3.0, "c": 1.0, "d": 3.5}
