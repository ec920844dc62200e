"""Routing: connections, recommendations, itinerary text and backtests."""

from pyspark.sql import functions as F

from tidewater.operators import routing as ops
from tidewater.plans import routing as jobs

PROFILE = "before_year int, origin string, dest string, crs_dep int, crs_arr int, month int, carrier string, mean_delay double, flights long"
REQUESTS = "request_id long, year int, month int, day int, origin string, dest string"


def test_layover_bounds_are_strict(spark):
    profile = spark.createDataFrame([
        (2017, "A", "H", 1100, 1300, 5, "C1", 10.0, 3),
        (2017, "H", "B", 1355, 1500, 5, "C2", 0.0, 3),
        (2017, "H", "B", 1356, 1500, 5, "C3", 1.01, 3),
    ], PROFILE)
    req = spark.createDataFrame([(1, 2017, 5, 9, "A", "B")], REQUESTS)
    conns = ops.two_hop_connections(profile, req).collect()
    assert [r["leg2_crs_dep"] for r in conns] == [1356]
    assert ops.recommend(ops.two_hop_connections(profile, req), req).count() == 0


def test_recommend_keeps_on_time_second_legs(spark):
    profile = spark.createDataFrame([
        (2017, "A", "H", 900, 1000, 5, "C1", 0.0, 3),
        (2017, "H", "B", 1200, 1300, 5, "C2", 1.0, 3),
        (2017, "H", "B", 1210, 1300, 5, "C3", 1.01, 3),
    ], PROFILE)
    req = spark.createDataFrame([(1, 2017, 5, 9, "A", "B")], REQUESTS)
    recs = ops.recommend(ops.two_hop_connections(profile, req), req).collect()
    assert [(r["leg2_carrier"], r["score"]) for r in recs] == [("C2", 1)]
    assert recs[0]["itinerary"] == "[(2017,5,9,900,1000,C1,A,H),(2017,5,9,1200,1300,C2,H,B)]"


def test_itinerary_text_round_trip(spark, sf001):
    recs = jobs._recommended(spark, "/".join(sf001.split("/")[:-1]) + "/sf0.1")
    text = ops.itinerary_lists(recs)
    legs = ops.parse_itinerary_lists(text)
    assert legs.count() == 2 * recs.count()
    back = legs.groupBy("request_id", "itinerary_no").agg(F.count(F.lit(1)).alias("n")).filter("n <> 2").count()
    assert back == 0


def test_backtest_scores(spark):
    from tidewater.sources.tables import FLIGHTS
    recs = spark.createDataFrame(
        [(1, "H", "C1", 1000, 1100, "C2", 1300, 1400, 1, "it1", 2017, 5, 9, "A", "B"),
         (2, "H", "C1", 1000, 1100, "C3", 1300, 1400, 1, "it2", 2017, 5, 9, "A", "B"),
         (3, "H", "C1", 1000, 1100, "C4", 1300, 1400, 1, "it3", 2017, 5, 9, "A", "B")],
        "request_id long, hub string, leg1_carrier string, leg1_crs_dep int, leg1_crs_arr int, leg2_carrier string, "
        "leg2_crs_dep int, leg2_crs_arr int, score int, itinerary string, year int, month int, day int, r_origin string, r_dest string",
    )
    base = {f.name: None for f in FLIGHTS.fields}
    flown = spark.createDataFrame([
        {**base, "year": 2017, "month": 5, "day": 9, "carrier": "C1", "crs_dep": 1000, "crs_arr": 1100, "origin": "A", "dest": "H", "arr_delay": 5.0, "cancelled": 0},
        {**base, "year": 2017, "month": 5, "day": 9, "carrier": "C2", "crs_dep": 1300, "crs_arr": 1400, "origin": "H", "dest": "B", "arr_delay": -3.0, "cancelled": 0},
        {**base, "year": 2017, "month": 5, "day": 9, "carrier": "C3", "crs_dep": 1300, "crs_arr": 1400, "origin": "H", "dest": "B", "arr_delay": 1.0, "cancelled": 0},
    ], FLIGHTS)
    out = {r["request_id"]: (r["score"], r["found2"], r["actual2"]) for r in ops.backtest(recs, flown).collect()}
    assert out == {1: (1, True, 0.0), 2: (-100, True, 1.0), 3: (-100, False, 120.0)}
    scored = ops.backtest(recs, flown, keep=("month", "hub"))
    assert {(r["request_id"], r["month"], r["hub"]) for r in scored.collect()} == {(1, 5, "H"), (2, 5, "H"), (3, 5, "H")}
    summary = [tuple(r) for r in ops.backtest_summary(scored).collect()]
    assert summary == [(5, "H", 3, 1, 1 / 3)]


def test_backtest_summary_matches_sql_where_itineraries_exist(spark, sf001):
    from tests.conftest import assert_rows_equal, duck

    sf01 = "/".join(sf001.split("/")[:-1]) + "/sf0.1"
    got = jobs.backtest_summary(spark, sf01).collect()
    assert got
    assert_rows_equal(got, duck(sf01).execute(jobs.BACKTEST_SUMMARY_SQL).fetchall())
    per_it = jobs.backtest_itineraries(spark, sf01)
    assert sum(r["itineraries"] for r in got) == per_it.count()
    assert sum(r["on_time"] for r in got) == per_it.filter(F.col("score") == 1).count()


def test_profile_uses_only_earlier_years(spark, sf001):
    prof = jobs.leg_delay_profile(spark, sf001)
    assert prof.filter(F.col("flights") <= 0).count() == 0
    years = {r["year"] for r in spark.read.parquet(f"{sf001}/route_requests.parquet").select("year").collect()}
    assert {r["before_year"] for r in prof.select("before_year").distinct().collect()} <= years


def test_restricted_profile_gives_same_connections(spark, odd):
    from tests.conftest import assert_rows_equal
    from tidewater.sources.tables import read_table

    req = read_table(spark, odd, "route_requests")
    full = ops.two_hop_connections(jobs._profile(spark, odd, req), req).collect()
    assert_rows_equal(jobs.two_hop_connections(spark, odd).collect(), full)
