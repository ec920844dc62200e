"""Flight validation, delay and upsert operators on hand-built rows."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, run_folders
from tidewater.operators import flights as ops
from tidewater.operators.upsert import VersionedTable
from tidewater.sources.tables import FLIGHTS, read_table


def _row(**kw):
    base = dict(
        year=2015, month=3, day=4, day_of_week=3, carrier="AA", tail_num="N1", flight_num=1,
        origin_airport_id=1, origin_seq_id=1, origin_market_id=1, origin="JFK", origin_city="New York, NY",
        origin_state="NY", origin_fips=36, origin_state_name="New York", origin_wac=22,
        dest_airport_id=2, dest_seq_id=2, dest_market_id=2, dest="DFW", dest_city="Dallas, TX", dest_state="TX",
        dest_fips=48, dest_state_name="Texas", dest_wac=74, crs_dep=1000, dep_time=1000, dep_delay=0.0,
        crs_arr=1130, arr_time=1130, arr_delay=0.0, cancelled=0, diverted=0, crs_elapsed=90, actual_elapsed=90,
        distance=100.0, loaded_at=datetime(2015, 3, 5),
    )
    base.update(kw)
    return base


def _df(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS)


def test_schedule_rule_both_clocks(spark):
    df = _df(spark, [_row(flight_num=1), _row(flight_num=2, crs_dep=1015, crs_arr=1329, crs_elapsed=194,
                                             arr_time=1329, dep_time=1015, actual_elapsed=194)])
    out = {r["flight_num"]: (r["m"], r["h"]) for r in df.select(
        "flight_num", ops.schedule_rule("minutes").alias("m"), ops.schedule_rule("hhmm").alias("h")).collect()}
    assert out == {1: (True, False), 2: (True, True)}


def test_null_and_bad_flags_reject(spark):
    df = _df(spark, [_row(cancelled=None), _row(cancelled=2, flight_num=2), _row(dest_city="", flight_num=3),
                     _row(origin_airport_id=0, flight_num=4), _row(flight_num=5)])
    tags = {r["flight_num"]: r["failed_rule"] for r in ops.tag_failures(df).collect()}
    assert tags == {1: "actuals", 2: "actuals", 3: "complete", 4: "range", 5: None}


def test_normalised_delay_mean(spark):
    rows = [_row(crs_elapsed=120, crs_arr=1200, arr_time=1230, actual_elapsed=150, arr_delay=30.0, flight_num=1),
            _row(crs_elapsed=120, crs_arr=1200, arr_time=1155, actual_elapsed=115, arr_delay=-5.0, flight_num=2),
            _row(crs_elapsed=120, crs_arr=1200, cancelled=1, arr_time=None, dep_time=None, actual_elapsed=None,
                 arr_delay=None, flight_num=3)]
    out = ops.monthly_delay(ops.valid_flights(_df(spark, rows)), "carrier", "dest").collect()[0]
    assert abs(out["mean_delay"] - (0.25 + 0 + 4) / 3) < 1e-12 and out["flights"] == 3


def test_delay_trend_changes_and_gaps(spark):
    rows = [_row(month=1, flight_num=1), _row(month=1, flight_num=2, cancelled=1, arr_time=None, dep_time=None,
                                             actual_elapsed=None, arr_delay=None),
            _row(month=3, flight_num=3, arr_time=1200, actual_elapsed=120, arr_delay=30.0),
            _row(month=3, flight_num=4, carrier="BB"),
            _row(year=2016, month=1, flight_num=5)]
    out = {(r["carrier"], r["year"], r["month"]): (r["mean_delay"], r["flights"], r["prev_year"], r["prev_month"], r["change"])
           for r in ops.delay_trend(ops.valid_flights(_df(spark, rows)), ["AA"]).collect()}
    assert out == {
        ("AA", 2015, 1): (2.0, 2, None, None, None),
        ("AA", 2015, 3): (30 / 90, 1, 2015, 1, 30 / 90 - 2.0),
        ("AA", 2016, 1): (0.0, 1, 2015, 3, -30 / 90),
    }
    by_airport = {(r["dest"], r["year"], r["month"]): r["change"]
                  for r in ops.delay_trend(ops.valid_flights(_df(spark, rows)), ["DFW"], "dest").collect()}
    assert set(by_airport) == {("DFW", 2015, 1), ("DFW", 2015, 3), ("DFW", 2016, 1)}
    assert by_airport[("DFW", 2015, 1)] is None
    assert abs(by_airport[("DFW", 2015, 3)] - ((30 / 90 + 0) / 2 - 2.0)) < 1e-12
    assert abs(by_airport[("DFW", 2016, 1)] - (0 - (30 / 90 + 0) / 2)) < 1e-12


def test_latest_versions_laws(spark, sf001, tmp_path):
    flights = read_table(spark, sf001, "flights")
    once = ops.latest_versions(flights)
    again = ops.latest_versions(once)
    assert_rows_equal(once.collect(), again.collect())
    table = VersionedTable(str(tmp_path / "t"))
    parts = flights.randomSplit([0.3, 0.3, 0.4], seed=7)
    for i, part in enumerate(reversed(parts)):
        table.merge(spark, part, ops.latest_versions, i)
    assert not table.merge(spark, parts[0], ops.latest_versions, 1)
    assert_rows_equal(table.read(spark).collect(), once.collect())


def test_activity_counts_every_row(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    act = {(r["kind"], r["code"]): r["n"] for r in ops.flight_activity(flights).collect()}
    local = flights.select("carrier", "dest").toPandas()
    assert sum(v for (k, _), v in act.items() if k == "carrier") == local["carrier"].map(lambda c: bool(c)).sum()


def test_quantiles_within_rank_error(spark, sf001):
    from tidewater.plans.flights import approx_delay_quantiles

    valid = ops.valid_flights(read_table(spark, sf001, "flights")).filter(F.col("cancelled") == 0)
    local = valid.select("carrier", "arr_delay").toPandas()
    for r in approx_delay_quantiles(spark, sf001).collect():
        vals = sorted(local[local["carrier"] == r["carrier"]]["arr_delay"])
        n = len(vals)
        assert r["n"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            import math
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_clean_flights_splits_every_row(spark, odd):
    from tidewater.plans import flights as jobs

    before = run_folders(spark, "clean_flights")
    stored = jobs.clean_flights(spark, odd)
    (folder,) = run_folders(spark, "clean_flights") - before
    raw = read_table(spark, odd, "flights")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    assert quarantine.count() == raw.filter(~ops.is_valid()).count()
    assert stored.count() == ops.valid_flights(raw).count()
    want = ops.tag_failures(raw.filter(~ops.is_valid())).groupBy("failed_rule").count().collect()
    assert_rows_equal(quarantine.groupBy("failed_rule").count().collect(), want)
    assert quarantine.filter(F.col("failed_rule").isNull()).count() == 0
