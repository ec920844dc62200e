"""Routing jobs: the leg delay profile, recommendations and their backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import flights as fl
from tidewater.operators import routing as ops
from tidewater.session import checkpoint_dir, run_folder
from tidewater.sources.tables import read_table


def _request_years(requests: DataFrame) -> list[int]:
    """Distinct request years: at most one per calendar year, so safe to collect."""
    return [r["year"] for r in requests.select("year").distinct().collect() if r["year"] is not None]


def _profile(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    return ops.leg_delay_profile(read_table(spark, tables_dir, "flights"), _request_years(requests))


def _request_profile(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """The profile restricted to legs that can serve one of ``requests``."""
    flights = ops.relevant_history(read_table(spark, tables_dir, "flights"), requests)
    profile = ops.leg_delay_profile(flights, _request_years(requests))
    # Both legs of a connection are looked up in it: stored, it is worked out once.
    out = f"{run_folder(spark, 'request_profile')}/profile"
    profile.write.parquet(out)
    return spark.read.schema(profile.schema).parquet(out)


def leg_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routing model, stored partitioned by month and returned as stored."""
    requests = read_table(spark, tables_dir, "route_requests")
    out = f"{run_folder(spark, 'leg_profile')}/profile"
    profile = _profile(spark, tables_dir, requests)
    profile.write.mode("overwrite").partitionBy("month").parquet(out)
    stored = spark.read.schema(profile.schema).parquet(out)
    return stored.select("before_year", "origin", "dest", "crs_dep", "crs_arr", "month", "carrier", "mean_delay", "flights")


def two_hop_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "route_requests")
    return ops.two_hop_connections(_request_profile(spark, tables_dir, requests), requests)


def safest_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's connections, ranked by how often past flights would have missed the second leg."""
    requests = read_table(spark, tables_dir, "route_requests")
    flights = ops.relevant_history(read_table(spark, tables_dir, "flights"), requests)
    history = ops.leg_history(flights, _request_years(requests))
    out = f"{run_folder(spark, 'leg_history')}/history"
    history.write.parquet(out)
    return ops.safest_connections(spark.read.schema(history.schema).parquet(out), requests)


def _recommended(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "route_requests")
    return ops.recommend(ops.two_hop_connections(_request_profile(spark, tables_dir, requests), requests), requests)


_REC_COLUMNS = ["request_id", "hub", "leg1_carrier", "leg1_crs_dep", "leg1_crs_arr", "leg2_carrier", "leg2_crs_dep",
                "leg2_crs_arr", "score", "itinerary"]


def recommend_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole routing job: all requests in one plan, stored per request."""
    out = f"{run_folder(spark, 'recommendations')}/by_request"
    recs = _recommended(spark, tables_dir).select(*_REC_COLUMNS)
    recs.repartition("request_id").write.mode("overwrite").partitionBy("request_id").parquet(out)
    return spark.read.schema(recs.schema).parquet(out).select(*_REC_COLUMNS)


def parse_itinerary_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write recommendations as itinerary-list text, then parse it back into typed legs."""
    out = f"{run_folder(spark, 'itinerary_lists')}/lists"
    ops.itinerary_lists(_recommended(spark, tables_dir)).write.mode("overwrite").option("sep", "\t").csv(out)
    text = spark.read.schema("request_id bigint, itineraries string").option("sep", "\t").csv(out)
    return ops.parse_itinerary_lists(text)


def _stored_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations checkpointed to the shared folder.

    A backtest reads each recommendation's two legs and looks them up, so the
    plan would otherwise rebuild the profile and connections several times.
    """
    checkpoint_dir(spark)
    return _recommended(spark, tables_dir).checkpoint(eager=True)


def backtest_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = read_table(spark, tables_dir, "flights")
    return ops.backtest(_stored_recommendations(spark, tables_dir), flights.filter(fl.is_valid()))


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often recommended itineraries worked out, per request month and hub."""
    flights = read_table(spark, tables_dir, "flights")
    scored = ops.backtest(_stored_recommendations(spark, tables_dir), flights.filter(fl.is_valid()),
                          keep=("month", "hub"))
    return ops.backtest_summary(scored)


# Reference SQL (DuckDB) over ``flights`` and ``route_requests``.
def _reference_sql():
    from tidewater.plans.flights import _COMPLETE, _HHMM, _RANGE, _SCHEDULE_MINUTES, _VALID_CTE

    profile = (
        "years AS (SELECT DISTINCT year AS before_year FROM route_requests), "
        f"hist AS (SELECT DISTINCT * FROM flights WHERE {_RANGE} AND {_COMPLETE} AND {_SCHEDULE_MINUTES} "
        "AND coalesce(cancelled IN (0, 1), false) AND (coalesce(cancelled = 1, false) OR arr_delay IS NOT NULL)), "
        "profile AS (SELECT y.before_year, origin, dest, crs_dep, crs_arr, month, carrier, "
        "avg(CASE WHEN cancelled = 1 THEN 720.0 ELSE greatest(arr_delay, 0) END) AS mean_delay, "
        "count(*)::BIGINT AS flights FROM hist JOIN years y ON hist.year < y.before_year "
        "GROUP BY y.before_year, origin, dest, crs_dep, crs_arr, month, carrier)"
    )
    layover = f"({_HHMM.format(t='p2.crs_dep')} - {_HHMM.format(t='p1.crs_arr')} - p1.mean_delay)"
    connections = (
        f"{profile}, conn AS (SELECT r.request_id, p1.dest AS hub, p1.carrier AS leg1_carrier, "
        "p1.crs_dep AS leg1_crs_dep, p1.crs_arr AS leg1_crs_arr, p2.carrier AS leg2_carrier, p2.crs_dep AS leg2_crs_dep, "
        "p2.crs_arr AS leg2_crs_arr, p1.mean_delay AS leg1_mean_delay, p2.mean_delay AS leg2_mean_delay, "
        "r.year, r.month, r.day, r.origin AS r_origin, r.dest AS r_dest FROM route_requests r "
        "JOIN profile p1 ON p1.before_year = r.year AND p1.month = r.month AND p1.origin = r.origin AND p1.dest <> r.dest "
        "JOIN profile p2 ON p2.before_year = r.year AND p2.month = r.month AND p2.dest = r.dest "
        f"AND p2.origin <> r.origin AND p2.origin = p1.dest WHERE {layover} > 45 AND {layover} < 720)"
    )
    scheduled = f"({_HHMM.format(t='c.leg2_crs_dep')} - {_HHMM.format(t='c.leg1_crs_arr')})"
    legs = "leg1_carrier, leg1_crs_dep, leg1_crs_arr, leg2_carrier, leg2_crs_dep, leg2_crs_arr"
    safest = (
        f"WITH {connections}, past AS (SELECT c.request_id, c.hub, {legs}, ({scheduled})::INTEGER AS layover, "
        "coalesce(h.cancelled = 1, false) AS gone, CASE WHEN h.cancelled = 1 THEN 720.0 ELSE greatest(h.arr_delay, 0) END AS late "
        "FROM conn c JOIN hist h ON h.year < c.year AND h.month = c.month AND h.origin = c.r_origin AND h.dest = c.hub "
        "AND h.carrier = c.leg1_carrier AND h.crs_dep = c.leg1_crs_dep AND h.crs_arr = c.leg1_crs_arr), "
        f"judged AS (SELECT request_id, hub, {legs}, layover, count(*)::BIGINT AS flights, "
        "count(*) FILTER (WHERE gone OR layover - late <= 45)::BIGINT AS missed, "
        "avg(late) + 2 * stddev_pop(late) AS worst_delay FROM past GROUP BY ALL) "
        "SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY missed / flights, layover, hub, "
        f"{legs})::INTEGER AS rank, hub, {legs}, layover, flights, missed, missed / flights AS miss_share, worst_delay FROM judged"
    )
    recs = (
        f"{connections}, recs AS (SELECT *, 1 AS score, format('[({{}},{{}},{{}},{{}},{{}},{{}},{{}},{{}}),"
        "({},{},{},{},{},{},{},{})]', year, month, day, leg1_crs_dep, leg1_crs_arr, leg1_carrier, r_origin, hub, "
        "year, month, day, leg2_crs_dep, leg2_crs_arr, leg2_carrier, hub, r_dest) AS itinerary FROM conn "
        "WHERE leg2_mean_delay <= 1)"
    )
    key = "{a}.year = recs.year AND {a}.month = recs.month AND {a}.day = recs.day AND {a}.carrier = recs.{leg}_carrier " \
          "AND {a}.crs_dep = recs.{leg}_crs_dep AND {a}.crs_arr = recs.{leg}_crs_arr AND {a}.origin = {o} AND {a}.dest = {d}"
    actual_layover = f"({_HHMM.format(t='recs.leg2_crs_dep')} - {_HHMM.format(t='recs.leg1_crs_arr')} - coalesce(a1.a, 120.0))"
    backtest = (
        f"WITH {_VALID_CTE}, {recs}, act AS (SELECT year, month, day, carrier, crs_dep, crs_arr, origin, dest, "
        "max(CASE WHEN cancelled = 1 THEN 720.0 ELSE greatest(arr_delay, 0) END) AS a FROM flights_valid "
        "GROUP BY year, month, day, carrier, crs_dep, crs_arr, origin, dest), "
        "bt AS (SELECT recs.request_id, recs.itinerary, coalesce(a1.a, 120.0) AS actual1, coalesce(a2.a, 120.0) AS actual2, "
        "a1.a IS NOT NULL AS found1, a2.a IS NOT NULL AS found2, "
        f"(CASE WHEN {actual_layover} > 45 AND {actual_layover} < 720 AND coalesce(a2.a, 120.0) = 0 THEN 1 ELSE -100 END)"
        "::INTEGER AS score, recs.month, recs.hub FROM recs "
        f"LEFT JOIN act a1 ON {key.format(a='a1', leg='leg1', o='recs.r_origin', d='recs.hub')} "
        f"LEFT JOIN act a2 ON {key.format(a='a2', leg='leg2', o='recs.hub', d='recs.r_dest')}) "
    )
    return {
        "leg_delay_profile": f"WITH {profile} SELECT * FROM profile",
        "two_hop_connections": (
            f"WITH {connections} SELECT request_id, hub, leg1_carrier, leg1_crs_dep, leg1_crs_arr, leg2_carrier, "
            "leg2_crs_dep, leg2_crs_arr, leg1_mean_delay, leg2_mean_delay FROM conn"
        ),
        "safest_connections": safest,
        "recommend_itineraries": (
            f"WITH {recs} SELECT request_id, hub, leg1_carrier, leg1_crs_dep, leg1_crs_arr, leg2_carrier, leg2_crs_dep, "
            "leg2_crs_arr, score, itinerary FROM recs"
        ),
        "backtest_itineraries": f"{backtest} SELECT request_id, itinerary, actual1, actual2, found1, found2, score FROM bt",
        "backtest_summary": (
            f"{backtest} SELECT month, hub, count(*)::BIGINT AS itineraries, count(*) FILTER (WHERE score = 1)::BIGINT "
            "AS on_time, count(*) FILTER (WHERE score = 1) / count(*) AS share FROM bt GROUP BY month, hub"
        ),
    }


_ROUTING_SQL = _reference_sql()
LEG_DELAY_PROFILE_SQL = _ROUTING_SQL["leg_delay_profile"]
TWO_HOP_CONNECTIONS_SQL = _ROUTING_SQL["two_hop_connections"]
SAFEST_CONNECTIONS_SQL = _ROUTING_SQL["safest_connections"]
RECOMMEND_ITINERARIES_SQL = _ROUTING_SQL["recommend_itineraries"]
BACKTEST_ITINERARIES_SQL = _ROUTING_SQL["backtest_itineraries"]
BACKTEST_SUMMARY_SQL = _ROUTING_SQL["backtest_summary"]
