"""Two-hop itinerary routing: a delay profile of legs, connections, backtests.

The profile is the mean effective delay of every scheduled leg (origin,
destination, scheduled times, carrier) per calendar month, learned from the
years before a request.  A connection joins a first leg into a hub with a
second leg out of it when the layover, after the first leg's expected delay,
is strictly between 45 and 720 minutes.  Scheduled times are local ``hhmm``;
layovers never wrap past midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.columns import hhmm_minutes, holds
from tidewater.operators import flights as fl

MIN_LAYOVER, MAX_LAYOVER = 45, 720
CANCELLED_DELAY = 720.0
MISSING_DELAY = 120.0
PROFILE_KEY = ["origin", "dest", "crs_dep", "crs_arr", "month", "carrier"]
LEG_FIELDS = ["year", "month", "day", "crs_dep", "crs_arr", "carrier", "origin", "dest"]


def effective_delay(cancelled_delay: float = CANCELLED_DELAY) -> Column:
    """Minutes late on arrival (early counts as 0); a cancellation costs ``cancelled_delay``."""
    return F.when(F.col("cancelled") == 1, F.lit(cancelled_delay)).otherwise(
        F.greatest(F.col("arr_delay"), F.lit(0.0))
    )


def history_rule() -> Column:
    """Rows fit for the profile: range, completeness, schedule, a known outcome."""
    outcome = fl.cancel_flag_rule() & (holds(F.col("cancelled") == 1) | F.col("arr_delay").isNotNull())
    return fl.range_rule() & fl.complete_rule() & fl.schedule_rule("minutes") & outcome


def leg_delay_profile(flights: DataFrame, request_years: list[int]) -> DataFrame:
    """Mean effective delay per leg and month, from history before each year.

    Distinct valid rows are first reduced to (sum, count) per leg, month and
    year; each year's partial then feeds every requested cut-off year above
    it (the list of distinct request years is short) and is summed once more.
    """
    years = sorted({int(y) for y in request_years})
    # As a plain comparison, the bound on the year is pushed into the scan.
    history = flights.filter(F.col("year") < max(years, default=0)).filter(history_rule()).distinct()
    per_year = history.groupBy(*PROFILE_KEY, "year").agg(
        F.sum(effective_delay()).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    cutoffs = F.array(*[F.lit(y) for y in years]) if years else F.array().cast("array<int>")
    fanned = per_year.select(
        "*", F.explode(F.filter(cutoffs, lambda y: y > F.col("year"))).alias("before_year")
    )
    out = fanned.groupBy("before_year", *PROFILE_KEY).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("flights"))
    return out.select(
        F.col("before_year").cast("int").alias("before_year"), *PROFILE_KEY,
        (F.col("_sum") / F.col("flights")).alias("mean_delay"), F.col("flights").cast("long").alias("flights"),
    )


def leg_history(flights: DataFrame, request_years: list[int]) -> DataFrame:
    """The leg profile with ``outcomes``: how many flights ended with which delay or were cancelled.

    Flights are counted per minute of delay before they are gathered, so a
    leg's array grows with its different delays, not with its flights.
    """
    years = sorted({int(y) for y in request_years})
    history = flights.filter(F.col("year") < max(years, default=0)).filter(history_rule()).distinct()
    counted = history.groupBy(
        *PROFILE_KEY, "year", (F.col("cancelled") == 1).alias("cancelled"), effective_delay().alias("delay")
    ).agg(F.count(F.lit(1)).alias("n"))
    cutoffs = F.array(*[F.lit(y) for y in years]) if years else F.array().cast("array<int>")
    fanned = counted.withColumn("before_year", F.explode(F.filter(cutoffs, lambda y: y > F.col("year"))))
    return fanned.groupBy("before_year", *PROFILE_KEY).agg(
        F.sum("n").alias("flights"), (F.sum(F.col("delay") * F.col("n")) / F.sum("n")).alias("mean_delay"),
        F.collect_list(F.struct("cancelled", "delay", "n")).alias("outcomes"),
    )


def relevant_history(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Flight rows that can be a leg of some request: leaving a requested origin
    or reaching a requested destination in a requested month.

    The flights are read once: two left joins against the distinct request
    keys (at most one row per month and airport, which adaptive execution
    broadcasts once it sees their size) tag each row, and rows matching
    neither are dropped, so the profile is only aggregated for legs a request
    can use.
    """
    origins = requests.select("month", "origin").distinct().withColumn("_from_origin", F.lit(True))
    dests = requests.select("month", "dest").distinct().withColumn("_to_dest", F.lit(True))
    tagged = flights.join(origins, ["month", "origin"], "left").join(dests, ["month", "dest"], "left")
    return tagged.filter(F.col("_from_origin") | F.col("_to_dest")).select(*flights.columns)


def two_hop_connections(profile: DataFrame, requests: DataFrame, min_layover: int = MIN_LAYOVER,
                        max_layover: int = MAX_LAYOVER, keep_first: tuple[str, ...] = ()) -> DataFrame:
    """Every feasible (first leg, second leg) pair per request.

    Both sides are cut down to the request's month, origin or destination
    before the hub join, so a busy hub only pairs legs of the same request.
    ``keep_first`` names further columns of the first leg's profile to carry along.
    """
    req = requests.select("request_id", F.col("year").alias("before_year"), "month",
                          F.col("origin").alias("r_origin"), F.col("dest").alias("r_dest"))
    first = profile.join(req, (profile.before_year == req.before_year) & (profile.month == req.month)
                         & (profile.origin == req.r_origin)).filter(F.col("dest") != F.col("r_dest")).select(
        "request_id", F.col("dest").alias("hub"), F.col("carrier").alias("leg1_carrier"),
        F.col("crs_dep").alias("leg1_crs_dep"), F.col("crs_arr").alias("leg1_crs_arr"),
        F.col("mean_delay").alias("leg1_mean_delay"), *keep_first,
    )
    second = profile.join(req, (profile.before_year == req.before_year) & (profile.month == req.month)
                          & (profile.dest == req.r_dest)).filter(F.col("origin") != F.col("r_origin")).select(
        "request_id", F.col("origin").alias("hub"), F.col("carrier").alias("leg2_carrier"),
        F.col("crs_dep").alias("leg2_crs_dep"), F.col("crs_arr").alias("leg2_crs_arr"),
        F.col("mean_delay").alias("leg2_mean_delay"),
    )
    layover = hhmm_minutes("leg2_crs_dep") - hhmm_minutes("leg1_crs_arr") - F.col("leg1_mean_delay")
    pairs = first.join(second, ["request_id", "hub"]).filter((layover > min_layover) & (layover < max_layover))
    return pairs.select(
        "request_id", "hub", "leg1_carrier", "leg1_crs_dep", "leg1_crs_arr", "leg2_carrier", "leg2_crs_dep",
        "leg2_crs_arr", "leg1_mean_delay", "leg2_mean_delay", *keep_first,
    )


def safest_connections(history: DataFrame, requests: DataFrame, min_layover: int = MIN_LAYOVER) -> DataFrame:
    """All feasible connections of each request, the one that past first legs missed least often first.

    A past flight missed the connection if it was cancelled or left no more than
    ``min_layover`` minutes between its arrival and the second leg.
    ``worst_delay`` is the first leg's mean delay plus two standard deviations.
    """
    pairs = two_hop_connections(history, requests, min_layover, keep_first=("flights", "outcomes"))
    timed = pairs.withColumn("layover", (hhmm_minutes("leg2_crs_dep") - hhmm_minutes("leg1_crs_arr")).cast("int"))
    missed = F.filter("outcomes", lambda o: o["cancelled"] | (F.col("layover") - o["delay"] <= min_layover))
    squares = F.aggregate("outcomes", F.lit(0.0), lambda total, o: total + o["n"] * (o["delay"] - F.col("leg1_mean_delay")) ** 2)
    judged = timed.withColumns({
        "missed": F.aggregate(missed, F.lit(0).cast("long"), lambda total, o: total + o["n"]),
        "worst_delay": F.col("leg1_mean_delay") + 2 * F.sqrt(squares / F.col("flights")),
    }).withColumn("miss_share", F.col("missed") / F.col("flights"))
    legs = [f"{leg}_{part}" for leg in ("leg1", "leg2") for part in ("carrier", "crs_dep", "crs_arr")]
    order = Window.partitionBy("request_id").orderBy("miss_share", "layover", "hub", *legs)
    return judged.withColumn("rank", F.row_number().over(order)).select(
        "request_id", "rank", "hub", *legs, "layover", "flights", "missed", "miss_share", "worst_delay")


def _leg_text(year: Column, month: Column, day: Column, dep: Column, arr: Column, carrier: Column,
              origin: Column, dest: Column) -> Column:
    return F.format_string("(%d,%d,%d,%d,%d,%s,%s,%s)", year, month, day, dep, arr, carrier, origin, dest)


def recommend(connections: DataFrame, requests: DataFrame, on_time: float = 1.0) -> DataFrame:
    """Connections whose second leg is expected on time, with a rendered itinerary.

    A connection scores +1 when the second leg's mean delay is at most
    ``on_time`` minutes and -100 otherwise; only positive scores are kept.
    """
    req = requests.select("request_id", "year", "month", "day", F.col("origin").alias("r_origin"),
                          F.col("dest").alias("r_dest"))
    scored = connections.withColumn(
        "score", F.when(F.col("leg2_mean_delay") <= on_time, F.lit(1)).otherwise(F.lit(-100))
    ).filter(F.col("score") > 0)
    joined = scored.join(req, "request_id")
    leg1 = _leg_text(F.col("year"), F.col("month"), F.col("day"), F.col("leg1_crs_dep"), F.col("leg1_crs_arr"),
                     F.col("leg1_carrier"), F.col("r_origin"), F.col("hub"))
    leg2 = _leg_text(F.col("year"), F.col("month"), F.col("day"), F.col("leg2_crs_dep"), F.col("leg2_crs_arr"),
                     F.col("leg2_carrier"), F.col("hub"), F.col("r_dest"))
    return joined.select(
        "request_id", "hub", "leg1_carrier", "leg1_crs_dep", "leg1_crs_arr", "leg2_carrier", "leg2_crs_dep",
        "leg2_crs_arr", F.col("score").cast("int").alias("score"),
        F.concat(F.lit("["), leg1, F.lit(","), leg2, F.lit("]")).alias("itinerary"),
        "year", "month", "day", "r_origin", "r_dest",
    )


def itinerary_lists(recommended: DataFrame) -> DataFrame:
    """One text line per request: legs joined by ``@``, itineraries by ``/``.

    Each leg is ``year,month,day,dep,arr,carrier,origin,dest``.
    """
    def leg(dep: str, arr: str, carrier: str, origin: str, dest: str) -> Column:
        return F.concat_ws(",", "year", "month", "day", dep, arr, carrier, origin, dest)

    legs = F.concat_ws(
        "@", leg("leg1_crs_dep", "leg1_crs_arr", "leg1_carrier", "r_origin", "hub"),
        leg("leg2_crs_dep", "leg2_crs_arr", "leg2_carrier", "hub", "r_dest"),
    )
    return recommended.groupBy("request_id").agg(F.array_join(F.sort_array(F.collect_list(legs)), "/").alias("itineraries"))


def parse_itinerary_lists(text: DataFrame) -> DataFrame:
    """Typed leg rows from itinerary-list text: (request_id, itinerary_no, leg_no, leg fields).

    Malformed numbers and missing fields become NULL rather than failing the job.
    """
    its = text.select("request_id", F.posexplode(F.split("itineraries", "/")).alias("itinerary_no", "it"))
    legs = its.select("request_id", "itinerary_no", F.posexplode(F.split("it", "@")).alias("leg_no", "leg"))
    f = F.split("leg", ",")
    ints = {"year", "month", "day", "crs_dep", "crs_arr"}
    return legs.select(
        "request_id", F.col("itinerary_no").cast("int"), (F.col("leg_no") + 1).cast("int").alias("leg_no"),
        *[(F.expr(f"try_cast(get(split(leg, ','), {i}) AS INT)") if name in ints else F.get(f, F.lit(i))).alias(name)
          for i, name in enumerate(LEG_FIELDS)],
    )


def backtest(recommended: DataFrame, valid: DataFrame, missing_delay: float = MISSING_DELAY,
             min_layover: int = MIN_LAYOVER, max_layover: int = MAX_LAYOVER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score each recommendation against the flights flown that day.

    The legs of all recommendations are looked up in one join with the
    valid flights (several matches take the largest delay; none gives
    ``missing_delay``).  Only the largest delay per leg is used, so ``valid``
    may hold exact repeats: they change no maximum, and no whole-row distinct
    is needed before the lookup.  Score +1 when the layover holds with the
    actual first delay and the second leg was on time, else -100.  ``keep``
    names columns of ``recommended`` fixed by the itinerary (such as ``hub``)
    to carry along.
    """
    key = ["year", "month", "day", "carrier", "crs_dep", "crs_arr", "origin", "dest"]
    carried = [F.col(c).alias(f"_keep_{c}") for c in keep]
    leg1 = recommended.select("request_id", "itinerary", *carried, "year", "month", "day",
                              F.col("leg1_carrier").alias("carrier"), F.col("leg1_crs_dep").alias("crs_dep"),
                              F.col("leg1_crs_arr").alias("crs_arr"), F.col("r_origin").alias("origin"),
                              F.col("hub").alias("dest"), F.lit(1).alias("leg"))
    leg2 = recommended.select("request_id", "itinerary", *carried, "year", "month", "day",
                              F.col("leg2_carrier").alias("carrier"), F.col("leg2_crs_dep").alias("crs_dep"),
                              F.col("leg2_crs_arr").alias("crs_arr"), F.col("hub").alias("origin"),
                              F.col("r_dest").alias("dest"), F.lit(2).alias("leg"))
    wanted = leg1.unionByName(leg2)
    actual = (
        valid.join(wanted.select(*key).distinct(), key, "left_semi")
        .groupBy(*key).agg(F.max(effective_delay()).alias("actual"))
    )
    looked = wanted.join(actual, key, "left")
    per_it = looked.groupBy("request_id", "itinerary", *[f"_keep_{c}" for c in keep]).agg(
        F.max(F.when(F.col("leg") == 1, F.col("actual"))).alias("a1"),
        F.max(F.when(F.col("leg") == 2, F.col("actual"))).alias("a2"),
        F.max(F.when(F.col("leg") == 1, F.col("actual").isNotNull())).alias("found1"),
        F.max(F.when(F.col("leg") == 2, F.col("actual").isNotNull())).alias("found2"),
        F.max(F.when(F.col("leg") == 1, F.col("crs_arr"))).alias("arr1"),
        F.max(F.when(F.col("leg") == 2, F.col("crs_dep"))).alias("dep2"),
    )
    actual1 = F.coalesce("a1", F.lit(missing_delay))
    actual2 = F.coalesce("a2", F.lit(missing_delay))
    layover = hhmm_minutes("dep2") - hhmm_minutes("arr1") - actual1
    ok = (layover > min_layover) & (layover < max_layover) & (actual2 == 0)
    return per_it.select(
        "request_id", "itinerary", actual1.alias("actual1"), actual2.alias("actual2"),
        "found1", "found2", F.when(ok, F.lit(1)).otherwise(F.lit(-100)).cast("int").alias("score"),
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
    )


def backtest_summary(scored: DataFrame, by: tuple[str, ...] = ("month", "hub")) -> DataFrame:
    """Backtested itineraries, those that scored +1 and their share, per ``by`` group."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("itineraries"), F.count(F.when(F.col("score") == 1, 1)).alias("on_time")
    ).select(*by, "itineraries", "on_time", (F.col("on_time") / F.col("itineraries")).alias("share"))
