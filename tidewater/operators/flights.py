"""Flight record validation, activity counts and monthly delay statistics.

A flight row is valid when four rules hold, checked in this order:

* ``range``: plausible date, positive airport ids, non-zero scheduled times;
* ``complete``: codes, cities, states, state names and carrier present;
* ``schedule``: the scheduled times and duration agree up to whole-hour time
  zone offsets (``tz = crs_arr - crs_dep - crs_elapsed`` is a multiple of 60);
* ``actuals``: ``cancelled`` is 0 or 1, and a flown flight has positive actual
  times, a delay, and actual times that agree with the scheduled offset.

NULL in a tested column fails the rule.  Times are local ``hhmm`` integers; the
``minutes`` clock converts them to minutes since midnight before doing
arithmetic, the ``hhmm`` clock subtracts the raw numbers (kept to measure how
many rows the naive rule drops).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import hhmm_minutes, holds, non_empty, ranked_top

FIRST_YEAR, LAST_YEAR = 1989, 2017

# Output columns of the cleaned flights table.
CLEAN_COLUMNS = [
    "year", "month", "day", "carrier", "flight_num", "origin", "dest", "crs_dep", "crs_arr",
    "dep_time", "arr_time", "arr_delay", "cancelled", "crs_elapsed", "actual_elapsed", "loaded_at",
]

_ID_COLUMNS = [
    f"{end}_{part}" for end in ("origin", "dest") for part in ("airport_id", "seq_id", "market_id", "fips", "wac")
]
_TEXT_COLUMNS = [f"{end}{part}" for end in ("origin", "dest") for part in ("", "_city", "_state", "_state_name")]


def range_rule(last_year: int = LAST_YEAR) -> Column:
    checks = [
        F.col("year").between(FIRST_YEAR, last_year),
        F.col("month").between(1, 12),
        F.col("day").between(1, 31),
        F.col("crs_dep") != 0,
        F.col("crs_arr") != 0,
    ] + [F.col(c) > 0 for c in _ID_COLUMNS]
    return holds(_all(checks))


def complete_rule() -> Column:
    return _all([non_empty(c) for c in _TEXT_COLUMNS + ["carrier"]])


def time_zone_offset(clock: str = "minutes") -> Column:
    """Scheduled arrival minus departure minus duration: the time zone shift."""
    if clock == "minutes":
        return hhmm_minutes("crs_arr") - hhmm_minutes("crs_dep") - F.col("crs_elapsed")
    if clock == "hhmm":
        return F.col("crs_arr") - F.col("crs_dep") - F.col("crs_elapsed")
    raise ValueError(f"unknown clock {clock!r}")


def schedule_rule(clock: str = "minutes") -> Column:
    return holds(F.pmod(time_zone_offset(clock), F.lit(60)) == 0)


def cancel_flag_rule() -> Column:
    return holds(F.col("cancelled").isin(0, 1))


def actuals_rule() -> Column:
    """``cancelled`` is 0 or 1; a flown flight has consistent actual times."""
    flown_ok = (
        (F.col("dep_time") > 0)
        & (F.col("arr_time") > 0)
        & (F.col("actual_elapsed") > 0)
        & F.col("arr_delay").isNotNull()
        & (
            F.pmod(
                hhmm_minutes("arr_time") - hhmm_minutes("dep_time") - F.col("actual_elapsed") - time_zone_offset("minutes"),
                F.lit(1440),
            )
            == 0
        )
    )
    return cancel_flag_rule() & (holds(F.col("cancelled") == 1) | holds(flown_ok))


def _all(checks: list[Column]) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def rule_columns() -> dict[str, Column]:
    """Every rule as a boolean column, in checking order."""
    return {
        "range": range_rule(),
        "complete": complete_rule(),
        "schedule_minutes": schedule_rule("minutes"),
        "schedule_hhmm": schedule_rule("hhmm"),
        "actuals": actuals_rule(),
    }


def first_failed_rule() -> Column:
    """Name of the first rule a row fails (minutes clock), NULL when valid."""
    return (
        F.when(~range_rule(), "range")
        .when(~complete_rule(), "complete")
        .when(~schedule_rule("minutes"), "schedule")
        .when(~actuals_rule(), "actuals")
    )


def is_valid() -> Column:
    return range_rule() & complete_rule() & schedule_rule("minutes") & actuals_rule()


#: What the delay reports read of a flight.
DELAY_COLUMNS = ["carrier", "dest", "dest_state", "year", "month", "day_of_week", "crs_dep", "crs_elapsed", "arr_delay", "cancelled", "distance"]


def valid_flights(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows passing all four rules; every input column is kept unless ``columns`` names fewer.

    With ``columns``, rows are still told apart by all their values, but only
    the named ones and a 128-bit digest of the row are shuffled.
    """
    valid = flights.filter(is_valid())
    if columns is None:
        return valid.distinct()
    # Adding zero turns -0.0 into the 0.0 that it equals.
    values = [F.col(f.name) + 0.0 if f.dataType.simpleString() == "double" else F.col(f.name) for f in flights.schema.fields]
    # A null adds nothing to a hash, so which values are null is hashed too.
    nulls = F.concat(*[F.col(f.name).isNull().cast("int").cast("string") for f in flights.schema.fields])
    digests = [F.xxhash64(F.lit(seed), nulls, *values).alias(f"_digest{seed}") for seed in (1, 2)]
    return valid.select(*columns, *digests).distinct().select(*columns)


def valid_flights_by_date(valid_rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct rows, range-partitioned by date and flight for a write by year and month.

    Repeats are removed first by a hash aggregate that collapses copies in
    every task before its shuffle, so a flight copied into a third of all rows
    still sends at most one row per task.  The distinct rows are then
    range-partitioned (the sample reads the small deduplicated shuffle, not
    the source) so that each task writes into one or two month folders
    instead of every month, keeping the file count near the task count.  The
    key ends in the flight number, so one busy day is still split over tasks.
    """
    n = partitions or int(valid_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return valid_rows.distinct().repartitionByRange(n, "year", "month", "day", "carrier", "flight_num", "origin")


def tag_failures(flights: DataFrame) -> DataFrame:
    """Adds ``failed_rule``: the first rule the row fails, NULL when valid."""
    return flights.withColumn("failed_rule", first_failed_rule())


def quality_report(flights: DataFrame) -> DataFrame:
    """Per rule, rows failing it (repeats counted) and the total row count.

    One scan; each rule is a conditional count in one aggregate.
    """
    rules = rule_columns()
    counts = flights.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(~cond, 1)).alias(name) for name, cond in rules.items()],
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.select(
        F.expr(f"stack({len(rules)}, {stacked}) as (rule, failed)"), "total"
    ).select("rule", F.col("failed").cast("long").alias("failed"), F.col("total").cast("long").alias("total"))


def flight_activity(flights: DataFrame) -> DataFrame:
    """Flights per carrier and per destination airport from a single scan.

    Each row is expanded into its two (kind, code) pairs before one
    aggregation, so the table is read once and each task pre-aggregates
    before the shuffle (a hot airport costs one partial row per task).
    """
    pairs = flights.select(F.expr("stack(2, 'carrier', carrier, 'airport', dest) as (kind, code)"))
    return pairs.filter(non_empty("code")).groupBy("kind", "code").agg(F.count(F.lit(1)).alias("n"))


def most_active(activity: DataFrame, kind: str, n: int = 5, name: str = "code") -> DataFrame:
    """The ``n`` codes of one kind with the most flights; ties by code."""
    rows = activity.filter(F.col("kind") == kind).select(F.col("code").alias(name), "n")
    top = ranked_top(rows, [F.desc("n"), F.asc(name)], n)
    return top.select("rank", name, "n")


def normalized_delay(cancelled_penalty: float = 4.0) -> Column:
    """Delay relative to scheduled duration; a cancellation costs ``cancelled_penalty``."""
    late = F.greatest(F.col("arr_delay"), F.lit(0.0))
    return F.when(F.col("cancelled") == 1, F.lit(cancelled_penalty)).otherwise(
        F.try_divide(late, F.when(F.col("crs_elapsed") != 0, F.col("crs_elapsed").cast("double")))
    )


def monthly_delay(valid: DataFrame, entity: str, partner: str) -> DataFrame:
    """Mean normalised delay per (entity, partner, year, month).

    Only groups with at least one defined delay are returned.
    """
    rows = valid.select(entity, partner, "year", "month", normalized_delay().alias("delay"))
    out = rows.groupBy(entity, partner, "year", "month").agg(
        F.avg("delay").alias("mean_delay"), F.count("delay").alias("flights")
    )
    return out.filter(F.col("flights") > 0)


def top_codes(activity: DataFrame, n: int = 5) -> dict[str, list[str]]:
    """The ``n`` busiest codes of each kind, as Python lists.

    At most ``n`` codes per kind reach the driver, so the later filters can be
    literal ``IN`` lists that Spark pushes into the Parquet scan.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy("kind").orderBy(F.desc("n"), F.asc("code"))
    rows = activity.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).collect()
    out: dict[str, list[str]] = {"carrier": [], "airport": []}
    for r in sorted(rows, key=lambda r: (r["kind"], r["_r"])):
        out.setdefault(r["kind"], []).append(r["code"])
    return out


def monthly_delay_for_top(valid: DataFrame, codes: list[str], entity: str, partner: str) -> DataFrame:
    """``monthly_delay`` over the flights whose ``entity`` is one of ``codes``."""
    return monthly_delay(valid.filter(F.col(entity).isin(codes)), entity, partner)


def monthly_delay_report(valid: DataFrame, carriers: list[str], airports: list[str]) -> DataFrame:
    """Airline and airport monthly delays as one result from one pass.

    Each valid flight of a top carrier or top airport is expanded into one
    row per kind it feeds (a flight can feed both) and aggregated once.
    """
    top_carrier = F.col("carrier").isin(carriers)
    top_airport = F.col("dest").isin(airports)
    flagged = valid.filter(top_carrier | top_airport).select(
        "carrier", "dest", "year", "month", normalized_delay().alias("delay"),
        top_carrier.alias("_top_carrier"), top_airport.alias("_top_airport"),
    )
    kinds = F.array(
        F.when(F.col("_top_carrier"), F.struct(F.lit("airline").alias("kind"), F.col("carrier").alias("entity"), F.col("dest").alias("partner"))),
        F.when(F.col("_top_airport"), F.struct(F.lit("airport").alias("kind"), F.col("dest").alias("entity"), F.col("carrier").alias("partner"))),
    )
    expanded = flagged.select(F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("k"), "year", "month", "delay")
    out = expanded.groupBy("k.kind", "k.entity", "k.partner", "year", "month").agg(
        F.avg("delay").alias("mean_delay"), F.count("delay").alias("flights")
    )
    return out.filter(F.col("flights") > 0)


def on_time_share(valid: DataFrame) -> DataFrame:
    """Flown flights per carrier and month, and how many of them arrived no later than scheduled."""
    on_time = F.count_if((F.col("arr_delay") <= 0) & ~F.isnan("arr_delay"))
    counts = valid.filter(F.col("cancelled") == 0).groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"), on_time.alias("on_time"))
    return counts.withColumn("share", F.col("on_time") / F.col("flights"))


def delay_trend(valid: DataFrame, codes: list[str], entity: str = "carrier") -> DataFrame:
    """Month-over-month change of each ``entity``'s mean normalised delay.

    ``entity`` is ``carrier`` or ``dest``.  One mean per (entity, year, month)
    over all partners, then the change from the entity's previous month with
    a defined delay (NULL for its first month).  The window holds one row per
    entity and month, so its size is bounded by the calendar, not by the
    number of flights.
    """
    from pyspark.sql.window import Window

    rows = valid.filter(F.col(entity).isin(codes)).select(
        entity, "year", "month", normalized_delay().alias("delay")
    )
    monthly = rows.groupBy(entity, "year", "month").agg(
        F.avg("delay").alias("mean_delay"), F.count("delay").alias("flights")
    ).filter(F.col("flights") > 0)
    w = Window.partitionBy(entity).orderBy("year", "month")
    prev = F.lag(F.struct("year", "month", "mean_delay")).over(w)
    return monthly.select("*", prev.alias("_prev")).select(
        entity, "year", "month", "mean_delay", "flights",
        F.col("_prev.year").alias("prev_year"), F.col("_prev.month").alias("prev_month"),
        (F.col("mean_delay") - F.col("_prev.mean_delay")).alias("change"),
    )


def delay_distribution(report: DataFrame) -> DataFrame:
    """Count, min, quartiles and max of monthly mean delays per (kind, entity).

    Quartiles interpolate linearly between closest ranks.  A group holds one
    value per partner and month, bounded by the calendar and the airport
    list, not by the number of flights.
    """
    q = F.percentile("mean_delay", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return report.groupBy("kind", "entity").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("mean_delay").alias("min"),
        q.alias("_q"),
        F.max("mean_delay").alias("max"),
    ).select(
        "kind", "entity", "n", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max",
    )


def frequent_partners(report: DataFrame, n: int = 9) -> DataFrame:
    """Report rows of the ``n`` partners with the most monthly rows per entity.

    Two windows over the report, with no join back: the partner's month count,
    then its dense rank within the entity (ties by partner code, so each
    partner gets its own rank).  A window holds one entity's rows, at most
    one per partner and month, so its size is bounded by the calendar and the
    partner list, not by the number of flights.
    """
    from pyspark.sql.window import Window

    months = F.count(F.lit(1)).over(Window.partitionBy("kind", "entity", "partner"))
    counted = report.withColumn("_months", months)
    w = Window.partitionBy("kind", "entity").orderBy(F.desc("_months"), F.asc("partner"))
    ranked = counted.withColumn("partner_rank", F.dense_rank().over(w).cast("int")).filter(F.col("partner_rank") <= n)
    return ranked.select("kind", "entity", "partner", "partner_rank", "year", "month", "mean_delay")


NATURAL_KEY = ["year", "month", "day", "carrier", "flight_num", "origin"]
VERSION_COLUMNS = ["year", "month", "day", "carrier", "flight_num", "origin", "dest", "arr_delay", "cancelled", "loaded_at"]


def latest_versions(flights: DataFrame, columns: list[str] = VERSION_COLUMNS) -> DataFrame:
    """Keep the most recently filed version of each flight.

    The winner per natural key has the greatest ``loaded_at``, then the
    greatest ``arr_delay`` (NULL lowest).  Written as a ``max`` over a struct,
    which aggregates partially in every task, so a key re-filed many times
    never gathers its versions in one place.  The rule is associative and
    idempotent: merging in any order or batches gives the same table.
    """
    others = [c for c in columns if c not in NATURAL_KEY]
    order_struct = F.struct(
        F.col("loaded_at").alias("_t"),
        F.col("arr_delay").isNotNull().alias("_has_delay"),
        F.col("arr_delay").alias("_delay"),
        *[F.col(c) for c in others],
    )
    best = (
        flights.filter(F.col("carrier").isNotNull())
        .groupBy(*NATURAL_KEY)
        .agg(F.max(order_struct).alias("_best"))
    )
    return best.select(*NATURAL_KEY, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*columns)


def delay_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival delay per carrier.

    A mergeable quantile sketch per carrier (rank error about n/accuracy);
    the row count is exact.
    """
    flown = valid.filter(F.col("cancelled") == 0)
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    return flown.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "carrier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def delay_factors(valid: DataFrame) -> DataFrame:
    """Mean normalised delay by weekday, month, departure hour, distance band and region.

    Each flight with a delay counts once in every factor.  The five sums come
    from one pass, so the flights are read and shuffled once.
    """
    distance = F.col("distance")
    known = distance.isNotNull() & ~F.isnan(distance) & (F.abs(distance) != float("inf"))
    levels = {
        "weekday": F.col("day_of_week").cast("string"), "month": F.col("month").cast("string"),
        "hour": F.floor(F.col("crs_dep") / 100).cast("string"), "region": F.col("dest_state"),
        "distance": F.when(known, (F.floor(distance / 250) * 250).cast("string")).otherwise("unknown"),
    }
    rows = valid.select(normalized_delay().alias("delay"), F.explode(F.array(*[
        F.struct(F.lit(factor).alias("factor"), level.alias("level")) for factor, level in levels.items()])).alias("f"))
    return rows.where("delay is not null").groupBy("f.factor", "f.level").agg(F.count("*").alias("flights"), F.avg("delay").alias("mean_delay"))
