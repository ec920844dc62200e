"""Flight delay jobs: cleaning, quality monitoring, activity and monthly delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import flights as ops
from tidewater.operators import late_flights
from tidewater.session import run_folder
from tidewater.sources.tables import read_table


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def _top_codes(flights: DataFrame, n: int = 5) -> dict[str, list[str]]:
    return ops.top_codes(ops.flight_activity(flights), n)


def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw flights, store the distinct valid rows by year and month.

    Rejected rows go to a quarantine table, partitioned by the first rule they
    fail, so feed problems can be inspected without rereading the raw data.
    Returns the stored valid rows.
    """
    out = run_folder(spark, "clean_flights")
    flights = _flights(spark, tables_dir)
    # The rules never yield NULL, so the two filters split the rows exactly;
    # the rule name is only worked out for the (few) rejected rows.
    valid = ops.valid_flights_by_date(flights.filter(ops.is_valid()))
    valid.write.mode("overwrite").partitionBy("year", "month").parquet(f"{out}/valid")
    (ops.tag_failures(flights.filter(~ops.is_valid()))
        .write.mode("overwrite").partitionBy("failed_rule").parquet(f"{out}/quarantine"))
    stored = spark.read.schema(valid.schema).parquet(f"{out}/valid")
    return stored.select(*ops.CLEAN_COLUMNS)


def flight_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each validity rule, for both clock readings, in one scan."""
    return ops.quality_report(_flights(spark, tables_dir))


def predict_late_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight of the latest year with its chance of arriving late, learned from the years before.

    The distinct valid flights and the model are stored.  Without an earlier
    year there is nothing to learn from, and no flight is scored.
    """
    out = run_folder(spark, "late_flights")
    valid = ops.valid_flights(_flights(spark, tables_dir), [*late_flights.COLUMNS, "arr_delay", "cancelled"])
    known = valid.select(*late_flights.COLUMNS, late_flights.late().alias("late"))
    known.write.partitionBy("year").parquet(f"{out}/flights")
    stored = spark.read.schema(known.schema).parquet(f"{out}/flights").select(*known.columns)
    latest = stored.agg(F.max("year")).first()[0]
    past = stored.filter(F.col("year") < latest)
    if latest is None or past.isEmpty():
        return stored.filter(F.lit(False)).withColumn("chance", F.lit(0.0))
    model = late_flights.fit_lateness(past)
    model.write().save(f"{out}/model")
    return late_flights.with_chance(model, stored.filter(F.col("year") == latest))


def latest_flight_versions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Most recently filed version of every flight, merged into a stored table.

    With the ``folder`` of an earlier call, the flights are merged into its table.
    """
    from tidewater.operators.upsert import VersionedTable

    table = VersionedTable(folder or run_folder(spark, "latest_flights"))
    last = table.last_commit(spark)
    table.merge(spark, _flights(spark, tables_dir), ops.latest_versions, batch_id=last[1] + 1 if last else 0)
    return table.read(spark)


def flight_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flight_activity(_flights(spark, tables_dir))


def busiest_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_active(ops.flight_activity(_flights(spark, tables_dir)), "carrier", 5, "carrier")


def busiest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_active(ops.flight_activity(_flights(spark, tables_dir)), "airport", 5, "airport")


def airline_monthly_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = _flights(spark, tables_dir)
    top = _top_codes(flights)["carrier"]
    return ops.monthly_delay_for_top(ops.valid_flights(flights, ops.DELAY_COLUMNS), top, "carrier", "dest").select(
        "carrier", "dest", "year", "month", "mean_delay", "flights"
    )


def airport_monthly_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = _flights(spark, tables_dir)
    top = _top_codes(flights)["airport"]
    return ops.monthly_delay_for_top(ops.valid_flights(flights, ops.DELAY_COLUMNS), top, "dest", "carrier").select(
        "dest", "carrier", "year", "month", "mean_delay", "flights"
    )


def _report(flights: DataFrame) -> DataFrame:
    top = _top_codes(flights)
    report = ops.monthly_delay_report(ops.valid_flights(flights, ops.DELAY_COLUMNS), top["carrier"], top["airport"])
    return report.select("kind", "entity", "partner", "year", "month", "mean_delay")


def monthly_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole monthly-delay job: activity, top five of each kind, and delays.

    The result is stored partitioned by kind and month, and returned as stored.
    """
    out = run_folder(spark, "monthly_delay_report")
    report = _report(_flights(spark, tables_dir))
    report.write.mode("overwrite").partitionBy("kind", "month").parquet(out)
    return spark.read.schema(report.schema).parquet(out).select("kind", "entity", "partner", "year", "month", "mean_delay")


def delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.delay_distribution(_report(_flights(spark, tables_dir)))


def frequent_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.frequent_partners(_report(_flights(spark, tables_dir)))


def carrier_on_time_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How punctual every carrier was in every month."""
    return ops.on_time_share(ops.valid_flights(_flights(spark, tables_dir), ops.DELAY_COLUMNS))


def carrier_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each of the five busiest carriers' mean delay moved from month to month."""
    flights = _flights(spark, tables_dir)
    return ops.delay_trend(ops.valid_flights(flights, ops.DELAY_COLUMNS), _top_codes(flights)["carrier"], "carrier")


def airport_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How arrivals at each of the five busiest destination airports moved in mean delay month to month."""
    flights = _flights(spark, tables_dir)
    return ops.delay_trend(ops.valid_flights(flights, ops.DELAY_COLUMNS), _top_codes(flights)["airport"], "dest")


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.delay_quantiles(ops.valid_flights(_flights(spark, tables_dir), ops.DELAY_COLUMNS))


def delay_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What drives delays: their mean by weekday, month, hour, distance and region."""
    return ops.delay_factors(ops.valid_flights(_flights(spark, tables_dir), ops.DELAY_COLUMNS))


# Reference SQL (DuckDB) over the raw ``flights`` table.  ``tz`` is the
# scheduled time zone shift in minutes; ``flights_valid`` the distinct valid rows.
_HHMM = "(({t} // 100) * 60 + {t} % 100)"
_TZ = f"({_HHMM.format(t='crs_arr')} - {_HHMM.format(t='crs_dep')} - crs_elapsed)"
_RANGE = (
    "coalesce(year BETWEEN 1989 AND 2017 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31"
    " AND crs_dep <> 0 AND crs_arr <> 0"
    " AND origin_airport_id > 0 AND origin_seq_id > 0 AND origin_market_id > 0 AND origin_fips > 0 AND origin_wac > 0"
    " AND dest_airport_id > 0 AND dest_seq_id > 0 AND dest_market_id > 0 AND dest_fips > 0 AND dest_wac > 0, false)"
)
_COMPLETE = (
    "coalesce(length(origin) > 0 AND length(origin_city) > 0 AND length(origin_state) > 0"
    " AND length(origin_state_name) > 0 AND length(dest) > 0 AND length(dest_city) > 0"
    " AND length(dest_state) > 0 AND length(dest_state_name) > 0 AND length(carrier) > 0, false)"
)
_SCHEDULE_MINUTES = f"coalesce({_TZ} % 60 = 0, false)"
_SCHEDULE_HHMM = "coalesce((crs_arr - crs_dep - crs_elapsed) % 60 = 0, false)"
_ACTUALS = (
    "(coalesce(cancelled IN (0, 1), false) AND (coalesce(cancelled = 1, false) OR coalesce("
    "dep_time > 0 AND arr_time > 0 AND actual_elapsed > 0 AND arr_delay IS NOT NULL AND "
    f"({_HHMM.format(t='arr_time')} - {_HHMM.format(t='dep_time')} - actual_elapsed - {_TZ}) % 1440 = 0, false)))"
)
_VALID_CTE = (
    f"flights_valid AS (SELECT DISTINCT * FROM flights WHERE {_RANGE} AND {_COMPLETE} "
    f"AND {_SCHEDULE_MINUTES} AND {_ACTUALS})"
)
_ACTIVITY_CTE = (
    "activity AS (SELECT 'carrier' AS kind, carrier AS code, count(*)::BIGINT AS n FROM flights "
    "WHERE length(carrier) > 0 GROUP BY carrier UNION ALL "
    "SELECT 'airport', dest, count(*)::BIGINT FROM flights WHERE length(dest) > 0 GROUP BY dest)"
)
_DELAY = "CASE WHEN cancelled = 1 THEN 4.0 ELSE greatest(arr_delay, 0) / nullif(crs_elapsed, 0) END"

CLEAN_FLIGHTS_SQL = (
    f"WITH {_VALID_CTE} SELECT year, month, day, carrier, flight_num, origin, dest, crs_dep, crs_arr, "
    "dep_time, arr_time, arr_delay, cancelled, crs_elapsed, actual_elapsed, loaded_at FROM flights_valid"
)

FLIGHT_QUALITY_REPORT_SQL = (
    "SELECT rule, failed::BIGINT AS failed, total::BIGINT AS total FROM (SELECT count(*) AS total, "
    f"count(*) FILTER (WHERE NOT {_RANGE}) AS range_f, count(*) FILTER (WHERE NOT {_COMPLETE}) AS complete_f, "
    f"count(*) FILTER (WHERE NOT {_SCHEDULE_MINUTES}) AS sm_f, count(*) FILTER (WHERE NOT {_SCHEDULE_HHMM}) AS sh_f, "
    f"count(*) FILTER (WHERE NOT {_ACTUALS}) AS act_f FROM flights) c, "
    "LATERAL (VALUES ('range', range_f), ('complete', complete_f), ('schedule_minutes', sm_f), "
    "('schedule_hhmm', sh_f), ('actuals', act_f)) v(rule, failed)"
)

LATEST_FLIGHT_VERSIONS_SQL = (
    "SELECT year, month, day, carrier, flight_num, origin, dest, arr_delay, cancelled, loaded_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY year, month, day, carrier, flight_num, origin "
    "ORDER BY loaded_at DESC, arr_delay DESC NULLS LAST, dest DESC NULLS LAST, cancelled DESC NULLS LAST) AS rn FROM flights WHERE carrier IS NOT NULL) WHERE rn = 1"
)

FLIGHT_ACTIVITY_SQL = f"WITH {_ACTIVITY_CTE} SELECT kind, code, n FROM activity"

BUSIEST_CARRIERS_SQL = (
    f"WITH {_ACTIVITY_CTE} SELECT row_number() OVER (ORDER BY n DESC, code)::INTEGER AS rank, code AS carrier, n "
    "FROM activity WHERE kind = 'carrier' ORDER BY n DESC, code LIMIT 5"
)

BUSIEST_AIRPORTS_SQL = (
    f"WITH {_ACTIVITY_CTE} SELECT row_number() OVER (ORDER BY n DESC, code)::INTEGER AS rank, code AS airport, n "
    "FROM activity WHERE kind = 'airport' ORDER BY n DESC, code LIMIT 5"
)

_TOP_CTE = (
    f"{_ACTIVITY_CTE}, top_carriers AS (SELECT code FROM activity WHERE kind = 'carrier' ORDER BY n DESC, code LIMIT 5), "
    "top_airports AS (SELECT code FROM activity WHERE kind = 'airport' ORDER BY n DESC, code LIMIT 5)"
)

AIRLINE_MONTHLY_DELAY_SQL = (
    f"WITH {_VALID_CTE}, {_TOP_CTE} SELECT carrier, dest, year, month, avg({_DELAY}) AS mean_delay, "
    f"count({_DELAY})::BIGINT AS flights FROM flights_valid WHERE carrier IN (SELECT code FROM top_carriers) "
    f"GROUP BY carrier, dest, year, month HAVING count({_DELAY}) > 0"
)

AIRPORT_MONTHLY_DELAY_SQL = (
    f"WITH {_VALID_CTE}, {_TOP_CTE} SELECT dest, carrier, year, month, avg({_DELAY}) AS mean_delay, "
    f"count({_DELAY})::BIGINT AS flights FROM flights_valid WHERE dest IN (SELECT code FROM top_airports) "
    f"GROUP BY dest, carrier, year, month HAVING count({_DELAY}) > 0"
)

_REPORT_CTE = (
    f"{_VALID_CTE}, {_TOP_CTE}, report AS ("
    f"SELECT 'airline' AS kind, carrier AS entity, dest AS partner, year, month, avg({_DELAY}) AS mean_delay "
    f"FROM flights_valid WHERE carrier IN (SELECT code FROM top_carriers) GROUP BY carrier, dest, year, month "
    f"HAVING count({_DELAY}) > 0 UNION ALL "
    f"SELECT 'airport', dest, carrier, year, month, avg({_DELAY}) FROM flights_valid "
    f"WHERE dest IN (SELECT code FROM top_airports) GROUP BY dest, carrier, year, month HAVING count({_DELAY}) > 0)"
)

MONTHLY_DELAY_REPORT_SQL = f"WITH {_REPORT_CTE} SELECT kind, entity, partner, year, month, mean_delay FROM report"

DELAY_DISTRIBUTION_SQL = (
    f"WITH {_REPORT_CTE} SELECT kind, entity, count(*)::BIGINT AS n, min(mean_delay) AS min, "
    "quantile_cont(mean_delay, 0.25) AS q1, quantile_cont(mean_delay, 0.5) AS median, "
    "quantile_cont(mean_delay, 0.75) AS q3, max(mean_delay) AS max FROM report GROUP BY kind, entity"
)

FREQUENT_PARTNERS_SQL = (
    f"WITH {_REPORT_CTE}, counts AS (SELECT kind, entity, partner, count(*) AS months FROM report "
    "GROUP BY kind, entity, partner), ranked AS (SELECT kind, entity, partner, row_number() OVER "
    "(PARTITION BY kind, entity ORDER BY months DESC, partner)::INTEGER AS partner_rank FROM counts) "
    "SELECT r.kind, r.entity, r.partner, k.partner_rank, r.year, r.month, r.mean_delay FROM report r "
    "JOIN ranked k USING (kind, entity, partner) WHERE k.partner_rank <= 9"
)


def _trend_sql(entity: str, top: str) -> str:
    return (
        f"WITH {_VALID_CTE}, {_TOP_CTE}, monthly AS (SELECT {entity}, year, month, avg({_DELAY}) AS mean_delay, "
        f"count({_DELAY})::BIGINT AS flights FROM flights_valid WHERE {entity} IN (SELECT code FROM {top}) "
        f"GROUP BY {entity}, year, month HAVING count({_DELAY}) > 0) "
        f"SELECT {entity}, year, month, mean_delay, flights, lag(year) OVER w AS prev_year, "
        "lag(month) OVER w AS prev_month, mean_delay - lag(mean_delay) OVER w AS change FROM monthly "
        f"WINDOW w AS (PARTITION BY {entity} ORDER BY year, month)"
    )


CARRIER_DELAY_TREND_SQL = _trend_sql("carrier", "top_carriers")
AIRPORT_DELAY_TREND_SQL = _trend_sql("dest", "top_airports")

CARRIER_ON_TIME_SHARE_SQL = (
    f"WITH {_VALID_CTE} SELECT carrier, year, month, count(*) AS flights, "
    "count(*) FILTER (arr_delay <= 0) AS on_time, count(*) FILTER (arr_delay <= 0) / count(*) AS share "
    "FROM flights_valid WHERE cancelled = 0 GROUP BY carrier, year, month"
)
_LEVELS = {
    "weekday": "day_of_week::VARCHAR", "month": "month::VARCHAR", "hour": "(crs_dep // 100)::VARCHAR", "region": "dest_state",
    "distance": "CASE WHEN distance IS NOT NULL AND isfinite(distance) THEN (floor(distance / 250) * 250)::BIGINT::VARCHAR ELSE 'unknown' END",
}
DELAY_FACTORS_SQL = f"WITH {_VALID_CTE}, d AS (SELECT *, {_DELAY} AS delay FROM flights_valid) " + " UNION ALL ".join(
    f"SELECT '{factor}' AS factor, {level} AS level, count(*)::BIGINT AS flights, avg(delay) AS mean_delay FROM d WHERE delay IS NOT NULL GROUP BY ALL"
    for factor, level in _LEVELS.items())
