"""Jobs on input that is split over files, empty, cut short or rearranged."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal
from tidewater.operators import clustering as cl
from tidewater.operators import features, routing
from tidewater.operators.catalog import approx_catalogue_counts, catalogue_counts, title_words
from tidewater.operators.sequence import with_running_max_before
from tidewater.operators.upsert import VersionedTable
from tidewater.plans import clustering, downloads, flights
from tidewater.plans.routing import leg_delay_profile
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    """The flights and jams tables as folders of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("flights", "jams"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_tables_of_many_files(spark, sf001, parts):
    assert_rows_equal(jobs.streaming_flight_activity(spark, parts).collect(), flights.flight_activity(spark, sf001).collect())
    assert_rows_equal(jobs.streaming_latest_flights(spark, parts).collect(), flights.latest_flight_versions(spark, sf001).collect())
    assert_rows_equal(jobs.streaming_trending_tracks(spark, parts).collect(), jobs.streaming_trending_tracks(spark, sf001).collect())


def test_stream_job_goes_on_in_its_folder(spark, parts, tmp_path):
    folder = str(tmp_path / "job")
    first = jobs.streaming_flight_activity(spark, parts, folder).collect()
    assert_rows_equal(jobs.streaming_flight_activity(spark, parts, folder).collect(), first)


def test_digest_tells_microseconds_apart(spark):
    times = [datetime(2015, 1, 1, 0, 0, 0, 1), datetime(2015, 1, 1, 0, 0, 0, 2)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert rows.select(jobs.row_digest(rows)).distinct().count() == 2


def test_earlier_maximum_keeps_its_clock_time(spark):
    rows = spark.createDataFrame([(1, datetime(2015, 1, 1, 9))], "n int, t timestamp_ntz")
    noon = datetime(2015, 1, 1, 12)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert with_running_max_before(rows, ["n"], "t", "before", noon).first()["before"] == noon
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_only_a_missing_table_counts_as_new(spark, tmp_path):
    assert VersionedTable(str(tmp_path / "none")).last_commit(spark) is None


def test_jobs_without_a_valid_flight_are_empty(spark, sf001, tmp_path):
    read_table(spark, sf001, "flights").withColumn("month", F.lit(0)).write.parquet(f"{tmp_path}/flights.parquet")
    read_table(spark, sf001, "route_requests").write.parquet(f"{tmp_path}/route_requests.parquet")
    for job in (flights.clean_flights, flights.monthly_delay_report, leg_delay_profile):
        assert job(spark, str(tmp_path)).collect() == []


def test_short_leg_has_null_fields(spark):
    rows = routing.parse_itinerary_lists(spark.createDataFrame([(1, "2016,5@")], "request_id long, itineraries string")).collect()
    assert [(r["year"], r["month"], r["day"]) for r in rows] == [(2016, 5, None), (None, None, None)]


def test_sketched_counts_are_exact_for_small_catalogues(spark, sf001):
    songs = read_table(spark, sf001, "songs")
    assert approx_catalogue_counts(songs).first() == catalogue_counts(songs).first()
    assert tuple(approx_catalogue_counts(songs.limit(0)).first()) == (0,) * 5


def test_any_blank_parts_title_words(spark):
    titles = spark.createDataFrame([("Blue Moon",)], "title string")
    assert sorted(r["word"] for r in title_words(titles, letters_only=True).collect()) == ["BLUE", "MOON"]


def test_cluster_summary(spark, sf001):
    rows = spark.createDataFrame([(1.0, 0.0, 2.0, 0.0), (3.0, 0.0, 2.0, 0.0), (-5.0, 0.0, -5.0, 0.0)], "x double, y double, centroid_x double, centroid_y double")
    assert [tuple(r) for r in cl.cluster_summary(rows).orderBy("cluster").collect()] == [
        (1, -5.0, 0.0, 1, -5.0, -5.0, 0.0, 0.0), (2, 2.0, 0.0, 2, 1.0, 3.0, 0.0, 0.0)]
    totals = clustering.kmeans_cluster_summary(spark, sf001).groupBy("preset").agg(F.sum("tracks").alias("n")).collect()
    assert len(totals) == 5 and {r["n"] for r in totals} == {clustering.clean_songs(spark, sf001).count()}
