"""Catalogue statistics jobs over the song table and the artist edge files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import catalog as ops
from tidewater.operators import graph
from tidewater.session import run_folder
from tidewater.sources.tables import read_table


def _songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "songs")


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.term_edges(read_table(spark, tables_dir, "artist_terms"))


def catalogue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalogue_counts(_songs(spark, tables_dir))


def approx_catalogue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_catalogue_counts(_songs(spark, tables_dir))


def loudest_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_tracks(_songs(spark, tables_dir), "loudness")


def longest_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_tracks(_songs(spark, tables_dir), "duration")


def fastest_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_tracks(_songs(spark, tables_dir), "tempo")


def hottest_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_tracks(_songs(spark, tables_dir), "song_hotness")


def artist_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.artist_profiles(_songs(spark, tables_dir))


def most_familiar_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_profiles(ops.artist_profiles(_songs(spark, tables_dir)), "familiarity", "artist_hotness")


def hottest_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_profiles(ops.artist_profiles(_songs(spark, tables_dir)), "artist_hotness", "familiarity")


def popular_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.popular_keys(_songs(spark, tables_dir))


def prolific_artists_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.prolific_artists_with_ties(_songs(spark, tables_dir))


def prolific_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.prolific_artists(_songs(spark, tables_dir))


def common_title_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.common_title_words(_songs(spark, tables_dir), 100)


def common_title_words_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.common_title_words(_songs(spark, tables_dir), 5, letters_only=True)


def clean_artist_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = graph.clean_edges(read_table(spark, tables_dir, "artist_terms"), "term", "term")
    similar = graph.clean_edges(read_table(spark, tables_dir, "similar_artists"), "similar_id", "similar")
    return terms.unionByName(similar)


def genre_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.genre_hotness(ops.artist_profiles(_songs(spark, tables_dir)), _terms(spark, tables_dir))


def genre_hotness_by_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.genre_hotness_by_song(_songs(spark, tables_dir), _terms(spark, tables_dir))


def hottest_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hottest_genres(genre_hotness(spark, tables_dir))


def catalogue_statistics(songs: DataFrame, terms: DataFrame) -> dict[str, DataFrame]:
    """The thirteen catalogue statistics, by output name.

    The three distinct counts come from one aggregate, evaluated once (one
    row) and shared by their three outputs.
    """
    spark = songs.sparkSession
    profiles = ops.artist_profiles(songs)
    counts = ops.catalogue_counts(songs).collect()[0]
    return {
        "distinct_tracks": spark.createDataFrame([(counts["tracks"],)], "tracks bigint"),
        "distinct_artists": spark.createDataFrame([(counts["artists"],)], "artists bigint"),
        "distinct_albums": spark.createDataFrame([(counts["releases"],)], "releases bigint"),
        "loudest_songs": ops.top_tracks(songs, "loudness"),
        "longest_songs": ops.top_tracks(songs, "duration"),
        "fastest_songs": ops.top_tracks(songs, "tempo"),
        "hottest_songs": ops.top_tracks(songs, "song_hotness"),
        "most_familiar_artists": ops.top_profiles(profiles, "familiarity", "artist_hotness"),
        "hottest_artists": ops.top_profiles(profiles, "artist_hotness", "familiarity"),
        "hottest_genres": ops.hottest_genres(ops.genre_hotness(profiles, terms)),
        "popular_keys": ops.popular_keys(songs),
        "prolific_artists": ops.prolific_artists_with_ties(songs),
        "common_title_words": ops.common_title_words(songs, 100),
    }


# Report outputs whose size grows with the catalogue.
UNBOUNDED_OUTPUTS = {"prolific_artists"}


def catalogue_report(spark: SparkSession, tables_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """The whole catalogue statistics job: thirteen outputs written in one run.

    The outputs are independent, so up to ``parallel_jobs`` of them are
    submitted at once and share the cluster.  Each is written as quoted CSV
    with a header; the returned frame lists every output with its row count
    and folder.  Outputs of a fixed size (counts and top lists) are written
    as one file; the artists tied on the top track counts can be most of the
    catalogue, so that output keeps its partitions (``coalesce(1)`` would
    also pull the stage that builds it into one task).
    """
    from concurrent.futures import ThreadPoolExecutor

    from tidewater.sources.files import READ_OPTIONS, write_delimited

    out = run_folder(spark, "catalogue_report")
    stats = catalogue_statistics(_songs(spark, tables_dir), _terms(spark, tables_dir))

    def write(item):
        name, df = item
        path = f"{out}/{name}"
        write_delimited(df if name in UNBOUNDED_OUTPUTS else df.coalesce(1), path)
        return name, spark.read.options(**READ_OPTIONS).csv(path).count(), path

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        rows = list(pool.map(write, stats.items()))
    return spark.createDataFrame(rows, "output string, rows bigint, path string")


def tracks_by_distinct_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five loudest, longest, fastest and hottest songs, each song once however many albums list it."""
    songs = _songs(spark, tables_dir)
    tops = [ops.top_songs(songs, metric).select(F.lit(metric).alias("metric"), "rank", "song_id", "title", F.col(metric).alias("value"))
            for metric in _SONG_METRICS]
    return reduce(DataFrame.unionByName, tops)


# Reference SQL (DuckDB) over the raw ``songs`` and ``artist_terms`` tables.
_FINITE = "({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))"


def _top_sql(metric: str) -> str:
    return (
        f"SELECT row_number() OVER (ORDER BY {metric} DESC, track_id)::INTEGER AS rank, track_id, title, {metric} "
        f"FROM songs WHERE length(track_id) > 0 AND {_FINITE.format(c=metric)} ORDER BY {metric} DESC, track_id LIMIT 5"
    )


CATALOGUE_COUNTS_SQL = (
    "SELECT count(DISTINCT CASE WHEN length(track_id) > 0 THEN track_id END)::BIGINT AS tracks, "
    "count(DISTINCT CASE WHEN length(song_id) > 0 THEN song_id END)::BIGINT AS song_ids, "
    "count(DISTINCT CASE WHEN length(artist_id) > 0 THEN artist_id END)::BIGINT AS artists, "
    "count(DISTINCT CASE WHEN length(release) > 0 THEN release END)::BIGINT AS releases, "
    "count(DISTINCT CASE WHEN length(artist_id) > 0 AND length(release) > 0 THEN (artist_id, release) END)::BIGINT "
    "AS artist_releases FROM songs"
)
_SONG_METRICS = ["loudness", "duration", "tempo", "song_hotness"]
TRACKS_BY_DISTINCT_SONG_SQL = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, row_number() OVER (ORDER BY value DESC, song_id)::INTEGER AS rank, song_id, title, value FROM "
    f"(SELECT song_id, title, {metric} AS value, row_number() OVER (PARTITION BY song_id ORDER BY {metric} DESC, track_id) AS n FROM songs "
    f"WHERE length(song_id) > 0 AND {metric} IS NOT NULL AND isfinite({metric})) WHERE n = 1 QUALIFY rank <= 5" for metric in _SONG_METRICS)
LOUDEST_SONGS_SQL = _top_sql("loudness")
LONGEST_SONGS_SQL = _top_sql("duration")
FASTEST_SONGS_SQL = _top_sql("tempo")
HOTTEST_SONGS_SQL = _top_sql("song_hotness")

_PROFILES = (
    "profiles AS (SELECT DISTINCT artist_id, familiarity, artist_hotness FROM songs WHERE length(artist_id) > 0 "
    f"AND {_FINITE.format(c='familiarity')} AND {_FINITE.format(c='artist_hotness')})"
)
ARTIST_PROFILES_SQL = f"WITH {_PROFILES} SELECT * FROM profiles"
MOST_FAMILIAR_ARTISTS_SQL = (
    f"WITH {_PROFILES} SELECT row_number() OVER (ORDER BY familiarity DESC, artist_id, artist_hotness)::INTEGER AS rank, "
    "artist_id, familiarity, artist_hotness FROM profiles ORDER BY familiarity DESC, artist_id, artist_hotness LIMIT 5"
)
HOTTEST_ARTISTS_SQL = (
    f"WITH {_PROFILES} SELECT row_number() OVER (ORDER BY artist_hotness DESC, artist_id, familiarity)::INTEGER AS rank, "
    "artist_id, artist_hotness, familiarity FROM profiles ORDER BY artist_hotness DESC, artist_id, familiarity LIMIT 5"
)
POPULAR_KEYS_SQL = (
    "WITH c AS (SELECT key, count(*)::BIGINT AS tracks FROM songs WHERE length(track_id) > 0 AND key IS NOT NULL "
    f"AND {_FINITE.format(c='key_confidence')} AND key_confidence > 0.7 GROUP BY key) "
    "SELECT row_number() OVER (ORDER BY tracks DESC, key)::INTEGER AS rank, key, tracks FROM c "
    "ORDER BY tracks DESC, key LIMIT 5"
)
PROLIFIC_ARTISTS_WITH_TIES_SQL = (
    "WITH c AS (SELECT artist_id, count(*)::BIGINT AS tracks FROM songs WHERE length(artist_id) > 0 "
    "AND length(track_id) > 0 GROUP BY artist_id), r AS (SELECT *, dense_rank() OVER (ORDER BY tracks DESC)::INTEGER "
    "AS count_rank FROM c) SELECT artist_id, tracks, count_rank FROM r WHERE count_rank <= 5"
)
PROLIFIC_ARTISTS_SQL = (
    "WITH c AS (SELECT artist_id, artist_name, count(DISTINCT song_id)::BIGINT AS songs FROM songs "
    "WHERE length(artist_id) > 0 AND length(artist_name) > 0 AND length(song_id) > 0 GROUP BY artist_id, artist_name) "
    "SELECT row_number() OVER (ORDER BY songs DESC, artist_id, artist_name)::INTEGER AS rank, artist_id, artist_name, "
    "songs FROM c ORDER BY songs DESC, artist_id, artist_name LIMIT 5"
)
COMMON_TITLE_WORDS_SQL = (
    "WITH w AS (SELECT unnest(string_split(upper(title), ' ')) AS word FROM songs WHERE title IS NOT NULL), "
    "c AS (SELECT word, count(*)::BIGINT AS n FROM w WHERE length(word) > 0 AND word NOT IN ("
    + ", ".join(f"'{w}'" for w in ops.STOP_WORDS + ops.STOP_SYMBOLS)
    + ") GROUP BY word) SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n FROM c "
    "ORDER BY n DESC, word LIMIT 100"
)
_TERMS = (
    "terms AS (SELECT trim(artist_id) AS artist_id, trim(term) AS term FROM artist_terms "
    "WHERE trim(artist_id) <> 'artist_id' AND length(trim(artist_id)) > 0 AND length(trim(term)) > 0)"
)
GENRE_HOTNESS_SQL = (
    f"WITH {_PROFILES}, {_TERMS}, hot AS (SELECT DISTINCT artist_id, artist_hotness FROM profiles) "
    "SELECT term, avg(artist_hotness) AS mean_hotness, count(*)::BIGINT AS pairs FROM terms JOIN hot USING (artist_id) "
    "GROUP BY term"
)
GENRE_HOTNESS_BY_SONG_SQL = (
    f"WITH {_TERMS}, e AS (SELECT DISTINCT artist_id, term FROM terms) "
    "SELECT term, avg(s.artist_hotness) AS mean_hotness, count(*)::BIGINT AS rows FROM e JOIN songs s USING (artist_id) "
    f"WHERE length(s.artist_id) > 0 AND {_FINITE.format(c='s.artist_hotness')} GROUP BY term"
)
HOTTEST_GENRES_SQL = (
    f"WITH {_PROFILES}, {_TERMS}, hot AS (SELECT DISTINCT artist_id, artist_hotness FROM profiles), "
    "g AS (SELECT term, round(avg(artist_hotness), 9) AS mean_hotness FROM terms JOIN hot USING (artist_id) GROUP BY term) "
    "SELECT row_number() OVER (ORDER BY mean_hotness DESC, term)::INTEGER AS rank, term, mean_hotness FROM g "
    "ORDER BY mean_hotness DESC, term LIMIT 5"
)


def artist_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual name and catalogue size of every artist, to name the ids in rankings."""
    return ops.artist_directory(_songs(spark, tables_dir))


ARTIST_DIRECTORY_SQL = """
WITH spelled AS (
  SELECT artist_id, artist_name, count(*) AS n FROM songs WHERE artist_id <> '' AND artist_name <> '' GROUP BY ALL
), usual AS (
  SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, artist_name) AS place FROM spelled
)
SELECT s.artist_id, any_value(u.artist_name) AS artist_name, count(DISTINCT nullif(s.artist_name, '')) AS names,
       count(*) AS tracks, count(DISTINCT nullif(s.song_id, '')) AS songs,
       min(s.year) FILTER (s.year > 0) AS first_year, max(s.year) FILTER (s.year > 0) AS last_year
FROM songs s LEFT JOIN usual u ON u.artist_id = s.artist_id AND u.place = 1
WHERE s.artist_id <> '' GROUP BY s.artist_id
"""
