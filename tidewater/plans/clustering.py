"""Song clustering and artist graph jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clustering as ops
from tidewater.operators import graph
from tidewater.session import run_folder
from tidewater.sources.files import read_song_clusters, write_song_clusters
from tidewater.sources.tables import read_table


def _songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "songs")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.valid_songs(_songs(spark, tables_dir))


def clean_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tracks; rejected ones are stored with the first rule they fail."""
    songs = _songs(spark, tables_dir)
    out = run_folder(spark, "clean_songs")
    (songs.filter(~ops.song_is_valid()).withColumn("failed_rule", ops.first_failed_song_rule())
        .write.mode("overwrite").partitionBy("failed_rule").parquet(f"{out}/quarantine"))
    return ops.valid_songs(songs)


def _kmeans(spark: SparkSession, tables_dir: str, x: str, y: str | None = None):
    return ops.kmeans(ops.points(_valid(spark, tables_dir), x, y), k=3, iterations=10)


def kmeans_loudness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kmeans(spark, tables_dir, "loudness")[0]


def kmeans_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kmeans(spark, tables_dir, "duration")[0]


def kmeans_tempo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kmeans(spark, tables_dir, "tempo")[0]


def kmeans_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kmeans(spark, tables_dir, "song_hotness")[0]


def kmeans_artist_song_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kmeans(spark, tables_dir, "artist_hotness", "song_hotness")[0]


def kmeans_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clusters of all five clusterings, as the legends of their plots list them."""
    presets = {"loudness": kmeans_loudness, "length": kmeans_length, "tempo": kmeans_tempo, "hotness": kmeans_hotness,
               "artist_hotness_hotness": kmeans_artist_song_hotness}
    summaries = [ops.cluster_summary(job(spark, tables_dir)).select(F.lit(name).alias("preset"), "*") for name, job in presets.items()]
    return reduce(DataFrame.unionByName, summaries)


def loudness_cluster_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    assigned, centroids = _kmeans(spark, tables_dir, "loudness")
    return ops.label_clusters(assigned, centroids)


def cluster_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    assigned, _ = _kmeans(spark, tables_dir, "loudness")
    return ops.cluster_histogram(assigned, ops.HISTOGRAM_WIDTHS["loudness"])


def export_song_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loudness clusters as quoted CSV with a header and read them back."""
    assigned, _ = _kmeans(spark, tables_dir, "loudness")
    path = f"{run_folder(spark, 'song_clusters')}/loudness"
    write_song_clusters(assigned, path)
    return read_song_clusters(spark, path)


def agglomerative_loudness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.single_linkage_1d(_valid(spark, tables_dir), "loudness")


def agglomerative_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.single_linkage_1d(_valid(spark, tables_dir), "duration")


def agglomerative_tempo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.single_linkage_1d(_valid(spark, tables_dir), "tempo")


def agglomerative_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.single_linkage_1d(_valid(spark, tables_dir), "song_hotness")


def adjacent_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.adjacent_gaps(_valid(spark, tables_dir), "loudness")


def similar_artist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.similar_artist_counts(graph.similar_edges(read_table(spark, tables_dir, "similar_artists")))


def artist_familiarity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.artist_familiarity_totals(_valid(spark, tables_dir))


def artist_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.artist_popularity(similar_artist_counts(spark, tables_dir), artist_familiarity_totals(spark, tables_dir))


def trendsetters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.trendsetters(artist_popularity(spark, tables_dir))


def artist_commonality(spark: SparkSession, tables_dir: str, closest: int | None = None) -> DataFrame:
    return graph.artist_commonality(graph.term_edges(read_table(spark, tables_dir, "artist_terms")), closest=closest)


def genre_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's ten closest artists by number of shared genre tags."""
    return graph.genre_neighbours(artist_commonality(spark, tables_dir, closest=10), 10)


def trendsetter_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All artists grouped around the thirty trendsetters by the genre tags they share."""
    terms = graph.term_edges(read_table(spark, tables_dir, "artist_terms"))
    return graph.trendsetter_communities(terms, trendsetters(spark, tables_dir))


def artist_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How influential each artist is: more so when influential artists list it as similar."""
    return graph.artist_influence(graph.similar_edges(read_table(spark, tables_dir, "similar_artists")))


# Reference SQL (DuckDB) over ``songs``, ``similar_artists`` and ``artist_terms``.
_F = "({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))"
_CLEAN = (
    "clean AS (SELECT track_id, song_id, title, artist_id, artist_name, duration, loudness, tempo, key, key_confidence, "
    "familiarity, artist_hotness, song_hotness, release FROM songs WHERE "
    + " AND ".join(_F.format(c=c) for c in ("duration", "loudness", "tempo", "key_confidence", "familiarity",
                                              "artist_hotness", "song_hotness"))
    + " AND key IS NOT NULL AND duration > 0 AND tempo > 0 AND familiarity > 0 AND artist_hotness > 0 "
    "AND song_hotness > 0 AND loudness < 0 AND key >= 1 AND key_confidence > 0 AND key_confidence < 1 "
    "AND release IS NOT NULL AND lower(release) <> 'na' AND length(title) > 0 AND length(song_id) > 0 "
    "AND length(artist_id) > 0 AND length(artist_name) > 0)"
)
CLEAN_SONGS_SQL = f"WITH {_CLEAN} SELECT * FROM clean"
_SIMILAR = (
    "sim_edges AS (SELECT trim(artist_id) AS artist_id, trim(similar_id) AS similar_id FROM similar_artists "
    "WHERE trim(artist_id) <> 'artist_id' AND length(trim(artist_id)) > 0 AND length(trim(similar_id)) > 0)"
)
_DEGREES = f"{_SIMILAR}, degrees AS (SELECT artist_id, count(*)::BIGINT AS n FROM sim_edges GROUP BY artist_id)"
_TOTALS = (
    f"{_CLEAN}, totals AS (SELECT artist_id, sum(familiarity) AS total, count(*)::BIGINT AS tracks FROM clean "
    "GROUP BY artist_id)"
)
SIMILAR_ARTIST_COUNTS_SQL = f"WITH {_DEGREES} SELECT * FROM degrees"
ARTIST_FAMILIARITY_TOTALS_SQL = f"WITH {_TOTALS} SELECT * FROM totals"
ARTIST_POPULARITY_SQL = (
    f"WITH {_DEGREES}, {_TOTALS} SELECT artist_id, n * total AS popularity FROM degrees JOIN totals USING (artist_id)"
)
TRENDSETTERS_SQL = (
    f"WITH {_DEGREES}, {_TOTALS}, p AS (SELECT artist_id, round(n * total, 9) AS popularity FROM degrees "
    "JOIN totals USING (artist_id)) SELECT row_number() OVER (ORDER BY popularity DESC, artist_id)::INTEGER AS rank, "
    "artist_id, popularity FROM p ORDER BY popularity DESC, artist_id LIMIT 30"
)
ARTIST_COMMONALITY_SQL = (
    "WITH t AS (SELECT trim(artist_id) AS artist_id, trim(term) AS term FROM artist_terms "
    "WHERE trim(artist_id) <> 'artist_id' AND length(trim(artist_id)) > 0 AND length(trim(term)) > 0), "
    "m AS (SELECT artist_id, term, count(*) AS m FROM t GROUP BY artist_id, term) "
    "SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, sum(a.m * b.m)::BIGINT AS shared FROM m a "
    "JOIN m b ON a.term = b.term AND a.artist_id <> b.artist_id GROUP BY a.artist_id, b.artist_id"
)
GENRE_NEIGHBOURS_SQL = (
    f"WITH c AS ({ARTIST_COMMONALITY_SQL}), r AS (SELECT artist_a, artist_b, shared, row_number() OVER "
    "(PARTITION BY artist_a ORDER BY shared DESC, artist_b) AS rn FROM c) "
    "SELECT artist_a AS artist_id, rn::INTEGER AS neighbour_rank, artist_b AS neighbour_id, shared FROM r WHERE rn <= 10"
)
TRENDSETTER_COMMUNITIES_SQL = (
    f"WITH lead AS ({TRENDSETTERS_SQL}), c AS ({ARTIST_COMMONALITY_SQL}), best AS (SELECT artist_a, artist_b, shared, row_number() OVER "
    "(PARTITION BY artist_a ORDER BY shared DESC, rank) AS rn FROM c JOIN lead ON artist_b = artist_id), "
    "everyone AS (SELECT trim(artist_id) AS artist_id FROM artist_terms WHERE trim(artist_id) <> 'artist_id' AND length(trim(artist_id)) > 0 "
    "AND length(trim(term)) > 0 UNION SELECT artist_id FROM lead) "
    "SELECT e.artist_id, coalesce(lead.artist_id, artist_b) AS trendsetter_id, "
    "CASE WHEN lead.artist_id IS NULL THEN coalesce(shared, 0) END::BIGINT AS shared FROM everyone e "
    "LEFT JOIN lead USING (artist_id) LEFT JOIN best ON artist_a = e.artist_id AND rn = 1"
)
ADJACENT_GAPS_SQL = (
    f"WITH {_CLEAN} SELECT track_id, loudness AS value, lag(loudness) OVER w AS prev_value, "
    "loudness - lag(loudness) OVER w AS gap FROM clean WINDOW w AS (ORDER BY loudness, track_id)"
)


def _single_linkage_sql(metric: str) -> str:
    return (
        f"WITH {_CLEAN}, v AS (SELECT DISTINCT {metric} AS x FROM clean), "
        "g AS (SELECT x, x - lag(x) OVER (ORDER BY x) AS gap, lag(x) OVER (ORDER BY x) AS prev FROM v), "
        "cuts AS (SELECT x FROM g WHERE gap IS NOT NULL ORDER BY gap DESC, prev LIMIT 2), "
        f"lab AS (SELECT track_id, {metric} AS x, (1 + (SELECT count(*) FROM cuts WHERE cuts.x <= clean.{metric}))::INTEGER "
        "AS cluster FROM clean) SELECT track_id, x, cluster, avg(x) OVER (PARTITION BY cluster) AS centroid FROM lab"
    )


AGGLOMERATIVE_LOUDNESS_SQL = _single_linkage_sql("loudness")
AGGLOMERATIVE_LENGTH_SQL = _single_linkage_sql("duration")
AGGLOMERATIVE_TEMPO_SQL = _single_linkage_sql("tempo")
AGGLOMERATIVE_HOTNESS_SQL = _single_linkage_sql("song_hotness")
