"""Music catalogue statistics: distinct counts, rankings, title words, genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import finite, non_empty, ranked_top

# Title words that carry no meaning, left out of word counts.
STOP_WORDS = [
    "THAT", "WITH", "THE", "AND", "TO", "OF", "A", "IT", "SHE", "HE", "YOU", "IN", "I",
    "HER", "AT", "AS", "ON", "THIS", "FOR", "BUT", "NOT", "OR",
]
# Stand-alone symbols also left out when punctuation is kept.
STOP_SYMBOLS = ["-", "&", "/"]


def _pair(a: str, b: str) -> Column:
    return F.when(non_empty(a) & non_empty(b), F.struct(F.col(a), F.col(b)))


def catalogue_counts(songs: DataFrame) -> DataFrame:
    """Distinct tracks, song ids, artists, releases and (artist, release) pairs."""
    def nz(c: str) -> Column:
        return F.when(non_empty(c), F.col(c))

    return songs.agg(
        F.count_distinct(nz("track_id")).alias("tracks"),
        F.count_distinct(nz("song_id")).alias("song_ids"),
        F.count_distinct(nz("artist_id")).alias("artists"),
        F.count_distinct(nz("release")).alias("releases"),
        F.count_distinct(_pair("artist_id", "release")).alias("artist_releases"),
    )


def approx_catalogue_counts(songs: DataFrame, lg_k: int = 16) -> DataFrame:
    """The catalogue counts from mergeable theta sketches, in one pass.

    A sketch keeps the ``2**lg_k`` smallest hashes.  Up to about that many
    distinct values it counts exactly; beyond, the relative standard error is
    about ``1 / 2**(lg_k / 2)``, 0.4% for the default.
    """
    def nz(c: str) -> Column:
        return F.when(non_empty(c), F.col(c))

    exprs = {
        "tracks": nz("track_id"),
        "song_ids": nz("song_id"),
        "artists": nz("artist_id"),
        "releases": nz("release"),
        "artist_releases": F.when(
            non_empty("artist_id") & non_empty("release"),
            F.concat(F.length("artist_id").cast("string"), F.lit(":"), F.col("artist_id"), F.col("release")),
        ),
    }
    return songs.agg(*[F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(e, lg_k)), F.lit(0)).cast("bigint").alias(k)
                       for k, e in exprs.items()])


def top_tracks(songs: DataFrame, metric: str, n: int = 5) -> DataFrame:
    """The ``n`` tracks with the largest finite ``metric``; ties by track id."""
    rows = songs.filter(non_empty("track_id") & finite(metric)).select("track_id", "title", metric)
    return ranked_top(rows, [F.desc(metric), F.asc("track_id")], n).select("rank", "track_id", "title", metric)


def top_songs(songs: DataFrame, metric: str, n: int = 5) -> DataFrame:
    """The ``n`` songs with the largest finite ``metric``, each song id once; ties by song id.

    A song on several albums counts with its track of the largest value (the
    first track id, if several have it).
    """
    rows = songs.filter(non_empty("song_id") & non_empty("track_id") & finite(metric))
    best = rows.groupBy("song_id").agg(F.max(metric).alias("_most"), F.min_by(F.struct("track_id", "title"), F.struct(-F.col(metric), "track_id")).alias("_track"))
    best = best.select("song_id", "_track.*", F.col("_most").alias(metric))
    return ranked_top(best, [F.desc(metric), F.asc("song_id")], n).select("rank", "song_id", "track_id", "title", metric)


def artist_profiles(songs: DataFrame, with_name: bool = False) -> DataFrame:
    """Distinct (artist, familiarity, hotness) as listed on tracks, with the artist's name if wanted."""
    return (
        songs.filter(non_empty("artist_id") & finite("familiarity") & finite("artist_hotness"))
        .select("artist_id", *["artist_name"] * with_name, "familiarity", "artist_hotness")
        .distinct()
    )


def top_profiles(profiles: DataFrame, metric: str, other: str, n: int = 5) -> DataFrame:
    """The ``n`` artist profiles with the largest ``metric``; names stay if the profiles have them."""
    name = [c for c in profiles.columns if c == "artist_name"]
    top = ranked_top(profiles, [F.desc(metric), F.asc("artist_id"), F.asc(other), *map(F.asc, name)], n)
    return top.select("rank", "artist_id", *name, metric, other)


def popular_keys(songs: DataFrame, n: int = 5, min_confidence: float = 0.7) -> DataFrame:
    """Keys with the most tracks detected with confidence above ``min_confidence``."""
    counted = (
        songs.filter(non_empty("track_id") & F.col("key").isNotNull() & finite("key_confidence")
                     & (F.col("key_confidence") > min_confidence))
        .groupBy("key").agg(F.count(F.lit(1)).alias("tracks"))
    )
    return ranked_top(counted, [F.desc("tracks"), F.asc("key")], n).select("rank", "key", "tracks")


def prolific_artists_with_ties(songs: DataFrame, n: int = 5) -> DataFrame:
    """Every artist whose track count is among the ``n`` largest distinct counts.

    The ranking only needs the ``n`` largest distinct counts, found with a
    distributed top-k; those few values are then matched back, so no global
    window ever runs over all artists.
    """
    counts = (
        songs.filter(non_empty("artist_id") & non_empty("track_id"))
        .groupBy("artist_id").agg(F.count(F.lit(1)).alias("tracks"))
    )
    top_counts = ranked_top(counts.select("tracks").distinct(), [F.desc("tracks")], n, "count_rank")
    return counts.join(F.broadcast(top_counts), "tracks").select("artist_id", "tracks", "count_rank")


def prolific_artists(songs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (artist id, name) pairs with the most distinct song ids."""
    counts = (
        songs.filter(non_empty("artist_id") & non_empty("artist_name") & non_empty("song_id"))
        .groupBy("artist_id", "artist_name").agg(F.count_distinct("song_id").alias("songs"))
    )
    top = ranked_top(counts, [F.desc("songs"), F.asc("artist_id"), F.asc("artist_name")], n)
    return top.select("rank", "artist_id", "artist_name", "songs")


def title_words(songs: DataFrame, letters_only: bool = False) -> DataFrame:
    """One row per counted word of every title.

    With punctuation kept, titles are upper-cased and split on single spaces,
    and stand-alone ``-``, ``&`` and ``/`` are dropped with the stop words.
    With ``letters_only``, everything but letters and white space is removed
    first and runs of white space separate words.
    """
    title = F.col("title")
    if letters_only:
        words = F.split(F.upper(F.regexp_replace(title, r"[^\p{L}\s\p{Z}]", "")), r"[\s\p{Z}]+")
        stop = STOP_WORDS
    else:
        words = F.split(F.upper(title), " ")
        stop = STOP_WORDS + STOP_SYMBOLS
    exploded = songs.filter(title.isNotNull()).select(F.explode(words).alias("word"))
    return exploded.filter((F.length("word") > 0) & ~F.col("word").isin(stop))


def common_title_words(songs: DataFrame, n: int = 100, letters_only: bool = False) -> DataFrame:
    counts = title_words(songs, letters_only).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return ranked_top(counts, [F.desc("n"), F.asc("word")], n).select("rank", "word", "n")


def genre_hotness(profiles: DataFrame, term_edges: DataFrame) -> DataFrame:
    """Mean artist hotness per term, each tagged (artist, hotness) once per tag.

    Edges are first reduced to (artist, term, multiplicity), so a term
    repeated on an artist costs one joined row, and each artist's distinct
    hotness values are joined to its terms.
    """
    edges = term_edges.groupBy("artist_id", "term").agg(F.count(F.lit(1)).alias("m"))
    hot = profiles.select("artist_id", "artist_hotness").distinct()
    joined = edges.join(hot, "artist_id")
    return joined.groupBy("term").agg(
        (F.sum(F.col("artist_hotness") * F.col("m")) / F.sum("m")).alias("mean_hotness"),
        F.sum("m").alias("pairs"),
    )


def genre_hotness_by_song(songs: DataFrame, term_edges: DataFrame) -> DataFrame:
    """Mean artist hotness per term over every tagged artist's tracks.

    Tracks are reduced to (sum, count) per artist before the join, so an
    artist with many tracks contributes one row per term.
    """
    per_artist = (
        songs.filter(non_empty("artist_id") & finite("artist_hotness"))
        .groupBy("artist_id").agg(F.sum("artist_hotness").alias("s"), F.count(F.lit(1)).alias("c"))
    )
    edges = term_edges.select("artist_id", "term").distinct()
    joined = edges.join(per_artist, "artist_id")
    return joined.groupBy("term").agg(
        (F.sum("s") / F.sum("c")).alias("mean_hotness"), F.sum("c").alias("rows")
    )


def hottest_genres(genres: DataFrame, n: int = 5) -> DataFrame:
    rounded = genres.select("term", F.round("mean_hotness", 9).alias("mean_hotness"))
    return ranked_top(rounded, [F.desc("mean_hotness"), F.asc("term")], n).select("rank", "term", "mean_hotness")


def artist_directory(songs: DataFrame) -> DataFrame:
    """One row per artist id: its usual name, name variants, tracks, songs and first and last year.

    The usual name stands on most of the artist's tracks; ties go to the first
    in code point order.  Unknown years (0) do not count.
    """
    listed = songs.filter(non_empty("artist_id"))
    spelled = listed.filter(non_empty("artist_name")).groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    names = spelled.groupBy("artist_id").agg(
        F.min(F.struct(-F.col("n"), "artist_name")).getField("artist_name").alias("artist_name"), F.count(F.lit(1)).alias("names")
    )
    year = F.when(F.col("year") > 0, F.col("year"))
    sizes = listed.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("tracks"), F.count_distinct(F.when(non_empty("song_id"), F.col("song_id"))).alias("songs"),
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
    )
    return sizes.join(names, "artist_id", "left").select(
        "artist_id", "artist_name", F.coalesce("names", F.lit(0)).cast("long").alias("names"), "tracks", "songs", "first_year", "last_year"
    )
