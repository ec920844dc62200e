"""Feature preparation for download prediction: linking, imputation, counts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import finite, finite_or_null, non_empty
from tidewater.functions.text import link_key, lookup_key

# The six per-track features, in the order models use them.
SIX = ["familiarity", "artist_hotness", "duration", "loudness", "song_hotness", "tempo"]
FEATURES = SIX + ["price"]

# Feature values given to a song no training row matches (catalogue averages).
DEFAULTS = {
    "familiarity": 0.56,
    "artist_hotness": 0.377,
    "duration": 246.57,
    "loudness": -9.95,
    "song_hotness": 0.328,
    "tempo": 124.34,
    "price": 1.26,
}

# Familiarity assumed for an artist with no known familiarity.
FALLBACK_FAMILIARITY = 0.5


def download_rules() -> list[tuple[str, Column]]:
    return [
        ("price", F.coalesce(F.col("price") > 0, F.lit(False))),
        ("downloads", F.coalesce(F.col("downloads") > 0, F.lit(False))),
        ("artist_key", non_empty("artist_key")),
        ("title_key", non_empty("title_key")),
        ("confidence", non_empty("confidence")),
    ]


def with_link_keys(downloads: DataFrame) -> DataFrame:
    return downloads.withColumn("artist_key", link_key(F.col("artist"))).withColumn("title_key", link_key(F.col("title")))


def first_failed_download_rule() -> Column:
    out = None
    for name, ok in download_rules():
        out = F.when(~ok, F.lit(name)) if out is None else out.when(~ok, F.lit(name))
    return out


def clean_downloads(downloads: DataFrame) -> DataFrame:
    keyed = with_link_keys(downloads)
    ok = None
    for _, cond in download_rules():
        ok = cond if ok is None else ok & cond
    return keyed.filter(ok).select("artist", "title", "artist_key", "title_key", "price", "downloads", "confidence")


def artist_feature_means(songs: DataFrame) -> DataFrame:
    """Per-artist means of the six features, with fallbacks for missing means.

    NaN and NULL are ignored.  No familiarity gives 0.5, no song hotness takes
    the artist hotness mean, and an artist without artist hotness is dropped.
    """
    means = songs.filter(non_empty("artist_id")).groupBy("artist_id").agg(
        *[F.avg(finite_or_null(c)).alias(c) for c in SIX]
    )
    return means.filter(F.col("artist_hotness").isNotNull()).select(
        "artist_id",
        F.coalesce("familiarity", F.lit(FALLBACK_FAMILIARITY)).alias("familiarity"),
        "artist_hotness", "duration", "loudness",
        F.coalesce("song_hotness", "artist_hotness").alias("song_hotness"),
        "tempo",
    )


def impute_song_features(songs: DataFrame, means: DataFrame) -> DataFrame:
    """Tracks of artists with means; a non-finite feature takes the artist's mean.

    The means table has one row per artist; a hot artist's many tracks are
    handled by adaptive execution splitting the skewed join partition.
    """
    m = means.select("artist_id", *[F.col(c).alias(f"_m_{c}") for c in SIX])
    joined = songs.join(m, "artist_id")
    return joined.select(
        "track_id", "song_id", "artist_id", "artist_name", "title",
        *[F.when(finite(c), F.col(c)).otherwise(F.col(f"_m_{c}")).alias(c) for c in SIX],
    )


def jam_counts(jams: DataFrame) -> DataFrame:
    return jams.filter(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count(F.lit(1)).alias("jam_count"))


def play_counts(plays: DataFrame) -> DataFrame:
    """Total plays and listeners per song; repeated (user, song) rows count once."""
    once = plays.dropDuplicates(["user_id", "song_id"])
    return once.groupBy("song_id").agg(
        F.sum("plays").cast("long").alias("play_count"), F.count("user_id").alias("listeners")
    )


def link_downloads(imputed: DataFrame, downloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Pairs of imputed tracks and clean download rows with equal link keys."""
    tracks = imputed.select(
        "*", link_key(F.col("artist_name")).alias("artist_key"), link_key(F.col("title")).alias("title_key")
    ).filter(F.col("artist_key").isNotNull() & F.col("title_key").isNotNull())
    sales = downloads.select("artist_key", "title_key", "price", "downloads", "confidence")
    return tracks.join(sales, ["artist_key", "title_key"])


def with_link_status(downloads: DataFrame, imputed: DataFrame) -> DataFrame:
    """Every sales row with its link keys and ``status``: ``rejected``, ``linked`` or ``unlinked``.

    A row that the cleaning rules leave out is rejected; a usable one is linked
    if at least one track has its keys.
    """
    usable = None
    for _, ok in download_rules():
        usable = ok if usable is None else usable & ok
    tracks = imputed.select(
        link_key(F.col("artist_name")).alias("artist_key"), link_key(F.col("title")).alias("title_key"), F.lit(True).alias("_found")
    ).distinct()
    joined = with_link_keys(downloads).join(tracks, ["artist_key", "title_key"], "left")
    status = F.when(~usable, "rejected").when(F.col("_found"), "linked").otherwise("unlinked")
    return joined.withColumn("status", status).drop("_found")


def link_report(labelled: DataFrame) -> DataFrame:
    """Rows, downloads and share of all rows for each of the three link statuses, zeros included."""
    names = ["linked", "unlinked", "rejected"]
    counted = labelled.agg(F.count(F.lit(1)).alias("all"), *[
        part for name in names for part in (
            F.count_if(F.col("status") == name).alias(f"{name}_n"),
            F.coalesce(F.sum(F.when(F.col("status") == name, F.col("downloads"))), F.lit(0)).alias(f"{name}_downloads"))
    ])
    rows = [F.struct(F.lit(name).alias("status"), F.col(f"{name}_n").alias("n"), F.col(f"{name}_downloads").alias("downloads"),
                     F.try_divide(F.col(f"{name}_n"), F.col("all")).alias("share")) for name in names]
    return counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _pieces(key: Column) -> Column:
    """The different runs of three characters in ``key`` with a blank at each end."""
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(key)), lambda i: F.substring(padded, i, F.lit(3))))


_PIECE_GROUPS = 4096


def _piece_group(piece: Column) -> Column:
    return F.pmod(F.xxhash64(piece), F.lit(_PIECE_GROUPS)).cast("int")


def _piece_counts(keys: DataFrame) -> Column:
    """How often the pieces of each group of pieces occur in the columns of ``keys``, as a constant array."""
    pieces = F.explode(F.flatten(F.array(*[_pieces(F.col(c)) for c in keys.columns]))).alias("piece")
    counts = [0] * _PIECE_GROUPS
    for row in keys.select(pieces).groupBy(_piece_group(F.col("piece")).alias("place")).count().collect():
        counts[row["place"]] = row["count"]
    return F.split(F.lit(",".join(map(str, counts))), ",").cast("array<long>")


def _probes(key: Column, counts: Column) -> Column:
    """The rarer half of a key's pieces and one more, as hashes.

    With the pieces of all keys in one order, two keys that share half of all
    their pieces have at least one of these in common.
    """
    ordered = F.array_sort(F.transform(_pieces(key), lambda p: F.struct(F.get(counts, _piece_group(p)).alias("n"), F.xxhash64(p).alias("hash"))))
    return F.slice(ordered, F.lit(1), F.floor(F.size(ordered) / 2).cast("int") + 1)["hash"]


def _likeness(one: Column, other: Column) -> Column:
    a, b = _pieces(one), _pieces(other)
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def suggest_matches(sales: DataFrame, tracks: DataFrame) -> DataFrame:
    """For each pair of sales keys, the track keys spelled most like it, if at least half alike.

    Likeness is the share of three-character pieces that two keys have in common,
    the smaller of artist's and title's.  Candidates must share a piece of both
    names, which finds every pair that is half alike without comparing all.
    """
    wanted = sales.groupBy("artist_key", "title_key").agg(F.sum("downloads").cast("long").alias("downloads"))
    known = tracks.select(F.col("artist_key").alias("_artist"), F.col("title_key").alias("_title")).filter(
        non_empty("_artist") & non_empty("_title")).distinct()
    counts = _piece_counts(known)

    def probed(keys: DataFrame) -> DataFrame:
        artist, title = keys.columns
        pairs = F.flatten(F.transform(_probes(F.col(artist), counts), lambda a: F.transform(F.col("_titles"), lambda t: F.xxhash64(a, t))))
        return keys.withColumn("_titles", _probes(F.col(title), counts)).select(artist, title, F.explode(pairs).alias("_probe"))

    near = probed(wanted.select("artist_key", "title_key")).join(probed(known), "_probe").drop("_probe").distinct()
    alike = near.withColumn("_like", F.least(
        _likeness(F.col("artist_key"), F.col("_artist")), _likeness(F.col("title_key"), F.col("_title")))).filter("_like >= 0.5")
    best = alike.groupBy("artist_key", "title_key").agg(
        F.min(F.struct((-F.col("_like")).alias("far"), F.col("_artist"), F.col("_title"))).alias("_best"))
    return wanted.join(best, ["artist_key", "title_key"], "left").select(
        "artist_key", "title_key", "downloads", F.col("_best._artist").alias("suggested_artist_key"),
        F.col("_best._title").alias("suggested_title_key"), (-F.col("_best.far")).alias("likeness"))


LINK_COLUMNS = ["track_id", "song_id", "artist_key", "title_key", "price", "downloads", "confidence"]
TRAINING_COLUMNS = [
    "song_id", "track_id", "artist_key", "title_key", "play_count", "jam_count", "price", "downloads",
    "confidence", *SIX,
]


def training_table(linked: DataFrame, jams: DataFrame, plays: DataFrame) -> DataFrame:
    """Linked rows with jam and play counts (0 when absent).

    Counts are aggregated to one row per key before the joins.
    """
    out = (
        linked.join(jam_counts(jams), "track_id", "left")
        .join(play_counts(plays).select("song_id", "play_count"), "song_id", "left")
        .na.fill(0, ["jam_count", "play_count"])
    )
    return out


def lookup_features(queries: DataFrame, keyed_training: DataFrame, drop_words: Collection[str] = ()) -> DataFrame:
    """Per query, averaged features and downloads of the matching training rows.

    Training rows are averaged per lookup key first (one row per key), then
    joined to the queries; an unmatched query gets the default features and
    a NULL label.  ``drop_words`` must be those of the training rows' keys.
    """
    per_key = keyed_training.groupBy("key").agg(
        *[F.avg(c).alias(c) for c in FEATURES], F.avg("downloads").alias("label"), F.lit(True).alias("matched")
    )
    q = queries.select("query_id", lookup_key(F.col("artist"), F.col("title"), drop_words).alias("key"))
    joined = q.join(per_key, "key", "left")
    return joined.select(
        "query_id",
        F.coalesce("matched", F.lit(False)).alias("matched"),
        F.col("label").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(DEFAULTS[c])).alias(c) for c in FEATURES],
    )


def feature_correlations(training: DataFrame, label: str = "downloads") -> DataFrame:
    """Pearson correlation of each feature with the label in one aggregate.

    ``all`` uses every row (missing counts are 0); ``matched`` uses only rows
    where the jam or play count was found.  NULL when fewer than two rows or
    a constant column.
    """
    specs = [(c, "all", F.lit(True)) for c in FEATURES + ["jam_count", "play_count"]]
    specs += [(c, "matched", F.col(c) > 0) for c in ("jam_count", "play_count")]
    aggs = []
    for i, (c, _, cond) in enumerate(specs):
        x = F.when(cond & F.col(c).isNotNull() & F.col(label).isNotNull(), F.col(c).cast("double"))
        y = F.when(cond & F.col(c).isNotNull() & F.col(label).isNotNull(), F.col(label).cast("double"))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.covar_samp(x, y).alias(f"cov{i}"),
            F.stddev_samp(x).alias(f"sx{i}"),
            F.stddev_samp(y).alias(f"sy{i}"),
        ]
    row = training.agg(*aggs)
    pieces = []
    for i, (c, variant, _) in enumerate(specs):
        corr = F.when(
            (F.col(f"n{i}") >= 2) & (F.col(f"sx{i}") != 0) & (F.col(f"sy{i}") != 0),
            F.try_divide(F.col(f"cov{i}"), F.col(f"sx{i}") * F.col(f"sy{i}")),
        )
        pieces.append(F.struct(F.lit(c).alias("feature"), F.lit(variant).alias("variant"),
                               F.col(f"n{i}").cast("long").alias("n"), corr.alias("corr")))
    return row.select(F.explode(F.array(*pieces)).alias("r")).select("r.*")
