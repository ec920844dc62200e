"""Song clustering: track validation, k-means, single linkage and exports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.columns import finite, non_empty
from tidewater.operators.sequence import with_previous

NUMERIC = ["duration", "loudness", "tempo", "key", "key_confidence", "familiarity", "artist_hotness", "song_hotness"]
CLEAN_SONG_COLUMNS = [
    "track_id", "song_id", "title", "artist_id", "artist_name", "duration", "loudness", "tempo", "key",
    "key_confidence", "familiarity", "artist_hotness", "song_hotness", "release",
]

# Axes of the clustering presets, by name.
METRICS = {
    "loudness": "loudness",
    "length": "duration",
    "tempo": "tempo",
    "hotness": "song_hotness",
    "artist_hotness": "artist_hotness",
}

# Bin widths of the cluster dot plots, in each metric's unit.
HISTOGRAM_WIDTHS = {"loudness": 1.0, "length": 10.0, "tempo": 3.5, "hotness": 0.025}

# Names of one-dimensional loudness clusters, from the lowest centroid up.
LOUDNESS_LABELS = ["Quiet", "Medium", "Loud"]


def _all(checks: list[Column]) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def song_rules(min_key: int = 1) -> list[tuple[str, Column]]:
    """Validity rules of tracks used for clustering, in checking order."""
    numbers = _all([finite(c) if c != "key" else F.col("key").isNotNull() for c in NUMERIC])
    positive = _all([F.col(c) > 0 for c in ("duration", "tempo", "familiarity", "artist_hotness", "song_hotness")])
    return [
        ("numbers", numbers),
        ("positive", F.coalesce(positive, F.lit(False))),
        ("loudness", F.coalesce(F.col("loudness") < 0, F.lit(False))),
        ("key", F.coalesce(F.col("key") >= min_key, F.lit(False))),
        ("key_confidence", F.coalesce((F.col("key_confidence") > 0) & (F.col("key_confidence") < 1), F.lit(False))),
        ("release", F.coalesce(F.lower(F.col("release")) != "na", F.lit(False))),
        ("names", _all([non_empty(c) for c in ("title", "song_id", "artist_id", "artist_name")])),
    ]


def first_failed_song_rule(min_key: int = 1) -> Column:
    out = None
    for name, ok in song_rules(min_key):
        out = F.when(~ok, F.lit(name)) if out is None else out.when(~ok, F.lit(name))
    return out


def song_is_valid(min_key: int = 1) -> Column:
    """All song rules hold; never NULL, so it and its negation split the tracks."""
    return _all([c for _, c in song_rules(min_key)])


def valid_songs(songs: DataFrame, min_key: int = 1) -> DataFrame:
    return songs.filter(song_is_valid(min_key)).select(*CLEAN_SONG_COLUMNS)


def points(valid: DataFrame, x: str, y: str | None = None) -> DataFrame:
    """(track_id, song_id, title, x, y); a one-dimensional axis has y = 0."""
    return valid.select(
        "track_id", "song_id", "title",
        F.col(x).cast("double").alias("x"),
        (F.col(y).cast("double") if y else F.lit(0.0)).alias("y"),
    )


def seed_centroids(pts: DataFrame, k: int = 3) -> list[tuple[float, float]]:
    """The first ``k`` distinct points walking tracks in MD5(track_id) order.

    A point is picked by the first track showing it, so ranking each distinct
    point by its smallest digest and keeping the ``k`` lowest gives the same
    picks with one aggregation and a top-k.
    """
    firsts = pts.groupBy("x", "y").agg(F.min(F.md5(F.col("track_id"))).alias("_h"))
    return [(r["x"], r["y"]) for r in firsts.orderBy("_h").limit(k).collect()]


def _distance(cx: float, cy: float) -> Column:
    return F.sqrt((F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2)


def nearest_index(centroids: list[tuple[float, float]]) -> Column:
    """Index of the nearest centroid; on a tie the later centroid wins."""
    best_i: Column = F.lit(0)
    best_d: Column = _distance(*centroids[0])
    for i, c in enumerate(centroids[1:], start=1):
        d = _distance(*c)
        best_i = F.when(d <= best_d, F.lit(i)).otherwise(best_i)
        best_d = F.least(d, best_d)
    return best_i


def lloyd_step(pts: DataFrame, centroids: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """One k-means step: assign, then move each centroid to its points' mean.

    Only ``k`` rows come back to the driver; a centroid without points is
    dropped and the others keep their order.
    """
    means = (
        pts.select(nearest_index(centroids).alias("_c"), "x", "y")
        .groupBy("_c").agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
        .collect()
    )
    return [(r["x"], r["y"]) for r in sorted(means, key=lambda r: r["_c"])]


def kmeans(pts: DataFrame, k: int = 3, iterations: int = 10,
           init: list[tuple[float, float]] | None = None) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Hard k-means with seeded starts; returns assigned points and final centroids.

    Only the two coordinates are cached for the iterations.
    """
    axes = pts.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centroids = list(init) if init is not None else seed_centroids(pts, k)
        for _ in range(iterations):
            if not centroids:
                break
            centroids = lloyd_step(axes, centroids)
    finally:
        axes.unpersist()
    return assign(pts, centroids), centroids


def assign(pts: DataFrame, centroids: list[tuple[float, float]]) -> DataFrame:
    """Points with the coordinates of their nearest centroid."""
    idx = nearest_index(centroids)
    cx: Column = F.lit(None).cast("double")
    cy: Column = F.lit(None).cast("double")
    for i, (x, y) in enumerate(centroids):
        cx = F.when(idx == i, F.lit(x)).otherwise(cx)
        cy = F.when(idx == i, F.lit(y)).otherwise(cy)
    return pts.select("track_id", "song_id", "title", "x", "y", cx.alias("centroid_x"), cy.alias("centroid_y"))


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """Size, centroid and value range of each cluster, numbered from the lowest centroid."""
    clusters = assigned.groupBy("centroid_x", "centroid_y").agg(
        F.count(F.lit(1)).alias("tracks"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"))
    # One row per cluster, so one task may order them.
    number = F.row_number().over(Window.orderBy("centroid_x", "centroid_y"))
    return clusters.select(number.alias("cluster"), "centroid_x", "centroid_y", "tracks", "min_x", "max_x", "min_y", "max_y")


def label_clusters(assigned: DataFrame, centroids: list[tuple[float, float]],
                   names: list[str] = LOUDNESS_LABELS) -> DataFrame:
    """Names clusters in ascending centroid order: the first name is the lowest."""
    xs = sorted({c[0] for c in centroids})
    label: Column = F.lit(None).cast("string")
    for x, name in zip(xs, names):
        label = F.when(F.col("centroid_x") == F.lit(x), F.lit(name)).otherwise(label)
    return assigned.select("track_id", "centroid_x", label.alias("label"))


def cluster_histogram(assigned: DataFrame, width: float) -> DataFrame:
    """Tracks per cluster and fixed-width bin of the clustered value."""
    return assigned.groupBy("centroid_x", F.floor(F.col("x") / F.lit(width)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )


def adjacent_gaps(valid: DataFrame, metric: str = "loudness") -> DataFrame:
    """Each track's value with the previous value in (value, track_id) order."""
    rows = valid.select("track_id", F.col(metric).alias("value"))
    with_prev = with_previous(rows, ["value", "track_id"], "value", "prev_value")
    return with_prev.select("track_id", "value", "prev_value", (F.col("value") - F.col("prev_value")).alias("gap"))


def single_linkage_1d(valid: DataFrame, metric: str, k: int = 3) -> DataFrame:
    """Single-linkage clusters of one metric, cut into at most ``k`` groups.

    In one dimension single linkage merges neighbours in order of their gap,
    so stopping at ``k`` groups is the same as cutting the ``k - 1`` widest
    gaps between sorted distinct values (equal gaps: the lower one first).
    Groups are numbered from low to high; the centroid is the mean of the
    group's rows, repeats included.
    """
    rows = valid.select("track_id", F.col(metric).cast("double").alias("x"))
    distinct = rows.select("x").distinct()
    gaps = with_previous(distinct, ["x"], "x", "prev").filter(F.col("prev").isNotNull())
    cuts = (
        gaps.select("x", (F.col("x") - F.col("prev")).alias("gap"), "prev")
        .orderBy(F.desc("gap"), F.asc("prev"))
        .limit(k - 1)
        .collect()
    )
    bounds = sorted(r["x"] for r in cuts)
    cluster: Column = F.lit(1)
    for b in bounds:
        cluster = cluster + F.when(F.col("x") >= F.lit(b), 1).otherwise(0)
    labelled = rows.withColumn("cluster", cluster.cast("int"))
    centroids = labelled.groupBy("cluster").agg(F.avg("x").alias("centroid"))
    return labelled.join(F.broadcast(centroids), "cluster").select("track_id", "x", "cluster", "centroid")
