"""k-means, single linkage and cluster exports against brute force."""

import numpy as np
import pandas as pd
import hashlib

from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, run_folders
from tidewater.operators import clustering as ops
from tidewater.plans import clustering as jobs
from tidewater.sources.tables import read_table


def brute_kmeans(df: pd.DataFrame, k=3, iterations=10):
    order = df.assign(h=df["track_id"].map(lambda t: hashlib.md5(t.encode()).hexdigest())).sort_values("h")
    picks = []
    for x, y in zip(order["x"], order["y"]):
        if (x, y) not in picks:
            picks.append((x, y))
        if len(picks) == k:
            break
    pts = df[["x", "y"]].to_numpy()

    def nearest(cs):
        d = np.sqrt(((pts[:, None, :] - np.array(cs)[None, :, :]) ** 2).sum(axis=2))
        # a tie goes to the later centroid
        return len(cs) - 1 - np.argmin(d[:, ::-1], axis=1)

    cs = picks
    for _ in range(iterations):
        idx = nearest(cs)
        cs = [tuple(pts[idx == i].mean(axis=0)) for i in range(len(cs)) if (idx == i).any()]
    idx = nearest(cs)
    return cs, [cs[i] for i in idx]


def _points(spark, tables_dir, x, y=None):
    return ops.points(ops.valid_songs(read_table(spark, tables_dir, "songs")), x, y)


def test_kmeans_matches_brute_force(spark, sf001):
    for x, y in [("loudness", None), ("tempo", None), ("artist_hotness", "song_hotness")]:
        pts = _points(spark, sf001, x, y)
        assigned, centroids = ops.kmeans(pts)
        local = pts.toPandas()
        want_cs, want_assign = brute_kmeans(local)
        assert np.allclose(sorted(centroids), sorted(want_cs), rtol=1e-9)
        got = assigned.toPandas().set_index("track_id").loc[local["track_id"]]
        assert np.allclose(got["centroid_x"], [c[0] for c in want_assign], rtol=1e-9)
        assert np.allclose(got["centroid_y"], [c[1] for c in want_assign], rtol=1e-9)


def test_kmeans_small_case(spark):
    pts = spark.createDataFrame(
        [(f"T{i}", f"S{i}", "t", float(v), 0.0) for i, v in enumerate([1, 2, 3, 10, 11, 12])],
        "track_id string, song_id string, title string, x double, y double",
    )
    _, one = ops.kmeans(pts, k=2, iterations=1, init=[(1.0, 0.0), (2.0, 0.0)])
    assert np.allclose([c[0] for c in one], [1.0, 7.6])
    _, ten = ops.kmeans(pts, k=2, iterations=10, init=[(1.0, 0.0), (2.0, 0.0)])
    assert np.allclose([c[0] for c in ten], [2.0, 11.0])


def test_tie_goes_to_later_centroid(spark):
    pts = spark.createDataFrame([("T", "S", "t", 5.0, 0.0)], "track_id string, song_id string, title string, x double, y double")
    out = ops.assign(pts, [(4.0, 0.0), (6.0, 0.0)]).collect()[0]
    assert out["centroid_x"] == 6.0


def test_single_linkage_small_case(spark):
    rows = spark.createDataFrame([(f"T{i}", float(v)) for i, v in enumerate([1, 2, 3, 10, 11, 30])], "track_id string, loudness double")
    out = {r["track_id"]: (r["cluster"], r["centroid"]) for r in ops.single_linkage_1d(rows, "loudness").collect()}
    assert out["T0"] == (1, 2.0) and out["T3"] == (2, 10.5) and out["T5"] == (3, 30.0)


def test_single_linkage_few_values(spark):
    rows = spark.createDataFrame([("A", -1.0), ("B", -1.0), ("C", -3.0)], "track_id string, loudness double")
    out = sorted((r["track_id"], r["cluster"]) for r in ops.single_linkage_1d(rows, "loudness").collect())
    assert out == [("A", 2), ("B", 2), ("C", 1)]


def test_adjacent_gaps_independent_of_partitioning(spark, sf001):
    valid = ops.valid_songs(read_table(spark, sf001, "songs"))
    a = ops.adjacent_gaps(valid).collect()
    rows = valid.select("track_id", "loudness").repartition(5)
    from tidewater.operators.sequence import with_previous
    b = with_previous(rows.withColumnRenamed("loudness", "value"), ["value", "track_id"], "value", partitions=3)
    b = b.selectExpr("track_id", "value", "prev_value", "value - prev_value AS gap").collect()
    assert_rows_equal(a, b)


def test_export_round_trip_keeps_odd_titles(spark, tmp_path):
    # made-up titles with separators, quotes, blanks and non-ASCII text
    titles = ['a, b; c', 'say "hi"', "  edge blanks  ", "夜の歌", "", None, "line\nbreak"]
    df = spark.createDataFrame(
        [(1.0, 0.0, f"S{i}", t, float(i), 0.0) for i, t in enumerate(titles)],
        "centroid_x double, centroid_y double, song_id string, title string, x double, y double",
    )
    from tidewater.sources.files import read_song_clusters, write_song_clusters

    write_song_clusters(df, str(tmp_path / "out"))
    back = read_song_clusters(spark, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_labels_follow_centroid_order(spark, sf001):
    labels = jobs.loudness_cluster_labels(spark, sf001)
    per = {r["label"]: r["c"] for r in labels.groupBy("label").agg({"centroid_x": "max"}).withColumnRenamed("max(centroid_x)", "c").collect()}
    assert per["Quiet"] < per["Medium"] < per["Loud"]


def test_clean_songs_sets_aside_every_rejected_track(spark, odd):
    before = run_folders(spark, "clean_songs")
    kept = jobs.clean_songs(spark, odd).count()
    (folder,) = run_folders(spark, "clean_songs") - before
    rejected = spark.read.parquet(f"{folder}/quarantine")
    assert kept + rejected.count() == read_table(spark, odd, "songs").count()
    assert rejected.filter(F.col("failed_rule").isNull()).count() == 0
    names = {r[0] for r in rejected.select("failed_rule").distinct().collect()}
    assert names <= {name for name, _ in ops.song_rules()}
