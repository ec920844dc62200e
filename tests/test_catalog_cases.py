"""Catalogue and graph operators on small hand-built rows and brute force."""

import re
from collections import Counter

from tidewater.operators import catalog as ops
from tidewater.plans import catalog as jobs
from tidewater.sources.tables import SONGS, read_table


def _songs(spark, rows):
    base = {f.name: None for f in SONGS.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], SONGS)


def test_prolific_with_ties(spark):
    rows = [{"artist_id": a, "track_id": f"{a}{i}"} for a, n in [("A", 5), ("B", 5), ("C", 4), ("D", 3)] for i in range(n)]
    out = sorted(r["artist_id"] for r in ops.prolific_artists_with_ties(_songs(spark, rows), n=2).collect())
    assert out == ["A", "B", "C"]


def test_key_confidence_strictly_above(spark):
    rows = [{"track_id": "T1", "key": 1, "key_confidence": 0.7}, {"track_id": "T2", "key": 2, "key_confidence": 0.71}]
    out = [(r["key"], r["tracks"]) for r in ops.popular_keys(_songs(spark, rows)).collect()]
    assert out == [(2, 1)]


def test_genre_hotness_weights(spark):
    songs = _songs(spark, [
        {"artist_id": "A", "track_id": "1", "artist_hotness": 0.9, "familiarity": 0.5},
        {"artist_id": "A", "track_id": "2", "artist_hotness": 0.9, "familiarity": 0.5},
        {"artist_id": "A", "track_id": "3", "artist_hotness": 0.9, "familiarity": 0.5},
        {"artist_id": "B", "track_id": "4", "artist_hotness": 0.1, "familiarity": 0.5},
    ])
    terms = spark.createDataFrame([("A", "rock"), ("B", "rock")], "artist_id string, term string")
    by_artist = ops.genre_hotness(ops.artist_profiles(songs), terms).collect()[0]
    by_song = ops.genre_hotness_by_song(songs, terms).collect()[0]
    assert abs(by_artist["mean_hotness"] - 0.5) < 1e-12 and by_artist["pairs"] == 2
    assert abs(by_song["mean_hotness"] - 0.7) < 1e-12 and by_song["rows"] == 4


def test_title_words_letters_brute_force(spark, sf001):
    titles = [r["title"] for r in read_table(spark, sf001, "songs").select("title").collect() if r["title"] is not None]
    stop = set(ops.STOP_WORDS)
    counts = Counter()
    for t in titles:
        kept = "".join(ch for ch in t if ch.isalpha() or ch in " \t\n\r\f\x0b")
        counts.update(w for w in re.split(r"[ \t\n\r\f\x0b]+", kept.upper()) if w and w not in stop)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r["word"], r["n"]) for r in jobs.common_title_words_letters(spark, sf001).orderBy("rank").collect()]
    assert got == want


def test_approx_counts_within_bounds(spark, sf001):
    exact = jobs.catalogue_counts(spark, sf001).collect()[0].asDict()
    approx = jobs.approx_catalogue_counts(spark, sf001).collect()[0].asDict()
    for k, v in exact.items():
        if v < 1000:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.02 * v


def test_catalogue_report_outputs(spark, sf001):
    rows = {r["output"]: r["rows"] for r in jobs.catalogue_report(spark, sf001).collect()}
    assert len(rows) == 13
    assert rows["loudest_songs"] == 5 and rows["common_title_words"] == 100 and rows["distinct_tracks"] == 1


def test_artist_directory(spark):
    rows = [{"artist_id": "A", "artist_name": n, "song_id": s, "year": y}
            for n, s, y in [("b", "S1", 0), ("a", "S1", 1999), ("", "", 2004), (None, None, None)]]
    rows += [{"artist_id": "B", "artist_name": None, "year": 0}, {"artist_id": "", "artist_name": "x"}, {"artist_id": None}]
    out = sorted(map(tuple, ops.artist_directory(_songs(spark, rows)).collect()))
    assert out == [("A", "a", 2, 4, 1, 1999, 2004), ("B", None, 0, 1, 0, None, None)]


def test_top_songs_lists_each_song_once(spark):
    rows = [{"track_id": t, "song_id": s, "title": t.lower(), "tempo": v} for t, s, v in
            [("T1", "S1", 90.0), ("T2", "S1", 120.0), ("T3", "S1", 120.0), ("T4", "S2", 100.0), ("T5", "S3", 100.0), ("T6", "S4", float("nan")), ("T7", None, 300.0)]]
    got = [tuple(r) for r in ops.top_songs(_songs(spark, rows), "tempo").collect()]
    assert got == [(1, "S1", "T2", "t2", 120.0), (2, "S2", "T4", "t4", 100.0), (3, "S3", "T5", "t5", 100.0)]


def test_top_profiles_with_names(spark):
    rows = [{"artist_id": "A", "artist_name": n, "familiarity": f, "artist_hotness": 0.5} for n, f in [("Ann", 0.4), ("ANN", 0.9), ("Ann", 0.4)]]
    got = ops.top_profiles(ops.artist_profiles(_songs(spark, rows), with_name=True), "familiarity", "artist_hotness").collect()
    assert [tuple(r) for r in got] == [(1, "A", "ANN", 0.9, 0.5), (2, "A", "Ann", 0.4, 0.5)]
