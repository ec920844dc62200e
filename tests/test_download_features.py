"""Linking, training tables and lookups of download features on made-up rows."""

import pytest

from tidewater.functions.text import lookup_key
from tidewater.operators import clustering
from tidewater.operators import features as ops
from tidewater.sources.files import TRAINING_LAYOUTS, read_training_layout, write_training_layout
from tidewater.sources.tables import DOWNLOADS, JAMS, PLAYS, SONG_QUERIES

SIX = dict(zip(ops.SIX, (0.5, 0.4, 200.0, -8.0, 0.3, 120.0)))


@pytest.fixture(scope="module")
def linked(spark):
    tracks = [("T1", "S1", "A1", "The Owls", "Night, Song"), ("T2", "S2", "A1", "the owls", "Nightsong"),
              ("T3", "S3", "A2", "Larks", "Dawn"), ("T4", "S4", "A3", None, "Dawn")]
    columns = "track_id string, song_id string, artist_id string, artist_name string, title string, " + ", ".join(f"{c} double" for c in SIX)
    sales = [("THE OWLS", "night  song", 1.0, 50, "high"), ("Larks", "Dusk", 1.0, 5, "high"), ("larks", "dawn;", 2.0, 10, "low"),
             ("Larks", "Dawn", 3.0, 20, "low"), ("Larks", "Dawn", 0.0, 99, "low"), (None, "Dawn", 1.0, 7, "low")]
    imputed = spark.createDataFrame([(*t, *SIX.values()) for t in tracks], columns)
    return ops.link_downloads(imputed, ops.clean_downloads(spark.createDataFrame(sales, DOWNLOADS)))


@pytest.fixture(scope="module")
def training(spark, linked):
    jams = spark.createDataFrame([(f"J{i}", "u", t, None, None) for i, t in enumerate(["T1", "T1", "T9", None])], JAMS)
    plays = spark.createDataFrame([("u", "S1", 3), ("u", "S1", 3), ("v", "S1", 4), ("v", "S9", 1)], PLAYS)
    return ops.training_table(linked, jams, plays)


def test_spellings_meet_and_unusable_sales_stay_out(linked):
    assert sorted((r.track_id, r.downloads) for r in linked.collect()) == [("T1", 50), ("T2", 50), ("T3", 10), ("T3", 20)]


def test_counts_are_zero_where_nobody_listened(training):
    got = sorted((r.track_id, r.jam_count, r.play_count) for r in training.collect())
    assert got == [("T1", 2, 7), ("T2", 0, 0), ("T3", 0, 0), ("T3", 0, 0)]


def test_lookups_average_the_sales_of_a_song(spark, training):
    keyed = training.withColumn("key", lookup_key(training.artist_name, training.title))
    queries = spark.createDataFrame([(1, "LARKS", "Dawn!"), (2, "Larks", "Noon")], SONG_QUERIES)
    found, unknown = sorted(ops.lookup_features(queries, keyed).collect())
    assert (found.matched, found.label, found.price, found.tempo) == (True, 15.0, 2.5, 120.0)
    assert (unknown.matched, unknown.label) == (False, None) and all(unknown[c] == ops.DEFAULTS[c] for c in ops.FEATURES)


@pytest.mark.parametrize("layout", TRAINING_LAYOUTS)
def test_saved_layouts_read_back(spark, training, tmp_path, layout):
    keyed = training.select(*ops.TRAINING_COLUMNS, lookup_key(training.artist_name, training.title).alias("key"))
    named = keyed.withColumnsRenamed({"artist_key": "artist", "title_key": "title"})
    write_training_layout(named, f"{tmp_path}/{layout}", layout)
    want = named.select(*TRAINING_LAYOUTS[layout]).distinct()
    got = read_training_layout(spark, f"{tmp_path}/{layout}", layout)
    assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_histogram_bins_below_zero(spark):
    assigned = spark.createDataFrame([(-9.0, -9.5), (-9.0, -9.0), (-9.0, -10.0), (1.0, 0.0), (1.0, 1.9)], "centroid_x double, x double")
    got = {(r.centroid_x, r.bin): r.n for r in clustering.cluster_histogram(assigned, 1.0).collect()}
    assert got == {(-9.0, -10): 2, (-9.0, -9): 1, (1.0, 0): 1, (1.0, 1): 1}
