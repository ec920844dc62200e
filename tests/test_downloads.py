"""Feature preparation and models of downloads."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.conftest import run_folders
from tidewater.functions.text import lookup_key
from tidewater.operators import features as ops
from tidewater.plans import downloads as jobs
from tidewater.sources.tables import SONGS, read_table


def test_lookup_key_drops_whole_words(spark):
    df = spark.createDataFrame([("Salt & Sand", "Us vs. Them"), ("salt and sand", "us them")], "a string, t string")
    keys = df.select(lookup_key(F.col("a"), F.col("t"), ["and", "feat", "vs"])).collect()
    assert [k[0] for k in keys] == ["saltsand_usthem"] * 2


def test_lookup_key_keeps_symbols(spark):
    df = spark.createDataFrame([("Ke$ha & A+B_c (Exposé)", "Hi!")], "a string, t string")
    assert df.select(lookup_key(F.col("a"), F.col("t"))).collect()[0][0] == "ke$haa+bcexposé_hi"


def test_impute_from_artist_means(spark):
    base = {f.name: None for f in SONGS.fields}
    rows = [
        {**base, "track_id": "1", "artist_id": "A", "tempo": 100.0, "artist_hotness": 0.4},
        {**base, "track_id": "2", "artist_id": "A", "tempo": float("nan"), "artist_hotness": 0.4},
        {**base, "track_id": "3", "artist_id": "A", "tempo": 140.0, "artist_hotness": 0.4},
        {**base, "track_id": "4", "artist_id": "B", "tempo": 90.0},
    ]
    songs = spark.createDataFrame(rows, SONGS)
    means = ops.artist_feature_means(songs)
    out = {r["track_id"]: r for r in ops.impute_song_features(songs, means).collect()}
    assert set(out) == {"1", "2", "3"}
    assert out["2"]["tempo"] == 120.0 and abs(out["2"]["song_hotness"] - 0.4) < 1e-12 and out["1"]["familiarity"] == 0.5


def test_correlations_match_numpy(spark, sf001):
    table = jobs.training_table(spark, sf001)
    local = table.toPandas()
    got = {(r["feature"], r["variant"]): r for r in ops.feature_correlations(table).collect()}
    for f in ops.FEATURES + ["jam_count", "play_count"]:
        sub = local[[f, "downloads"]].dropna().astype(float)
        want = np.corrcoef(sub[f], sub["downloads"])[0, 1] if sub[f].std() > 0 else None
        r = got[(f, "all")]
        assert r["n"] == len(sub)
        assert (want is None and r["corr"] is None) or abs(r["corr"] - want) < 1e-9


def test_predictions_for_every_query(spark, sf001):
    out = jobs.predict_downloads(spark, sf001).collect()
    queries = spark.read.parquet(f"{sf001}/song_queries.parquet").count()
    assert len(out) == queries and all(np.isfinite(r["prediction"]) for r in out)
    assert all((r["label"] is None) != r["matched"] for r in out)


def test_ablation_leaves_each_feature_out_once(spark, sf001):
    before = run_folders(spark, "forest")
    rows = {r["left_out"]: (r["features"], r["rmse"]) for r in jobs.feature_ablation(spark, sf001).collect()}
    assert len(run_folders(spark, "forest") - before) == len(rows)  # each forest is stored, not kept on the driver
    assert set(rows) == {"none", *ops.FEATURES}
    assert rows["none"][0] == len(ops.FEATURES)
    assert all(n == len(ops.FEATURES) - 1 for k, (n, _) in rows.items() if k != "none")
    assert all(e is not None and e > 0 for _, e in rows.values())


def test_sales_link_report(spark, odd):
    tracks = spark.createDataFrame([("Ann, Bo", "One Two"), ("ann bo", "onetwo")], "artist_name string, title string")
    sales = spark.createDataFrame(
        [("ANNBO", "One  Two", 1.0, 5, "good"), ("Cy", "Three", 1.0, 7, "fair"), ("ann bo", "one two", 0.0, None, "good")],
        "artist string, title string, price double, downloads long, confidence string")
    out = {r["status"]: (r["n"], r["downloads"]) for r in ops.link_report(ops.with_link_status(sales, tracks)).collect()}
    assert out == {"linked": (1, 5), "unlinked": (1, 7), "rejected": (1, 0)}
    none = ops.link_report(ops.with_link_status(sales.limit(0), tracks)).collect()
    assert sorted(map(tuple, none)) == [(s, 0, 0, None) for s in ("linked", "rejected", "unlinked")]
    report = {r["status"]: r["n"] for r in jobs.sales_link_report(spark, odd).collect()}
    rows = read_table(spark, odd, "downloads")
    assert sum(report.values()) == rows.count()
    assert report["linked"] + report["unlinked"] == ops.clean_downloads(rows).count()


def test_comparison_keeps_the_best_model(spark, sf001, tmp_path):
    rows = {r.model: r for r in jobs.compare_download_models(spark, sf001, str(tmp_path)).collect()}
    assert list(rows) == ["mean", "linear", "random_forest", "boosted"]
    train, test = spark.read.parquet(f"{tmp_path}/train"), spark.read.parquet(f"{tmp_path}/test")
    labels = np.array([r.label for r in test.collect()])
    assert {r.n for r in rows.values()} == {len(labels)}
    assert np.isclose(rows["mean"].rmse, np.sqrt(np.mean((labels - train.agg(F.avg("label")).first()[0]) ** 2)))
    (best,) = [r for r in rows.values() if r.chosen]
    assert best.rmse == min(r.rmse for name, r in rows.items() if name != "mean")
    scored = PipelineModel.load(f"{tmp_path}/best").transform(test).collect()
    assert np.isclose(best.rmse, np.sqrt(np.mean([(r.label - r.prediction) ** 2 for r in scored])))
