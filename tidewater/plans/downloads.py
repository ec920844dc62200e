"""Download prediction jobs: feature preparation, training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import finite_or_null
from tidewater.functions.text import link_key, lookup_key
from tidewater.operators import features as ops
from tidewater.operators import models
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

GBT_PARAMS = {"iterations": 10, "depth": 10, "step": 0.1}
FOREST_PARAMS = {"trees": 100, "depth": 15}


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def clean_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable sales rows with link keys; the rest is stored with its first failed rule."""
    keyed = ops.with_link_keys(_read(spark, tables_dir, "downloads"))
    out = run_folder(spark, "clean_downloads")
    (keyed.withColumn("failed_rule", ops.first_failed_download_rule()).filter(F.col("failed_rule").isNotNull())
        .write.mode("overwrite").partitionBy("failed_rule").parquet(f"{out}/quarantine"))
    return ops.clean_downloads(_read(spark, tables_dir, "downloads"))


def artist_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.artist_feature_means(_read(spark, tables_dir, "songs"))


def _imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    songs = _read(spark, tables_dir, "songs")
    return ops.impute_song_features(songs, ops.artist_feature_means(songs))


def impute_song_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _imputed(spark, tables_dir)


def jam_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.jam_counts(_read(spark, tables_dir, "jams"))


def play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.play_counts(_read(spark, tables_dir, "plays"))


def _linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.link_downloads(_imputed(spark, tables_dir), ops.clean_downloads(_read(spark, tables_dir, "downloads")))


def link_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linked(spark, tables_dir).select(*ops.LINK_COLUMNS)


def sales_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the store's sales the catalogue covers; the labelled sales rows are stored by status for review."""
    labelled = ops.with_link_status(_read(spark, tables_dir, "downloads"), _imputed(spark, tables_dir))
    out = f"{run_folder(spark, 'sales_link_report')}/sales"
    labelled.write.partitionBy("status").parquet(out)
    return ops.link_report(spark.read.schema(labelled.schema).parquet(out))


def suggest_sales_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For sales that no track matches, the catalogue track spelled most like them."""
    tracks = _imputed(spark, tables_dir)
    labelled = ops.with_link_status(_read(spark, tables_dir, "downloads"), tracks)
    keys = tracks.select(link_key(F.col("artist_name")).alias("artist_key"), link_key(F.col("title")).alias("title_key"))
    return ops.suggest_matches(labelled.filter(F.col("status") == "unlinked"), keys)


def _training_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.training_table(_linked(spark, tables_dir), _read(spark, tables_dir, "jams"), _read(spark, tables_dir, "plays"))


def stored_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the training table once and store it; later steps read the stored copy.

    Storing cuts the lineage of three joins and two aggregations, so model
    fitting (many passes) and a lost executor never rebuild it.  The lookup
    key of the track's artist name and title is kept for query lookups.
    """
    out = f"{run_folder(spark, 'training_table')}/table"
    table = _training_with_names(spark, tables_dir).select(
        *ops.TRAINING_COLUMNS, lookup_key(F.col("artist_name"), F.col("title")).alias("key")
    )
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feature-preparation job, written as a stage output."""
    return stored_training_table(spark, tables_dir).select(*ops.TRAINING_COLUMNS)


def lookup_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lookup_features(_read(spark, tables_dir, "song_queries"), stored_training_table(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.feature_correlations(training_table(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = models.split_flag(training_table(spark, tables_dir))
    return split.select("track_id", "artist_key", "title_key", "downloads", "is_test")


def _split_frames(spark: SparkSession, tables_dir: str, features: list[str] = ops.FEATURES,
                  stored: DataFrame | None = None):
    """Training and hold-out rows; ``stored`` reuses a training table already built in this job."""
    if stored is None:
        stored = stored_training_table(spark, tables_dir)
    table = models.split_flag(stored.select(*ops.TRAINING_COLUMNS))
    frame = models.model_frame(table, features)
    return frame.filter(~F.col("is_test")), frame.filter(F.col("is_test"))


def train_linear_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _split_frames(spark, tables_dir)
    return models.predictions(models.linear().fit(train), test)


def train_random_forest_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _split_frames(spark, tables_dir)
    return models.predictions(models.random_forest(**FOREST_PARAMS).fit(train), test)


def _boosted(spark: SparkSession, tables_dir: str, mode: str = "train", folder: str | None = None,
             stored: DataFrame | None = None):
    train, test = _split_frames(spark, tables_dir, stored=stored)
    folder = folder or run_folder(spark, "models")
    model = models.train_or_load(train, folder, "gbt", mode, **GBT_PARAMS)
    return model, test


def train_boosted_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, test = _boosted(spark, tables_dir)
    return models.predictions(model, test)


def compare_download_models(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Hold-out errors of the three models on one split; the best is saved as ``best`` in ``folder``.

    ``PipelineModel.load`` reads it back for predictions.  The split is stored,
    so that all models learn from and are measured on the same rows.
    """
    folder = folder or run_folder(spark, "download_models")
    for name, frame in zip(("train", "test"), _split_frames(spark, tables_dir)):
        frame.select(*models.ID_COLUMNS, *ops.FEATURES, "label").write.parquet(f"{folder}/{name}")
    candidates = {"linear": models.linear(), "random_forest": models.random_forest(**FOREST_PARAMS), "boosted": models.boosted_trees(**GBT_PARAMS)}
    rows, best = models.compare(spark.read.parquet(f"{folder}/train"), spark.read.parquet(f"{folder}/test"), candidates)
    if best:
        best.write().save(f"{folder}/best")
    return spark.createDataFrame(rows, "model string, n long, rmse double, chosen boolean")


def predict_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole prediction job: train the boosted model, score every query, store it.

    The training table is built once and serves both the model and the lookups.
    """
    stored = stored_training_table(spark, tables_dir)
    model, _ = _boosted(spark, tables_dir, stored=stored)
    looked = ops.lookup_features(_read(spark, tables_dir, "song_queries"), stored)
    scored = model.transform(looked).select("query_id", "matched", "label", "prediction")
    out = f"{run_folder(spark, 'predictions')}/predictions"
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def forecast_unsold_tracks(spark: SparkSession, tables_dir: str, mode: str = "train", folder: str | None = None) -> DataFrame:
    """Predicted downloads of every catalogue track without usable sales, at the usual price.

    The boosted model is trained and saved in ``folder``, or with
    ``mode='load'`` read from there.
    """
    if mode == "load":
        if not folder:
            raise ValueError("name the folder of the saved model")
        model = models.train_or_load(None, folder, "gbt", mode, **GBT_PARAMS)
    else:
        model, _ = _boosted(spark, tables_dir, folder=folder)
    tracks = _imputed(spark, tables_dir)
    sold = _linked(spark, tables_dir).select("track_id").distinct()
    unsold = tracks.join(sold, "track_id", "left_anti").withColumn("price", F.lit(ops.DEFAULTS["price"]))
    filled = unsold.withColumns({c: F.coalesce(finite_or_null(c), F.lit(ops.DEFAULTS[c])) for c in ops.SIX})
    return model.transform(filled).select("track_id", "song_id", "artist_name", "title", "prediction")


def regression_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = stored_training_table(spark, tables_dir)
    model, test = _boosted(spark, tables_dir, stored=stored)
    held_out = models.rmse(models.predictions(model, test)).withColumn("dataset", F.lit("test"))
    looked = ops.lookup_features(_read(spark, tables_dir, "song_queries"), stored)
    queries = models.rmse(model.transform(looked).select("label", "prediction")).withColumn("dataset", F.lit("queries"))
    return held_out.unionByName(queries).select("dataset", "n", "rmse")


def feature_ablation(spark: SparkSession, tables_dir: str, parallel_fits: int = 4) -> DataFrame:
    """Forest error with all features, then leaving each out in turn, on one cached split.

    The eight fits are independent, so up to ``parallel_fits`` run at once
    and share the executors (as ``CrossValidator(parallelism=...)`` does);
    each forest is seeded, so the errors do not depend on the order.
    """
    from concurrent.futures import ThreadPoolExecutor

    table = models.split_flag(training_table(spark, tables_dir))
    frame = models.model_frame(table, ops.FEATURES).select(*ops.FEATURES, "label", "is_test", *models.ID_COLUMNS).cache()

    def fit(left_out: str) -> tuple[str, int, float]:
        feats = [f for f in ops.FEATURES if f != left_out]
        model = models.random_forest(feats, **FOREST_PARAMS).fit(frame.filter(~F.col("is_test")))
        err = models.rmse(models.predictions(model, frame.filter(F.col("is_test")))).collect()[0]["rmse"]
        return left_out, len(feats), err

    try:
        with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
            rows = list(pool.map(fit, ["none", *ops.FEATURES]))
    finally:
        frame.unpersist()
    return spark.createDataFrame(rows, "left_out string, features int, rmse double")


# Reference SQL (DuckDB) over ``downloads``, ``songs``, ``jams`` and ``plays``.
_KEY = "regexp_replace(lower({c}), '[\\s,;]', '', 'g')"
CLEAN_DOWNLOADS_SQL = (
    f"SELECT artist, title, {_KEY.format(c='artist')} AS artist_key, {_KEY.format(c='title')} AS title_key, price, "
    f"downloads, confidence FROM downloads WHERE coalesce(price > 0 AND downloads > 0 AND length({_KEY.format(c='artist')}) > 0 "
    f"AND length({_KEY.format(c='title')}) > 0 AND length(confidence) > 0, false)"
)
_NUM = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
_MEANS = (
    "raw_means AS (SELECT artist_id, "
    + ", ".join(f"avg({_NUM.format(c=c)}) AS {c}" for c in ops.SIX)
    + " FROM songs WHERE length(artist_id) > 0 GROUP BY artist_id), means AS (SELECT artist_id, "
    "coalesce(familiarity, 0.5) AS familiarity, artist_hotness, duration, loudness, "
    "coalesce(song_hotness, artist_hotness) AS song_hotness, tempo FROM raw_means WHERE artist_hotness IS NOT NULL)"
)
ARTIST_FEATURE_MEANS_SQL = f"WITH {_MEANS} SELECT * FROM means"
IMPUTE_SONG_FEATURES_SQL = (
    f"WITH {_MEANS} SELECT s.track_id, s.song_id, s.artist_id, s.artist_name, s.title, "
    + ", ".join(f"CASE WHEN s.{c} IS NOT NULL AND NOT isnan(s.{c}) AND NOT isinf(s.{c}) THEN s.{c} ELSE m.{c} END AS {c}"
                for c in ops.SIX)
    + " FROM songs s JOIN means m USING (artist_id)"
)
JAM_COUNTS_SQL = "SELECT track_id, count(*)::BIGINT AS jam_count FROM jams WHERE track_id IS NOT NULL GROUP BY track_id"
PLAY_COUNTS_SQL = (
    "SELECT song_id, sum(plays)::BIGINT AS play_count, count(DISTINCT user_id)::BIGINT AS listeners FROM "
    "(SELECT DISTINCT ON (user_id, song_id) * FROM plays) GROUP BY song_id"
)

_UNLINKED = (
    f"tracks AS (SELECT DISTINCT {_KEY.format(c='artist_name')} AS a, {_KEY.format(c='title')} AS t FROM ({IMPUTE_SONG_FEATURES_SQL})), "
    f"unlinked AS (SELECT artist_key, title_key, sum(downloads)::BIGINT AS downloads FROM ({CLEAN_DOWNLOADS_SQL}) s "
    "WHERE NOT EXISTS (FROM tracks WHERE a = artist_key AND t = title_key) GROUP BY ALL)"
)
_PIECES = "list_distinct([substring(' ' || {k} || ' ', i, 3) for i in range(1, length({k}) + 1)])"
_ALIKE = "len(list_intersect({a}, {b})) / (len({a}) + len({b}) - len(list_intersect({a}, {b})))"
SUGGEST_SALES_MATCHES_SQL = (
    f"WITH {_UNLINKED}, known AS (SELECT a, t, {_PIECES.format(k='a')} AS ap, {_PIECES.format(k='t')} AS tp FROM tracks "
    f"WHERE length(a) > 0 AND length(t) > 0), wanted AS (SELECT *, {_PIECES.format(k='artist_key')} AS wa, "
    f"{_PIECES.format(k='title_key')} AS wt FROM unlinked), artists AS (SELECT w.wa, k.ap, "
    f"{_ALIKE.format(a='w.wa', b='k.ap')} AS likeness FROM (SELECT DISTINCT wa FROM wanted) w, (SELECT DISTINCT ap FROM known) k "
    "WHERE likeness >= 0.5), near AS (SELECT artist_key, title_key, a, t, "
    f"least(artists.likeness, {_ALIKE.format(a='wt', b='tp')}) AS likeness FROM wanted JOIN artists USING (wa) JOIN known USING (ap)), "
    "best AS (SELECT DISTINCT ON (artist_key, title_key) * FROM near WHERE likeness >= 0.5 "
    "ORDER BY artist_key, title_key, likeness DESC, a, t) "
    "SELECT artist_key, title_key, downloads, a AS suggested_artist_key, t AS suggested_title_key, likeness "
    "FROM unlinked LEFT JOIN best USING (artist_key, title_key)"
)


def read_training_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the training table in the four historic layouts, then read all back.

    Every layout becomes the same (layout, label, features) frame, so models
    can be trained on tables saved by any earlier version of the job.
    """
    from pyspark.ml.feature import VectorAssembler

    from tidewater.sources.files import TRAINING_LAYOUTS, read_training_layout, write_training_layout

    base = run_folder(spark, "training_layouts")
    table = stored_training_table(spark, tables_dir).withColumnRenamed("artist_key", "artist").withColumnRenamed(
        "title_key", "title"
    )
    frames = []
    for layout in TRAINING_LAYOUTS:
        path = f"{base}/{layout}"
        write_training_layout(table, path, layout)
        rows = models.model_frame(read_training_layout(spark, path, layout))
        assembled = VectorAssembler(inputCols=ops.FEATURES, outputCol="features").transform(rows)
        frames.append(assembled.select(F.lit(layout).alias("layout"), "label", "features"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
