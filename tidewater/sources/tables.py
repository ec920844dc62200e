"""Typed readers for the project's Parquet tables.

Every table is read with an explicit schema, so a drifting file fails loudly
instead of silently changing types, and so Spark can prune columns and push
filters into the scan without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FLIGHTS = _schema(
    ("year", _I), ("month", _I), ("day", _I), ("day_of_week", _I),
    ("carrier", _S), ("tail_num", _S), ("flight_num", _I),
    ("origin_airport_id", _I), ("origin_seq_id", _I), ("origin_market_id", _I),
    ("origin", _S), ("origin_city", _S), ("origin_state", _S), ("origin_fips", _I),
    ("origin_state_name", _S), ("origin_wac", _I),
    ("dest_airport_id", _I), ("dest_seq_id", _I), ("dest_market_id", _I),
    ("dest", _S), ("dest_city", _S), ("dest_state", _S), ("dest_fips", _I),
    ("dest_state_name", _S), ("dest_wac", _I),
    ("crs_dep", _I), ("dep_time", _I), ("dep_delay", _D), ("crs_arr", _I), ("arr_time", _I),
    ("arr_delay", _D), ("cancelled", _I), ("diverted", _I), ("crs_elapsed", _I),
    ("actual_elapsed", _I), ("distance", _D), ("loaded_at", _TS),
)

ROUTE_REQUESTS = _schema(
    ("request_id", _L), ("year", _I), ("month", _I), ("day", _I),
    ("origin", _S), ("dest", _S), ("requested_at", _TS),
)

SONGS = _schema(
    ("track_id", _S), ("duration", _D), ("loudness", _D), ("tempo", _D), ("key", _I),
    ("key_confidence", _D), ("mode", _I), ("time_signature", _I), ("artist_id", _S),
    ("artist_name", _S), ("familiarity", _D), ("artist_hotness", _D), ("release", _S),
    ("song_id", _S), ("title", _S), ("song_hotness", _D), ("year", _I),
)

ARTIST_TERMS = _schema(("artist_id", _S), ("term", _S))
SIMILAR_ARTISTS = _schema(("artist_id", _S), ("similar_id", _S))
DOWNLOADS = _schema(("artist", _S), ("title", _S), ("price", _D), ("downloads", _L), ("confidence", _S))
JAMS = _schema(("jam_id", _S), ("user_id", _S), ("track_id", _S), ("jammed_at", _TS), ("received_at", _TS))
PLAYS = _schema(("user_id", _S), ("song_id", _S), ("plays", _I))
SONG_QUERIES = _schema(("query_id", _L), ("artist", _S), ("title", _S))
CORPUS_LINES = _schema(("doc_id", _S), ("line_no", _I), ("line", _S))

SCHEMAS: dict[str, T.StructType] = {
    "flights": FLIGHTS,
    "route_requests": ROUTE_REQUESTS,
    "songs": SONGS,
    "artist_terms": ARTIST_TERMS,
    "similar_artists": SIMILAR_ARTISTS,
    "downloads": DOWNLOADS,
    "jams": JAMS,
    "plays": PLAYS,
    "song_queries": SONG_QUERIES,
    "corpus_lines": CORPUS_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name``, one file or a folder of them, as a stream that picks up new files as they land."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern that only the table's own path matches: unlike a plain path, it may name a single file.
    return reader.parquet(table_path(tables_dir, name)[:-1] + "[t]")
