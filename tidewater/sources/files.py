"""Delimited text writers and readers for exports and stage tables.

Text is written as RFC 4180 CSV: every field quoted, quotes doubled, blanks
kept, so titles with commas, semicolons, quotes or line breaks read back
exactly.  The empty string is written as ``""`` and NULL as a quoted NUL
character, a value that never occurs in text, so both survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NULL_MARKER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": NULL_MARKER,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "emptyValue": "",
    "nullValue": NULL_MARKER,
}

SONG_CLUSTERS_SCHEMA = "centroid_x double, centroid_y double, song_id string, title string, x double, y double"


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    return spark.read.options(**READ_OPTIONS).option("sep", sep).schema(schema).csv(path)


def write_song_clusters(assigned: DataFrame, path: str) -> None:
    write_delimited(assigned.select("centroid_x", "centroid_y", "song_id", "title", "x", "y"), path)


def read_song_clusters(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, SONG_CLUSTERS_SCHEMA)


# Column orders of saved training tables, by layout name.  SIX stands for the
# six track features; counts are integers, price a double.
_SIX = ["familiarity", "artist_hotness", "duration", "loudness", "song_hotness", "tempo"]
TRAINING_LAYOUTS = {
    "counts_first": ["song_id", "play_count", "jam_count", "track_id", "price", "downloads", "confidence", *_SIX],
    "features_first": [*_SIX, "price", "downloads", "confidence", "jam_count", "play_count"],
    "named": ["artist", "title", "track_id", "song_id", *_SIX, "price", "downloads", "confidence", "jam_count",
              "play_count"],
    "keyed": ["key", *_SIX, "price", "downloads"],
}
_TYPES = {"play_count": "bigint", "jam_count": "bigint", "downloads": "bigint", "price": "double",
          **{c: "double" for c in _SIX}}


def layout_schema(layout: str) -> str:
    return ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in TRAINING_LAYOUTS[layout])


def write_training_layout(df: DataFrame, path: str, layout: str) -> None:
    """Save a training table in one of the historic layouts (CSV with a header)."""
    write_delimited(df.select(*TRAINING_LAYOUTS[layout]), path)


def read_training_layout(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a saved training table of ``layout``; repeated rows are dropped."""
    return read_delimited(spark, path, layout_schema(layout)).distinct()


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Every text file under ``path`` as (doc_id, line_no, line).

    ``doc_id`` is the file name and ``line_no`` counts from 1 within a file.
    Files are read with the splittable line reader, so a large file is spread
    over many tasks; line numbers come from each split's own row order plus
    the line counts of the file's earlier splits (one row per split).
    """
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("doc_id"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    in_block = raw.withColumn("_n", F.row_number().over(Window.partitionBy("doc_id", "_block").orderBy("_id")))
    blocks = raw.groupBy("doc_id", "_block").agg(F.count(F.lit(1)).alias("_size"))
    offsets = blocks.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.partitionBy("doc_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("doc_id", "_block", "_offset")
    numbered = in_block.join(offsets, ["doc_id", "_block"])
    return numbered.select("doc_id", (F.col("_offset") + F.col("_n")).cast("int").alias("line_no"), "line")


# Places, counted from 0, of the columns that raw exports hold among others.
FLIGHT_EXPORT = {
    "year": 0, "month": 2, "day": 3, "carrier": 8,
    "origin_airport_id": 11, "origin_seq_id": 12, "origin_market_id": 13, "origin": 14, "origin_city": 15,
    "origin_state": 16, "origin_fips": 17, "origin_state_name": 18, "origin_wac": 19,
    "dest_airport_id": 20, "dest_seq_id": 21, "dest_market_id": 22, "dest": 23, "dest_city": 24,
    "dest_state": 25, "dest_fips": 26, "dest_state_name": 27, "dest_wac": 28,
    "crs_dep": 29, "dep_time": 30, "crs_arr": 40, "arr_time": 41, "arr_delay": 42, "cancelled": 47,
    "crs_elapsed": 50, "actual_elapsed": 51,
}
SONG_EXPORT = {
    "track_id": 0, "duration": 5, "loudness": 6, "tempo": 7, "key": 8, "key_confidence": 9, "artist_id": 16,
    "artist_name": 17, "familiarity": 19, "artist_hotness": 20, "release": 22, "song_id": 23, "title": 24,
    "song_hotness": 25,
}
DOWNLOAD_EXPORT = {"artist": 0, "title": 1, "price": 2, "downloads": 3, "confidence": 4}
JAM_EXPORT = {"jam_id": 0, "track_id": 1}
PLAY_EXPORT = {"user_id": 0, "song_id": 1, "plays": 2}


def read_delimited_table(spark: SparkSession, path: str, name: str, sep: str = ";", header: bool = True, *,
                         places: dict[str, int] | None = None, quoted: bool = True, line_breaks: bool = True) -> DataFrame:
    """A raw delimited export of table ``name`` with its declared types.

    Every field is read as text and converted with ``try_cast`` (through
    double for integers, so ``5.00`` parses), so a malformed value becomes
    NULL instead of failing the job; non-finite numbers become NULL too.
    Header lines repeated inside the files are dropped.

    ``places`` says where in a line each column stands, for exports laid out
    unlike the table; columns it lacks are NULL.  Without ``quoted``, a quote
    is a character like others.  Files that are not quoted, or whose fields
    hold no ``line_breaks``, are split among tasks; others are a task each.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from tidewater.sources.tables import SCHEMAS

    schema = SCHEMAS[name]
    places = places or {f.name: place for place, f in enumerate(schema.fields)}
    held = {place: column for column, place in places.items()}
    fields = [held.get(place, f"_{place}") for place in range(max(held) + 1)]
    as_text = T.StructType([T.StructField(field, T.StringType(), True) for field in fields])
    options = {**READ_OPTIONS, "mode": "PERMISSIVE", "header": str(header).lower(), "sep": sep,
               "multiLine": str(quoted and line_breaks).lower()}
    if not quoted:
        options["quote"] = ""
    raw = spark.read.schema(as_text).options(**options).csv(path)
    first = fields[0]
    raw = raw.filter(F.col(first).isNull() | (F.col(first) != F.lit(first)))
    cols = []
    for f in schema.fields:
        if f.name not in places:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            d = F.expr(f"try_cast(`{f.name}` AS DOUBLE)")
            cols.append(F.when(d == F.floor(d), d).try_cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            d = F.expr(f"try_cast(`{f.name}` AS DOUBLE)")
            cols.append(F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name))
    return raw.select(*cols)
