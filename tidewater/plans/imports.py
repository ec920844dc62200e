"""Import of raw exports, whose columns are known only by their place, into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_folder
from tidewater.sources.files import DOWNLOAD_EXPORT, FLIGHT_EXPORT, JAM_EXPORT, PLAY_EXPORT, SONG_EXPORT, read_delimited_table

#: Separator and columns of the unquoted music exports, by table.
MUSIC_EXPORTS = {"songs": (";", SONG_EXPORT), "downloads": (";", DOWNLOAD_EXPORT), "jams": ("\t", JAM_EXPORT), "plays": ("\t", PLAY_EXPORT)}


def _stored(spark: SparkSession, rows: DataFrame, columns: list[str], path: str) -> DataFrame:
    """``columns`` of ``rows`` as a Parquet table at ``path``, with empty text as NULL."""
    texts = {field.name for field in rows.schema.fields if field.dataType.simpleString() == "string"}
    table = rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in texts else F.col(c) for c in columns])
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def import_flights(spark: SparkSession, export: str) -> DataFrame:
    """The raw flight export at ``export`` as a typed table.

    Every line after the header stays a row: a missing field, or text where a
    number is due, is NULL.
    """
    rows = read_delimited_table(spark, export, "flights", ",", places=FLIGHT_EXPORT, line_breaks=False)
    return _stored(spark, rows, list(FLIGHT_EXPORT), f"{run_folder(spark, 'import_flights')}/flights")


def import_music(spark: SparkSession, exports: str) -> dict[str, DataFrame]:
    """The raw track, sales, jam and play exports in the folder ``exports`` as typed tables, by name.

    These files have no quotes: a quote in a title is part of it and joins no lines.
    """
    out = run_folder(spark, "import_music")
    return {name: _stored(spark, read_delimited_table(spark, f"{exports.rstrip('/')}/{name}", name, sep, places=places, quoted=False),
                          list(places), f"{out}/{name}") for name, (sep, places) in MUSIC_EXPORTS.items()}
