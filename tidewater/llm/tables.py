"""Readers of the tables that the jobs of this package use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``tables_dir``, with the columns its files have."""
    return spark.read.parquet(table_path(tables_dir, name))
