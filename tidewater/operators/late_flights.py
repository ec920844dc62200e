"""How likely a flight is to arrive late, from what is known when it is scheduled."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = ["year", "month", "day", "carrier", "flight_num", "origin", "dest", "crs_dep", "crs_arr"]
_KINDS = ["carrier", "origin", "dest", "month_name", "dep_hour", "arr_hour"]


def late() -> Column:
    """True for a cancelled flight and for one that arrived after its scheduled time."""
    return F.coalesce(F.col("cancelled") == 1, F.lit(False)) | F.coalesce(F.col("arr_delay") > 0, F.lit(False))


def _with_kinds(flights: DataFrame) -> DataFrame:
    return flights.withColumns({
        "month_name": F.col("month").cast("string"),
        "dep_hour": F.floor(F.col("crs_dep") / 100).cast("string"),
        "arr_hour": F.floor(F.col("crs_arr") / 100).cast("string"),
    })


def fit_lateness(flights: DataFrame, penalty: float = 0.01) -> PipelineModel:
    """A logistic model of ``late`` on carrier, airports, month and scheduled hours.

    Flights alike in all of these are counted first, so the passes of the fit
    read one weighted row for each kind of flight.  Carriers and airports that
    are not in ``flights`` later get no effect of their own.
    """
    counted = _with_kinds(flights).groupBy(*_KINDS, "late").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    places, flags = [f"{c}_at" for c in _KINDS], [f"{c}_is" for c in _KINDS]
    return Pipeline(stages=[
        StringIndexer(inputCols=_KINDS, outputCols=places, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=places, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LogisticRegression(labelCol="label", weightCol="weight", regParam=penalty, standardization=False),
    ]).fit(counted.withColumn("label", F.col("late").cast("double")))


def with_chance(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Adds ``chance``, the probability that each flight is late."""
    scored = model.transform(_with_kinds(flights))
    return scored.select(*flights.columns, vector_to_array("probability")[1].alias("chance"))
