"""Recommendations from listening totals."""

import json
import math

from pyspark.sql import functions as F
from tidewater.operators.sequence import numbered


def test_numbers_have_no_gaps(spark):
    rows = spark.createDataFrame([(f"u{i * 7919 % 500:03}",) for i in range(900)], "user_id string").repartition(6)
    got = sorted(map(tuple, numbered(rows, "user_id").collect()))
    assert got == [(f"u{i:03}", i) for i in range(500)]
