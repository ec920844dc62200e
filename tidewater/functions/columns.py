"""Small column builders used across the workloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """True when the value is a real number: not NULL, NaN or infinite."""
    x = col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))


def finite_or_null(c: str | Column) -> Column:
    """The value when finite, else NULL."""
    return F.when(finite(c), col(c))


def non_empty(c: str | Column) -> Column:
    """True when the string is neither NULL nor empty."""
    x = col(c)
    return F.coalesce(x.isNotNull() & (F.length(x) > 0), F.lit(False))


def holds(condition: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(condition, F.lit(False))


def hhmm_minutes(c: str | Column) -> Column:
    """Local clock time written as hhmm, as minutes since midnight (2400 stays 1440)."""
    x = col(c)
    return F.floor(x / 100) * 60 + F.pmod(x, F.lit(100))


def ranked_top(df, order: list[Column], n: int, rank_col: str = "rank"):
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows),
    so no full sort happens; the rank is numbered on the n survivors only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
