import math
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tidewater.session import local_session

TABLES = [
    "flights", "route_requests", "songs", "artist_terms", "similar_artists", "downloads", "jams", "plays",
    "song_queries", "corpus_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tidewater-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_equal(got, want):
    """Equal as multisets of rows; doubles agree to 1e-9."""
    g = sorted((tuple(r) for r in got), key=lambda r: repr(tuple(norm(v) for v in r)))
    w = sorted((tuple(r) for r in want), key=lambda r: repr(tuple(norm(v) for v in r)))
    assert len(g) == len(w), (len(g), len(w))
    bad = [(a, b) for a, b in zip(g, w) if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:5]


def run_folders(spark, job: str) -> set[str]:
    """The run folders of ``job`` under the session's checkpoint folder."""
    import glob

    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    return set(glob.glob(f"{base}/{job}-*"))
