"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length 1 and cut in two halves, and each half has a code
book of its own.  A pair of centroids, one of each book, names a cell.  A query
visits cells in order of the summed distance of its halves to the two
centroids, which a heap yields one by one, until the visited cells hold enough
entries.  The entries are then ranked by their exact cosine.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.tables import read
from tidewater.session import run_folder

_FOUND = "query_id long, vec_id long, score double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ book.T + (book**2).sum(1)


def _code_book(points: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """Centroids of a k-means clustering."""
    points = np.unique(points, axis=0)
    book = points[np.random.default_rng(0).permutation(len(points))[:size]]
    for _ in range(steps):
        nearest = _distances(points, book).argmin(1)
        counts = np.bincount(nearest, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def cells_by_distance(first: np.ndarray, second: np.ndarray):
    """Index pairs in order of ``first[i] + second[j]``."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heappop(heap)
        yield int(a[i]), int(b[j])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heappush(heap, (first[a[i]] + second[b[j]], i, j))


def usable(vector: F.Column) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: F.Column, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 5,
            share: float = 0.5, entries: int = 3000, cell_rows: int = 10, most_centroids: int = 256,
            sample_rows: int = 20_000, block_rows: int = 4096, query_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` holds for: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the exact cosine; ties go to the smaller id.  A query visits
    cells until they hold ``entries`` different vectors and ``share`` of all, so
    it always finds ``k`` rows if there are as many.  Vectors without clusters
    need about half for a recall above 0.9; for clustered ones far less will do.  Code books come from about ``sample_rows``
    vectors; every row is indexed.  Vectors that are null, zero or not finite take
    no part, nor do those of another length than most.  Rows that repeat an id are
    one entry each, but never a neighbour of their own id.

    A task compares about ``query_rows`` queries with ``block_rows`` entries at a
    time, however many there are of either.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector-index")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("query")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width, count = (common["n"], common["count"]) if common else (1, 0)
    rows = rows.where(F.size("vector") == width)
    if not count:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))

    drawn = rows.where((F.xxhash64("vector") / 2.0**64 + 0.5) * count <= sample_rows).select("vector").distinct().toPandas()
    points = _unit(_matrix(drawn["vector"] if len(drawn) else pd.Series([rows.first()["vector"]])))
    points = points[np.lexsort(points.T)]
    half, size = max(1, width // 2), int(min(most_centroids, max(1, round((count / cell_rows) ** 0.5))))
    books = _code_book(points[:, :half], size), _code_book(points[:, half:], size)

    def halves(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        units = _unit(_matrix(vectors))
        return _distances(units[:, :half], books[0]), _distances(units[:, half:], books[1])

    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        first, second = halves(vectors)
        return pd.Series(first.argmin(1) * len(books[1]) + second.argmin(1))

    # Of equal vectors, only the k + 1 smallest ids can be among the k nearest of any row.
    smallest = Window.partitionBy("vector").orderBy("id")
    entry = rows.select("id", "vector").distinct().withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1).drop("n")
    entry.withColumn("cell", cell_of("vector")).write.parquet(f"{folder}/entries")
    entry = spark.read.schema("id long, vector array<double>, cell int").parquet(f"{folder}/entries")
    # At most most_centroids squared cells.
    held = np.zeros((len(books[0]), len(books[1])), np.int64)
    for row in entry.groupBy("cell").count().collect():
        held[divmod(row["cell"], held.shape[1])] = row["count"]
    enough = max(entries + k + 1, share * held.sum())
    blocks = -(-held.sum(1) // block_rows)

    def visits(batches):
        for batch in batches:
            found = []
            first, second = halves(batch["vector"]) if len(batch) else ((), ())
            for number, vector, one, two in zip(batch["id"], batch["vector"], first, second):
                seen, visited = 0, np.zeros(held.shape, bool)
                for cell in cells_by_distance(one, two):
                    visited[cell] = True
                    seen += held[cell]
                    if seen >= enough:
                        break
                found += [(number, vector, i, block, visited[i].tobytes())
                          for i in (visited & (held > 0)).any(1).nonzero()[0] for block in range(blocks[i])]
            yield pd.DataFrame(found, columns=["id", "vector", "first", "block", "visited"])

    asked = rows.where("query").select("id", "vector")
    n_asked = asked.count()
    # A search for cells is long for its few bytes, so the number of tasks follows the queries.
    tasks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_asked // 64)))
    visit = asked.repartition(tasks, "id").distinct().mapInPandas(
        visits, "id long, vector array<double>, first int, block int, visited binary")

    @F.pandas_udf("int")
    def block_of(first: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series((hashes.to_numpy() % blocks[first.to_numpy()]).astype(np.int32))

    def rank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        """The best of the entries that share a first centroid, among those whose second one the query visits."""
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or entries.empty:
            return pd.DataFrame(columns=columns)
        entries = entries.sort_values("id")
        ids, units, second = entries["id"].to_numpy(), _unit(_matrix(entries["vector"])), entries["second"].to_numpy()
        found = []
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            wanted = _unit(_matrix(part["vector"]))
            rough = wanted @ units.T
            visited = np.frombuffer(b"".join(part["visited"]), bool).reshape(len(part), -1)
            rough[~visited[:, second] | (part["id"].to_numpy()[:, None] == ids)] = -np.inf
            least = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1] - 1e-9
            for number, vector, near in zip(part["id"], wanted, (rough >= least[:, None]) & (rough > -np.inf)):
                near = near.nonzero()[0]
                scores = np.clip((units[near] * vector).sum(1), -1, 1)
                found += [(number, ids[near[b]], scores[b]) for b in np.argsort(-scores, kind="stable")[:k]]
        return pd.DataFrame(found, columns=columns)

    entry = entry.withColumns({"first": F.floor(F.col("cell") / held.shape[1]).cast("int"), "second": F.col("cell") % held.shape[1]})
    entry = entry.withColumn("block", block_of("first", F.xxhash64("id")))
    # Queries come in parts of bounded size; each part meets its own copy of the entries.
    parts = max(1, -(-n_asked // query_rows))
    visit = visit.withColumn("part", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(parts)).cast("int"))
    entry = entry.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    task = ["first", "block", "part"]
    found = visit.groupBy(*task).cogroup(entry.groupBy(*task)).applyInPandas(rank, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
