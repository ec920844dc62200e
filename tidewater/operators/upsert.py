"""A Parquet table kept as committed versions, for idempotent merges.

Each merge writes a complete new version folder and then appends a one-line
commit record naming the version and the batch it absorbed.  Readers only see
committed versions, so a job stopped mid-merge leaves the table as it was, and
a restarted job that replays a batch already committed skips it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v-{version:08d}"

    def last_commit(self, spark: SparkSession) -> tuple[int, int] | None:
        """(version, batch_id) of the newest commit, or None for a new table."""
        try:
            log = spark.read.schema("version INT, batch_id BIGINT").json(self._commits)
            row = log.agg(F.max(F.struct("version", "batch_id")).alias("m")).collect()[0]["m"]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if row is None else (row["version"], row["batch_id"])

    def read(self, spark: SparkSession) -> DataFrame | None:
        last = self.last_commit(spark)
        return None if last is None else spark.read.parquet(self._version_path(last[0]))

    def merge(
        self,
        spark: SparkSession,
        batch: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> bool:
        """Fold ``batch`` into the table with ``reduce``; False if already merged.

        ``reduce`` maps the union of the stored rows and the new rows to the
        new table; it must be idempotent and order-insensitive.
        """
        last = self.last_commit(spark)
        if last is not None and batch_id <= last[1]:
            return False
        incoming = reduce(batch)
        if last is not None:
            current = spark.read.parquet(self._version_path(last[0]))
            incoming = reduce(current.unionByName(incoming.select(*current.columns)))
        version = 1 if last is None else last[0] + 1
        incoming.write.mode("overwrite").parquet(self._version_path(version))
        record = spark.createDataFrame([(version, batch_id)], "version INT, batch_id BIGINT")
        record.coalesce(1).write.mode("append").json(self._commits)
        return True
