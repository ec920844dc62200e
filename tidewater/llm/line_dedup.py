"""Removal of lines that many documents repeat, with levelled sorted runs of line hashes.

Documents pass in batches, from the newest id to the oldest.  The keys of all
lines met so far lie in sorted runs in the shared folder.  Each batch is
merge-joined with the runs: keys that they lack become a run of their own, with
the newest document of the batch as keeper of the line; keys that they hold are
repeats and only add to the number of documents.  Once a level has ``fanout``
runs, they are merged into one run of the next level, so a batch meets few runs
however many came before.

Everything is DataFrame code; only hashes are shuffled until the repeated
lines of each document are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read
from tidewater.session import run_folder

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """A line without ASCII blanks at its ends and with A to Z in lower case."""
    return F.translate(F.trim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(line: Column, min_chars: int) -> Column:
    """Two 64-bit hashes of a line's key, or null if the key is too short to count."""
    key = line_key(line)
    return F.when(F.char_length(key) >= min_chars, F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))


class SortedRuns:
    """Sorted runs of line hashes in one folder, in levels of growing size; no key is in two runs.

    A row holds a key, the number of documents with it in its batch, and the newest of them.
    """

    _SCHEMA = "h1 long, h2 long, docs long, keeper long, run int, repeated boolean"

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[int]] = [[]]
        self._written = 0

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self.folder) if self._written else self.spark.createDataFrame([], self._SCHEMA)

    def _runs(self, numbers: list[int]) -> DataFrame:
        return self._stored().where(F.col("run").isin(numbers) & ~F.col("repeated")).drop("run", "repeated")

    def rows(self) -> DataFrame:
        """Every key once, as its first batch had it."""
        return self._runs([number for level in self.levels for number in level])

    def repeats(self) -> DataFrame:
        """Keys that a batch found in the runs, once for each such batch."""
        return self._stored().where("repeated").drop("run", "repeated")

    def add(self, keys: DataFrame) -> None:
        """Stores the keys that no run holds as a new run, the others as repeats, and merges full levels."""
        held = self.rows().select(*_KEY, F.lit(True).alias("held")).hint("merge")
        met = keys.join(held, _KEY, "left").withColumn("repeated", F.col("held").isNotNull()).drop("held")
        self.levels[0].append(self._write(met))
        for depth, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            merged = self._write(self._runs(level).repartition(*_KEY).withColumn("repeated", F.lit(False)))
            self.levels[depth] = []
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(merged)

    def _write(self, rows: DataFrame) -> int:
        self._written += 1
        path = f"{self.folder}/run={self._written}"
        rows.sortWithinPartitions("repeated", *_KEY).write.partitionBy("repeated").parquet(path)
        return self._written


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_docs: int = 5,
                   min_chars: int = 40, batches: int = 4, fanout: int = 3) -> DataFrame:
    """The hashes (array ``dropped``) of the lines that each document loses; documents that lose none are absent."""
    spark = documents.sparkSession
    folder = run_folder(spark, "line-runs")
    documents = documents.where(F.col(id_col).isNotNull())
    edges = documents.select(F.percentile_approx(id_col, [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    edges = sorted(set(edges))
    batch = sum((F.when(F.col("doc") > edge, 1).otherwise(0) for edge in edges), F.lit(0))

    found = F.array_distinct(F.transform(_lines(F.col(text_col)), lambda line: _hashes(line, min_chars)))
    held = documents.select(F.col(id_col).alias("doc"), F.explode(found).alias("key")).where("key is not null")
    held.select("doc", "key.*").distinct().withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/held")
    held = spark.read.schema("doc long, h1 long, h2 long, batch int").parquet(f"{folder}/held")

    runs = SortedRuns(spark, f"{folder}/runs", fanout)
    for number in reversed(range(len(edges) + 1)):
        keys = held.where(F.col("batch") == number).groupBy(*_KEY)
        runs.add(keys.agg(F.count("*").alias("docs"), F.max("doc").alias("keeper")))
    again = runs.repeats().groupBy(*_KEY).agg(F.sum("docs").alias("more"))
    common = runs.rows().join(again, _KEY, "left").where(F.col("docs") + F.coalesce("more", F.lit(0)) >= min_docs)
    common.select(*_KEY, "keeper").write.parquet(f"{folder}/common")
    common = spark.read.schema("h1 long, h2 long, keeper long").parquet(f"{folder}/common")
    # The next grouping is by document, so Spark may split the rows of a line that very many documents hold.
    lost = held.join(common, _KEY).where("doc <> keeper")
    return lost.groupBy(F.col("doc").alias(id_col)).agg(F.collect_list(F.struct(*_KEY)).alias("dropped"))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_docs: int = 5,
                        min_chars: int = 40, kept_col: str = "kept", **options) -> DataFrame:
    """``documents`` with the text that stays, ``n_lines`` before and ``n_dropped``.

    A line goes if its key has at least ``min_chars`` code points and occurs
    in at least ``min_docs`` documents, except in the document with the
    largest id that holds it, where every copy stays.  A null text is one empty
    line.  Rows that repeat an id count as one document and each stay a row.
    A row without an id is left as it is.  Columns named like the new ones are
    replaced.
    """
    lost = repeated_lines(documents, id_col, text_col, min_docs=min_docs, min_chars=min_chars, **options)
    lost = lost.select(F.col(id_col).alias("_doc"), F.col("dropped").alias("_dropped"))
    joined = documents.join(lost, F.col(id_col) == F.col("_doc"), "left")
    lines = _lines(F.col(text_col))
    stay = F.when(F.col("_dropped").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.coalesce(F.array_contains(F.col("_dropped"), _hashes(line, min_chars)), F.lit(False))))
    return (joined.withColumn("_stay", stay)
            .withColumns({"n_lines": F.size(lines).cast("long"), "n_dropped": (F.size(lines) - F.size("_stay")).cast("long"),
                          kept_col: F.array_join("_stay", "\n")})
            .drop("_doc", "_dropped", "_stay"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many it loses as repeats, and a digest of the text that stays."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with only the lines that stay as their text, and ``n_chars`` to match."""
    kept = drop_repeated_lines(documents.withColumnsRenamed({"n_lines": "_n_lines", "n_dropped": "_n_dropped"}), kept_col="_kept")
    changed = kept.withColumns({"text": F.when(F.col("n_dropped") > 0, F.col("_kept")).otherwise(F.col("text"))})
    changed = changed.drop("_kept", "n_lines", "n_dropped").withColumnsRenamed({"_n_lines": "n_lines", "_n_dropped": "n_dropped"})
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(*documents.columns)
