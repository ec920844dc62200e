"""Best-fit packing of documents into fixed-length training sequences, with conflicts.

Two texts of one source or of one duplicate cluster never share a sequence.
Documents are dealt to tasks of bounded size by a hash of their id.  Each task
packs its own, the longest first: it looks for the fullest sequence with room
for the text and goes on to the next fuller-by-less until one has no conflict.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read

_WORD = re.compile(r"\S+")
_COLUMNS = "bin_id long, position int, doc_id long, piece int, n_tokens int, source string, text string"


class Bins:
    """Open sequences in order of the room left, each with a bitmap of what it holds.

    A tree over the room from 0 to ``capacity`` keeps, for each range, the bits
    that all its sequences have in common.  A text that has one of them fits
    none of the range, so a search steps over it at once.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.common = [-1] * (2 * self.leaves)  # -1, all bits: nothing here
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]
        self.holds: list[int] = []

    def place(self, length: int, bits: int) -> int:
        """The number of the sequence that takes a text; ``bits`` are those of its source and cluster."""
        room, number = self._tightest(length, bits << 1 | 1)
        if number is None:
            room, number = self.capacity, len(self.holds)
            self.holds.append(0)
        else:
            self.open[room].remove(number)
            self._refresh(room)
        self.holds[number] |= bits << 1
        if room > length:
            self.open[room - length].append(number)
            self._refresh(room - length)
        return number

    def _refresh(self, room: int) -> None:
        common = -1
        for number in self.open[room]:
            common &= self.holds[number]
        node = room + self.leaves
        self.common[node] = common
        while node > 1:
            node >>= 1
            self.common[node] = self.common[2 * node] & self.common[2 * node + 1]

    def _tightest(self, length: int, bits: int) -> tuple[int, int | None]:
        node = length + self.leaves
        while node:
            found = self._within(node, bits)
            if found:
                return found
            while node & 1:
                node >>= 1
            node += bool(node)
        return 0, None

    def _within(self, node: int, bits: int) -> tuple[int, int] | None:
        if self.common[node] & bits:
            return None
        if node >= self.leaves:
            room = node - self.leaves
            return next(((room, number) for number in self.open[room] if not self.holds[number] & bits), None)
        return self._within(2 * node, bits) or self._within(2 * node + 1, bits)


def _pieces(text: str, capacity: int) -> list[tuple[int, str]]:
    """Lengths and texts of the parts of a text; together they are the text. The last one has the end mark."""
    starts = [m.start() for m in _WORD.finditer(text)]
    cuts = [0, *starts[capacity::capacity], len(text)]
    lengths = [capacity] * (len(cuts) - 2)
    last = len(starts) - sum(lengths) + 1
    if last > capacity:  # the end mark alone has no room
        return [*((n, text[a:b]) for n, a, b in zip([*lengths, capacity], cuts, cuts[1:])), (1, "")]
    return [(n, text[a:b]) for n, a, b in zip([*lengths, last], cuts, cuts[1:])]


def _bits(values: list) -> tuple[list[int], int]:
    """A bit for each value that occurs more than once, 0 for the others, and the number of bits."""
    bit = {value: 1 << k for k, value in enumerate(v for v, n in Counter(values).items() if n > 1)}
    return [bit.get(value, 0) for value in values], len(bit)


def _pack(rows: pd.DataFrame, capacity: int, task: int) -> pd.DataFrame:
    pieces = []
    for number, named, source, cluster, text in zip(rows["doc_id"], rows["named"], rows["source"], rows["cluster"], rows["text"]):
        text = text or ""
        cluster = cluster or xxhash.xxh3_128_hexdigest(" ".join(text.lower().split()).encode("utf-8", "surrogatepass"))
        pieces += [(length, number, k, source, cluster, part, named) for k, (length, part) in enumerate(_pieces(text, capacity))]
    pieces.sort(key=lambda p: (-p[0], p[1], p[2], p[4]))
    sources, width = _bits([p[3] for p in pieces])
    clusters, _ = _bits([p[4] for p in pieces])
    bins, filled, out = Bins(capacity), Counter(), []
    for (length, number, k, source, _, part, named), one, two in zip(pieces, sources, clusters):
        home = bins.place(length, one | two << width)
        out.append(((task << 32) + home, filled[home], number, k, length, source, part, named))
        filled[home] += 1
    return pd.DataFrame(out, columns=[*(c.split()[0] for c in _COLUMNS.split(", ")), "named"])


def pack(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         cluster_col: str | None = None, *, capacity: int = 2048, task_rows: int = 8000, task_chars: int = 64_000_000) -> DataFrame:
    """Sequences of at most ``capacity`` tokens: a row for each text in them.

    Tokens are words and an end mark for each document.  A longer document is
    cut between words into pieces, which joined again are its text.  Without
    ``cluster_col``, texts that differ only in case and white space are
    duplicates.  A missing source is a source like others; a null or empty text
    takes the room of its end mark; repeated rows are packed as often as they occur,
    and rows without an id like others.
    """
    cluster = F.col(cluster_col).cast("string") if cluster_col else F.lit(None).cast("string")
    number = F.col(id_col).cast("long")
    # A missing id travels as 0 beside a mark: pandas would turn all ids of its task into floating-point numbers.
    rows = documents.select(F.coalesce(number, F.lit(0)).alias("doc_id"), number.isNotNull().alias("named"), F.col(source_col).cast("string").alias("source"),
                            cluster.alias("cluster"), F.col(text_col).alias("text"))
    count, chars = rows.agg(F.count("*"), F.sum(F.char_length("text"))).first()
    tasks = max(1, -(-count // task_rows), -(-(chars or 0) // task_chars))

    def packed(batches):
        held = list(batches)
        if held:
            done = _pack(pd.concat(held, ignore_index=True), capacity, TaskContext.get().partitionId())
            for start in range(0, len(done), 500):  # so that the texts are not held twice on their way out
                yield done.iloc[start : start + 500]

    placed = rows.repartition(tasks, F.when(F.col("named"), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))).mapInPandas(packed, _COLUMNS + ", named boolean")
    return placed.withColumn("doc_id", F.when(F.col("named"), F.col("doc_id"))).drop("named")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(read(spark, tables_dir, "documents"))
