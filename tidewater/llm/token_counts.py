"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one counts wrongly, because tokens merge across their
borders.  Here the whole text is encoded once, the tokens are mapped back to
their place in the text, and each token is given to one section.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read

#: How the vocabulary's encoder splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of blanks so long that the encoder's own pattern would overflow its stack.
_LONG_RUN = re.compile(r"(?<=\S)[^\S\x1c-\x1f]{10000,}|^[^\S\x1c-\x1f]{10000,}")
_SCHEMA = "id long, named boolean, section int, start int, end int, n_tokens long"


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file's content, and the number of bytes of each token."""
    pairs = [line.split() for line in ranks.splitlines() if line.strip()]
    tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    for token, rank in tokens.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={}), lengths


def _encoded(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text.

    A run of blanks is one piece up to its last blank, which belongs to what
    follows, so long runs are cut out there and merged on their own.
    """
    tokens, start = [], 0
    for run in _LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoder.encode_ordinary(text[start : run.start()])
        tokens += encoder._encode_single_piece(text[run.start() : end])
        start = end
    return tokens + encoder.encode_ordinary(text[start:])


def token_starts(text: str, ranks: bytes) -> np.ndarray:
    """For each token of ``text``, the code point that its first byte belongs to."""
    encoder, lengths = _encoder(ranks)
    sizes = lengths[np.array(_encoded(encoder, text), np.int64)]
    if text.isascii():
        return np.cumsum(sizes) - sizes
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return (np.cumsum((raw & 0xC0) != 0x80) - 1)[np.cumsum(sizes) - sizes]


def counts_by_section(starts: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens of each section, and those outside all: an interval join of two sorted lists.

    A token belongs to the section that holds its first character, also where it
    reaches into the next one.  ``begins`` must ascend and sections not overlap.
    """
    section = np.searchsorted(begins, starts, "right") - 1
    # An empty section shares its begin with the next one, which search finds first.
    inside = (section >= 0) & (starts < ends[section]) if len(begins) else np.zeros(len(starts), bool)
    return np.bincount(section[inside], minlength=len(begins)), int((~inside).sum())


def count_tokens(documents: DataFrame, ranks: Broadcast[bytes], id_col: str = "doc_id", text_col: str = "text",
                 sections_col: str | None = None) -> DataFrame:
    """A row for each section of each document: ``section``, ``start``, ``end`` and ``n_tokens``.

    ``sections_col`` holds an array of structs of ``start`` and ``end`` (in code
    points, end excluded, ascending, without overlap).  Without it, sections are
    the paragraphs, each with the line break after it.  Tokens outside all
    sections are counted in a row with section -1, so a document's counts always
    add up to the length of its encoding.  A null or empty text has one empty
    section.  Repeated rows are counted as often as they occur.
    """
    given = F.col(sections_col) if sections_col else F.lit(None).cast("array<struct<start:int,end:int>>")
    number = F.col(id_col).cast("long")
    rows = documents.select(F.coalesce(number, F.lit(0)).alias("id"), number.isNotNull().alias("named"), F.col(text_col).alias("text"),
                            given.alias("sections"))

    def counted(batches):
        for batch in batches:
            parts = []
            for number, named, text, sections in zip(batch["id"], batch["named"], batch["text"], batch["sections"]):
                text = text or ""
                if sections_col:
                    spans = np.array([(s["start"], s["end"]) for s in (sections if sections is not None else ())], np.int64).reshape(-1, 2)
                    begins, ends = spans.T
                else:
                    sizes = np.array([len(line) + 1 for line in text.split("\n")], np.int64)
                    sizes[-1] -= 1
                    ends = np.cumsum(sizes)
                    begins = ends - sizes
                counts, outside = counts_by_section(token_starts(text, ranks.value), begins, ends)
                parts.append((np.full(len(counts), number), np.full(len(counts), named), np.arange(len(counts)), begins, ends, counts))
                if outside:
                    parts.append(([number], [named], [-1], [0], [len(text)], [outside]))
            columns = [np.concatenate(column) for column in zip(*parts)] if parts else [[]] * 6
            yield pd.DataFrame(dict(zip(("id", "named", "section", "start", "end", "n_tokens"), columns)))

    counts = rows.mapInPandas(counted, _SCHEMA)
    return counts.select(F.when(F.col("named"), F.col("id")).alias(id_col), "section", "start", "end", "n_tokens")


def paragraph_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """The number of tokens of every paragraph of every document.

    ``ranks_path`` is a byte-pair rank file; by default the multilingual one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    return count_tokens(read(spark, tables_dir, "documents"), ranks)
