"""Token ids of whole documents and back, with pieces of text that documents share encoded once.

A rolling hash of the last few characters decides where a text is cut, so equal
passages are cut alike wherever they stand.  A worker encodes each distinct chunk
once and keeps its ids.  Where two chunks meet, the characters around the cut are
encoded apart and together; if the ids differ, the chunks are joined and encoded
again as one, until every join agrees.  The ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from tidewater.llm.tables import read

WINDOW = 12  # characters that the rolling hash sees
_OUTSIDE = 0x110000  # stands for places before and after a text; no character has this number
_CHUNK_BYTES, _WORD_BYTES = 40_000_000, 100_000_000  # what a worker keeps of chunks and of words before it drops them, older words first
_YIELD_BYTES = 2_000_000
_AT_ONCE = 500  # words encoded in one call


def cut_places(text: str, begins: np.ndarray, one_in: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places before blanks that follow a word, in texts that stand one after another in ``text`` and start at ``begins``.

    Also, which of them, about one in ``one_in``, end a chunk, and a number for
    the two characters before and after each place.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.insert(codes, np.repeat([*begins, len(codes)], WINDOW), np.uint32(_OUTSIDE))
    blank = (codes == 32) | (codes == 10)
    places = np.flatnonzero(blank[1:] & ~blank[:-1] & (codes[:-1] != _OUTSIDE)) + 1
    rolled = np.zeros(len(places), np.uint32)
    for back in range(WINDOW, 0, -1):
        rolled = rolled * np.uint32(0x01000193) + codes[places - back]
    ends = ((rolled * np.uint32(0x9E3779B1)) >> np.uint32(16)) % np.uint32(one_in) == 0
    # A character takes 21 bits and the blank, one of two, a single bit.
    around = codes[places - 2].astype(np.uint64)
    for seen, bits in ((codes[places - 1], 21), (codes[places] == 10, 1), (codes[places + 1], 21)):
        around = around << np.uint64(bits) | seen.astype(np.uint64)
    gaps = np.searchsorted(begins + WINDOW * np.arange(len(begins)), places, "right") * WINDOW
    return places - gaps, ends, around


def _items(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist


class ChunkEncoder:
    """Encodes texts with a tokenizer: each distinct chunk once, and each distinct word of new chunks once."""

    def __init__(self, tokenizer: Tokenizer, words_per_chunk: int = 64):
        self.tokenizer, self.words_per_chunk = tokenizer, words_per_chunk
        self.agreeing: dict[str, bool] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[bytes, bytes] = {}
        self._older: list[tuple[pa.Array, pa.Array]] = []
        self._chunk_size = self._word_size = 0
        added = tokenizer.get_added_tokens_decoder()
        # A special token that holds or swallows blanks could reach across a cut.
        self._spanning = [token.content for token in added.values()
                          if token.lstrip or token.rstrip or any(c.isspace() for c in token.content)]
        # Words with such a character could hold a part of a special token.
        self._starts = re.compile("[" + re.escape("".join({token.content[0] for token in added.values()})) + "]") if added else None
        self._parting = next(((number, token.content) for number, token in added.items() if self._parts(number, token)), None)

    def _parts(self, number: int, token: AddedToken) -> bool:
        """Whether texts on both sides of ``token`` are encoded as if they stood alone."""
        if token.normalized or token.single_word or token.content in self._spanning:
            return False
        alone, both = ([*encoding.ids] for encoding in self.tokenizer.encode_batch_fast(
            [" a", f" a{token.content} a{token.content}a"], add_special_tokens=False))
        last = self.tokenizer.encode("a", add_special_tokens=False).ids
        return both == [*alone, number, *alone, number, *last]

    def _ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; many short texts are encoded in one call, with a special token between them."""
        if not self._parting:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in found]
        number, token = self._parting
        packed: dict[str, bytes] = {}
        plain = [text for text in texts if not self._starts.search(text)]
        for start in range(0, len(plain), _AT_ONCE):
            some = plain[start : start + _AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([token.join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = [*(np.flatnonzero(ids == number) * 4).tolist(), ids.nbytes]
            data = ids.tobytes()
            packed.update((text, data[a:b]) for text, a, b in zip(some, [0, *(end + 4 for end in ends)], ends))
        for text in texts:
            if text not in packed:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                packed[text] = struct.pack(f"<{len(ids)}I", *ids)
        return [packed[text] for text in texts]

    def _clean_cuts(self, text: str, begins: Sequence[int] = (0,)) -> tuple[list[int], list[int]]:
        """Where ``text`` can be cut so that the ids of its parts, one after another, are its own; and which of these cuts end a chunk.

        It may hold several texts, which start at ``begins``.  What stands around
        each cut is encoded in two parts and as one.  Where the ids differ, the cut
        goes, and what it parted is encoded again as one.
        """
        borders = np.array([*begins, len(text)])
        places, ends, around = cut_places(text, borders[:-1], self.words_per_chunk)
        if self._spanning:
            whole = [any(token in text[a:b] for token in self._spanning) for a, b in zip(borders.tolist(), borders[1:].tolist())]
            free = ~np.array(whole, bool)[np.searchsorted(borders, places, "right") - 1]
            places, ends, around = places[free], ends[free], around[free]
        _, first, kind = np.unique(around, return_index=True, return_inverse=True)
        at = places[first]
        inside = np.searchsorted(borders, at, "right")
        lows, highs = np.maximum(at - 2, borders[inside - 1]), np.minimum(at + 2, borders[np.minimum(inside, len(borders) - 1)])
        near = [text[low:high] for low, high in zip(lows.tolist(), highs.tolist())]
        new = {a: i for a, i in zip(near, (at - lows).tolist()) if a not in self.agreeing}
        if new:
            ids = self._ids([part for a, i in new.items() for part in (a[:i], a[i:], a)])
            self.agreeing.update((a, ids[3 * k] + ids[3 * k + 1] == ids[3 * k + 2]) for k, a in enumerate(new))
            self._word_size += 150 * len(new)
        agree = np.array([self.agreeing[a] for a in near], bool)[kind]
        cuts = np.concatenate([borders, places[agree]])
        order = cuts.argsort(kind="stable")
        closing = np.concatenate([np.ones(len(borders), bool), ends[agree]])[order]
        return cuts[order].tolist(), np.flatnonzero(closing).tolist()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self._chunk_size > _CHUNK_BYTES:
            self.chunks, self._chunk_size = {}, 0
        if self._word_size > _WORD_BYTES / 4:
            self._pack_words()
        filled = [text for text in texts if text]
        if not filled:
            return [self._ids([""])[0] for _ in texts]
        joined, borders = "".join(filled), [0, *accumulate(map(len, filled))]
        cuts, ends = self._clean_cuts(joined, borders[:-1])
        first = np.searchsorted(np.array(cuts)[ends], borders).tolist()
        data = joined.encode("utf-8", "surrogatepass")
        characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        places = np.append(characters, len(data))[cuts].astype(np.int32)
        closing = places[ends].tolist()
        found = [data[i:j] for i, j in zip(closing, closing[1:])]
        new = {chunk: k for k, chunk in enumerate(found) if chunk not in self.chunks}
        if new:
            self._add_chunks(new, data, places, np.array(ends))
        ids = iter([b"".join(map(self.chunks.__getitem__, found[i:j])) for i, j in zip(first, first[1:])])
        return [next(ids) if text else self._ids([""])[0] for text in texts]

    def _add_chunks(self, new: dict[bytes, int], data: bytes, places: np.ndarray, ends: np.ndarray) -> None:
        """Keeps the ids of chunks of ``data``, given with their numbers; words lie between ``places``, chunks between those at ``ends``."""
        sizes, chosen = np.diff(ends), np.zeros(len(ends) - 1, bool)
        chosen[list(new.values())] = True
        words = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        words = words.filter(pa.array(np.repeat(chosen, sizes))).dictionary_encode()
        different = _items(words.dictionary)
        known = {word: self.words[word] for word in different if word in self.words}
        missing = pa.array([word for word in different if word not in known], pa.binary())
        for older, ids in self._older:
            at = pc.index_in(missing, value_set=older)
            known.update(zip(_items(missing.filter(at.is_valid())), _items(ids.take(at.drop_null()))))
            missing = missing.filter(at.is_null())
        unknown = _items(missing)
        added = dict(zip(unknown, self._ids([word.decode("utf-8", "surrogatepass") for word in unknown])))
        self.words |= added
        self._word_size += sum(len(word) + len(ids) + 120 for word, ids in added.items())
        known |= added
        ids = pa.array(map(known.__getitem__, different), pa.binary(), size=len(different)).take(words.indices)
        borders = np.frombuffer(ids.buffers()[1], np.int32)[np.append(0, sizes[chosen].cumsum())].tolist()
        packed = ids.buffers()[2].to_pybytes()
        for chunk, start, end in zip(sorted(new, key=new.get), borders, borders[1:]):
            self.chunks[chunk] = packed[start:end]
            self._chunk_size += len(chunk) + end - start + 200

    def _pack_words(self) -> None:
        """Moves the words to arrays, where they take a fifth of the memory, and drops the oldest ones beyond its bound."""
        self._older.insert(0, (pa.array(self.words.keys(), pa.binary(), size=len(self.words)), pa.array(self.words.values(), pa.binary(), size=len(self.words))))
        self.agreeing, self.words, self._word_size = {}, {}, 0
        while sum(words.nbytes + ids.nbytes for words, ids in self._older) > _WORD_BYTES * 3 / 4:
            self._older.pop()


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> ChunkEncoder:
    """The encoder of a tokenizer file's content; padding and truncation it may name are left out."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return ChunkEncoder(tokenizer)


def _with_columns(rows: DataFrame, column: str, work: Callable[[pa.Array], list[pa.Array]], added: str) -> DataFrame:
    """``rows`` with the columns that ``work`` makes of ``column`` in its place, a few million characters at a time."""
    kept = rows.drop(column)
    schema = StructType(kept.schema.fields + StructType.fromDDL(added).fields)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(column)
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            ends = np.flatnonzero(np.diff(sizes // _YIELD_BYTES, append=-1)) + 1
            for start, end in zip([0, *ends[:-1]], ends):
                part = batch.slice(start, end - start)
                others = [part.column(i) for i in range(part.num_columns) if i != place]
                yield pa.RecordBatch.from_arrays(others + work(part.column(place)), names=schema.names)

    return rows.mapInArrow(mapped, schema)


def encode_documents(documents: DataFrame, vocabulary: Broadcast[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row its id, ``n_tokens`` and ``token_ids``, as the tokenizer encodes the whole text without adding special tokens.

    ``vocabulary`` is the content of a file of the tokenizers library.
    ``token_ids`` holds little-endian unsigned 32-bit integers.  A null text is
    encoded as an empty one.  Repeated rows and rows without an id each stay a row.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        ids = _encoder(vocabulary.value).encode_all([text or "" for text in texts.to_pylist()])
        return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _with_columns(rows, "text", work, "n_tokens long, token_ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: Broadcast[str], ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the tokenizer makes of ``ids_col``, special tokens included; null ids give null.

    A column named ``text_col`` is replaced.
    """

    def work(ids: pa.Array) -> list[pa.Array]:
        tokenizer = _encoder(vocabulary.value).tokenizer
        texts = [None if i is None else tokenizer.decode(np.frombuffer(i, "<u4").tolist(), skip_special_tokens=False)
                 for i in ids.to_pylist()]
        return [pa.array(texts, pa.string())]

    rows = encoded.drop(text_col).withColumn("_ids", F.col(ids_col))
    return _with_columns(rows, "_ids", work, f"`{text_col}` string")


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """A tokenizer file for all workers; by default the word vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: its number of tokens, a digest of their ids, and one of the text that they decode to."""
    vocabulary = read_vocabulary(spark, vocabulary_path)
    tokens = decode_documents(encode_documents(read(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
