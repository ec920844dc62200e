"""Language identification in two steps: the family first, then the language within it.

A text becomes a normalised vector of hashed letter n-grams.  Linear support
vector machines, one for each family against the rest, choose the family;
within a family, one machine for each pair of languages votes.  The machines
are fitted on a bounded sample of labelled documents; every document is then
scored over its whole text, in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read
from tidewater.session import run_folder

UNDETERMINED = "und"

#: Family of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "af": "germanic", "da": "germanic", "de": "germanic", "en": "germanic", "is": "germanic", "nl": "germanic",
    "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "gl": "romance", "it": "romance", "pt": "romance",
    "ro": "romance",
    "bg": "slavic", "cs": "slavic", "hr": "slavic", "mk": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic",
    "sl": "slavic", "sr": "slavic", "uk": "slavic",
    "et": "finnic", "fi": "finnic",
    "bn": "indic", "hi": "indic", "mr": "indic", "ne": "indic", "ur": "indic",
}

_SPACE = 32
_LETTERS = 0x33000  # the code points below this hold every letter in common use
_PART = 1 << 16  # letters of a text that are hashed at a time, so that long texts need little memory


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the fitted machines: one row of ``family_weights`` per family, one entry of ``pairs`` per language pair.

    ``least_margin`` is what a text in a learned language reaches.
    """

    families: tuple[str, ...]
    family_weights: np.ndarray
    members: dict[str, tuple[str, ...]]
    pairs: dict[tuple[str, str], np.ndarray]
    features: int
    least_margin: float = 0.0


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(_LETTERS)), bool, _LETTERS)


def letter_ngrams(text: str | None, features: int) -> np.ndarray | None:
    """Normalised hashed counts of a text's runs of 1 to 3 letters, or None if it has no letter.

    Whatever is no letter counts as a word boundary, and boundaries next to
    each other as one, so that mark-up and digits carry no weight.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[np.minimum(codes, _LETTERS - 1)]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.concatenate(([_SPACE], np.where(letter, codes, _SPACE)[keep], [_SPACE])).astype(np.uint32)
    counts = np.zeros(features, np.int64)
    for start in range(0, len(codes), _PART):
        part = codes[start : start + _PART + 2]  # the last two letters only end runs that begin before them
        one = part * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + part[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + part[2:]
        hashes = np.concatenate((one[:_PART], two[:_PART] * np.uint32(0x27D4EB2F), three * np.uint32(0x165667B1)))
        counts += np.bincount((hashes >> np.uint32(8)) % np.uint32(features), minlength=features)
    vector = np.sqrt(counts).astype(np.float32)
    return vector / np.linalg.norm(vector)


def _fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """A linear support vector machine with squared hinge loss and balanced classes; the last weight is the bias."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    rate = np.float32(1 / (4 + penalty))  # twice the largest squared length of a row bounds the curvature
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (np.float32(penalty) * ahead - 2 * ((share * y * slack) @ x))
        ahead = new + np.float32(step / (step + 3)) * (new - weights)
        weights = new
    return weights


def _margin(machines: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """How far the machine that claims a text most puts it on its own side."""
    return (vectors @ machines.T).max(-1)


def _least_margin(x: np.ndarray, groups: np.ndarray, enough: int = 200) -> float:
    """Half the margin that 95% of the texts reach in machines that have not learned from them.

    Texts in other languages lie near the boundary, as nothing speaks for either
    side.  Fifths of the texts are judged by machines fitted on the others, until
    ``enough`` texts are.  With one group there is nothing to tell apart, and it is 0.
    """
    margins = np.empty(0)
    for fifth in range(5):
        out = np.arange(len(x)) % 5 == fifth
        names = sorted(set(groups[~out]))
        if out.any() and len(names) > 1 and len(margins) < enough:
            machines = np.array([_fit_machine(x[~out], groups[~out] == name) for name in names])
            margins = np.append(margins, _margin(machines, np.hstack((x[out], np.ones((out.sum(), 1), np.float32)))))
    return max(float(np.quantile(margins, 0.05) / 2), 0.0) if len(margins) else 0.0


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", *, sample_rows: int = 4000,
        features: int = 2048, families: dict[str, str] = FAMILIES) -> LanguageModel:
    """Fits the machines on about ``sample_rows`` labelled texts at most, spread evenly over the labels.

    Rows without a label or without a letter teach nothing.  A hash of the text
    decides whether a row is drawn, so reruns draw the same.
    """
    texts = labelled.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")).where("label is not null and text is not null")
    # From a file, Spark knows that the counts are small and joins them without moving the texts.
    path = f"{run_folder(labelled.sparkSession, 'labels')}/counts"
    texts.groupBy("label").agg(F.count("*").alias("rows")).coalesce(1).write.parquet(path)
    sizes = labelled.sparkSession.read.schema("label string, rows long").parquet(path)
    per_label = max(1, sample_rows // max(sizes.count(), 1))
    drawn = texts.join(sizes, "label").withColumn("drawn", F.xxhash64("text"))
    sample = drawn.where((F.col("drawn") / 2.0**64 + 0.5) * F.col("rows") < per_label).dropDuplicates(["label", "drawn"])

    def vectors(batches):
        for batch in batches:
            found = [(label, v.tobytes()) for label, text in zip(batch["label"], batch["text"])
                     if (v := letter_ngrams(text, features)) is not None]
            yield pd.DataFrame(found, columns=["label", "vector"])

    rows = sample.select("label", "text").mapInPandas(vectors, "label string, vector binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["vector"])))
    langs = np.array([r["label"] for r in rows], dtype=object)
    x = np.frombuffer(b"".join(bytes(r["vector"]) for r in rows), np.float32).reshape(len(rows), features)
    family = np.array([families.get(label, label) for label in langs], dtype=object)
    names = tuple(sorted(set(family)))
    members = {name: tuple(sorted(set(langs[family == name]))) for name in names}
    weights = np.array([_fit_machine(x, family == name) for name in names]) if len(names) > 1 else np.zeros((len(names), features + 1))
    pairs = {}
    for name in names:
        for a, b in combinations(members[name], 2):
            both = (langs == a) | (langs == b)
            pairs[a, b] = _fit_machine(x[both], langs[both] == a)
    return LanguageModel(names, weights, members, pairs, features, _least_margin(x, family if len(names) > 1 else langs))


def _sure(margin: float) -> float:
    return 1 / (1 + np.exp(-4 * margin))


def predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The language of one text and how sure the machines are, from 0 to 1."""
    vector = letter_ngrams(text, model.features)
    if vector is None or not model.families:
        return UNDETERMINED, 0.0
    vector = np.append(vector, np.float32(1))
    margins = model.family_weights @ vector
    best = int(np.argmax(margins))
    score = _sure(margins[best] - np.delete(margins, best).max()) if len(margins) > 1 else 1.0
    langs = model.members[model.families[best]]
    votes = dict.fromkeys(langs, 0)
    sure = dict.fromkeys(langs, 1.0)
    for a, b in combinations(langs, 2):
        p = _sure(float(model.pairs[a, b] @ vector))
        votes[a if p >= 0.5 else b] += 1
        sure[a], sure[b] = min(sure[a], p), min(sure[b], 1 - p)
    lang = max(langs, key=lambda name: (votes[name], sure[name]))
    return lang, float(score * sure[lang])


def is_known(model: LanguageModel, text: str | None) -> bool:
    """Whether a text is like those that the model has learned from.

    The family machines decide, or those of the language pairs if there is one
    family.  A close relative of a learned language passes.
    """
    vector = letter_ngrams(text, model.features)
    if vector is None or not model.families:
        return False
    machines = model.family_weights
    if len(model.families) == 1:
        machines = np.array([side * weights for weights in model.pairs.values() for side in (1, -1)])
    return not len(machines) or bool(_margin(machines, np.append(vector, np.float32(1))) >= model.least_margin)


def language_of(model: LanguageModel, text_col: str = "text") -> F.Column:
    """The predicted language and score of each text, as a struct column of ``lang`` and ``score``."""
    def scored(texts: pa.Array) -> pa.Array:
        # One text at a time becomes a Python string, not the whole batch.
        found = [predict(model, text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return F.arrow_udf(scored, "lang string, score double")(F.col(text_col))


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (replaced if it has such columns).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.  Other columns stay.
    """
    guessed = df.withColumn("_guess", language_of(model, text_col))
    return guessed.withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}).drop("_guess")


def held_out() -> F.Column:
    """True for the third of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that learned from two thirds of the labels."""
    documents = read(spark, tables_dir, "documents")
    model = fit(documents.where(~held_out()))
    return identify(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def keep_identified(documents: DataFrame, min_score: float = 0.25) -> DataFrame:
    """The documents in a language that the labels name; a missing label is filled in.

    Goes: what has no letters, what is unlike all labelled languages, and what
    scores below ``min_score`` because it fits several of them.  If no document
    has a label, every document with letters stays.
    """
    model = fit(documents)
    if not model.families:
        return documents.where(F.col("text").rlike(r"\p{L}"))

    def known_language(text: str | None) -> str | None:
        lang, score = predict(model, text)
        return lang if score >= min_score and is_known(model, text) else None

    # One text at a time becomes a Python string, not the whole batch.
    guess = F.arrow_udf(lambda texts: pa.array([known_language(text.as_py()) for text in texts], pa.string()), "string")
    found = documents.withColumn("_guess", guess("text")).where("_guess is not null")
    return found.withColumn("lang", F.coalesce("lang", "_guess")).drop("_guess")
