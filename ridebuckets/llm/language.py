"""Language identification by ranked n-gram profiles.

A language's profile is the ranking of its most frequent letter n-grams (one to three letters, words
padded by a space). A text is ranked the same way. Its distance to a profile is the sum over its
n-grams of how far out of place each is, an n-gram the profile lacks counting as the profile's length.
The nearest profile's language is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridebuckets.llm.common import record_batch, text_slices

UNKNOWN = "und"
#: N-grams in a profile, and those of a text that are compared with it.
PROFILE_SIZE = 400
COUNTS = "lang string, gram long, n long"
#: Letters and the marks written on them.
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")
SPACE = ord(" ")


def grams(text: str) -> np.ndarray:
    """All n-grams of a text's words as integers, 21 bits a letter; empty if it has no letter."""
    letters = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not LETTER.search(letters):
        return np.empty(0, np.int64)
    points = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    pairs = points[:-1] << 21 | points[1:]
    return np.concatenate([points[points != SPACE], pairs, pairs[:-1] << 21 | points[2:]])


def ranked(text: str, size: int) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties by the n-gram."""
    values, counts = np.unique(grams(text), return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and slice of rows: how often each n-gram occurs."""
    for rows, texts in text_slices(batches, chars=500_000):
        by_language: dict[str, list[str]] = {}
        for lang, text in zip(rows.column("lang").to_pylist(), texts):
            by_language.setdefault(lang, []).append(text)
        for lang, own in by_language.items():
            values, counts = np.unique(grams("\n".join(own)), return_counts=True)
            yield record_batch(COUNTS, [lang] * len(values), values, counts)


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of every language in ``docs`` (text, lang), most frequent first.

    Counted over every row given. Only the profiles come to the driver: ``size`` numbers a language.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = known.mapInArrow(count_grams, COUNTS).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(own, np.int64) for lang, own in profiles.items()}


class Identifier:
    """Profiles prepared for fast comparison with many texts."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.size = size
        self.languages = sorted(profiles)
        self.orders = [np.argsort(profiles[lang]) for lang in self.languages]
        self.grams = [profiles[lang][order] for lang, order in zip(self.languages, self.orders)]

    def predict(self, text: str) -> tuple[str, float]:
        """The language with the least out-of-place distance, and one minus its share of the greatest."""
        own = ranked(text, self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        places, distances = np.arange(len(own)), []
        for known, order in zip(self.grams, self.orders):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            out = np.where(known[at] == own, np.minimum(np.abs(order[at] - places), self.size), self.size)
            distances.append(out.sum())
        best = int(np.argmin(distances))
        return self.languages[best], float(1 - distances[best] / (self.size * len(own)))


def predictor(profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
    """A function of a text column: the predicted language and its score, as a struct."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(profiles, size)
        for texts in batches:
            yield pd.DataFrame(map(identifier.predict, texts.fillna("")), columns=["lang_pred", "score"])

    return predict


def learned_predictor(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", profile_size: int = PROFILE_SIZE):
    """The predictor learned from the text and language of ``docs``; rows lacking either teach nothing."""
    known = docs.select(docs[text_col].alias("text"), docs[lang_col].alias("lang"))
    return predictor(learn_profiles(known, profile_size), profile_size)


def identify_language(docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text", **learning) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1, higher is nearer) for every row.

    Profiles are learned from the text and language of the rows that ``training`` marks; predictions
    see the text alone. A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there is nothing to learn from. Equal distances go to the alphabetically first language.
    Repeated rows each get their result. ``learning`` goes to ``learned_predictor``.
    """
    predict = learned_predictor(docs.where(training), text_col, **learning)
    found = docs.select(docs[id_col].alias("doc_id"), predict(docs[text_col]).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")
