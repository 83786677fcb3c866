"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, word borders
included) by rank.  A text gets the language whose profile is nearest to its
own by the out-of-place distance: the sum, over the text's n-grams, of how far
their ranks are apart, where a missing n-gram counts as a whole profile.

Profiles are learned from all labelled rows.  Texts without a letter, nulls
included, are undetermined (``und``, score 0), as is every text when no row is
labelled.  Equal distances go to the language that comes first in the alphabet.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readmitkit.llm.words import by_task

UNDETERMINED = "und"
PROFILE_SIZE = 400
COUNTED_AT_ONCE = 1_000_000  # characters
_LETTER = np.uint64(21)  # bits of a code point


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool,
                       count=sys.maxunicode + 1)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, as packed code points in rising order, and their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    codes = np.concatenate([codes[:0], [np.uint64(0)], codes, [np.uint64(0)]])
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    one, two = codes[codes > 0], codes[:-1] << _LETTER | codes[1:]
    three = (two[:-1] << _LETTER | codes[2:])[codes[1:-1] > 0] if len(codes) > 2 else two[:0]
    return np.unique(np.concatenate([one, two[two > 0], three]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams; equal counts stand in the order of the n-grams."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Language profiles in one table: the rank of each n-gram in each language."""

    def __init__(self, ranking: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.languages, self.size = sorted(ranking), size
        self.grams = np.unique(np.array([g for x in ranking.values() for g in x], dtype=np.uint64))
        self.ranks = np.full((len(self.grams) + 1, len(ranking)), -1, dtype=np.int64)
        for k, language in enumerate(self.languages):
            found = np.searchsorted(self.grams, np.array(ranking[language], dtype=np.uint64))
            self.ranks[found, k] = np.arange(len(found))

    def nearest(self, text: str) -> tuple[str, float]:
        """Language of a text, and its similarity to that language's profile from 0 to 1."""
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        own = ranked(grams, counts, self.size)
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def _blocks(texts: pd.Series) -> Iterator[str]:
    """Whole texts joined by line ends, so many that a block is not much longer than ``COUNTED_AT_ONCE``."""
    texts = texts[texts.notna()]
    for _, block in texts.groupby(texts.str.len().cumsum() // COUNTED_AT_ONCE):
        yield "\n".join(block)


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from the columns ``text`` and ``lang`` of all rows with a language."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for block in _blocks(texts):
                    grams, counts = ngram_counts(block)
                    yield pd.DataFrame({"lang": language, "gram": grams.astype(np.int64), "n": counts})

    counts = (labelled.where("lang is not null").select("lang", "text")
              .mapInPandas(counted, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
            .orderBy("lang", "place").collect())
    ranking: dict[str, list[int]] = {}
    for row in rows:
        ranking.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranking, size)


def language_of(text: Column, profiles: Profiles) -> Column:
    """Struct ``(lang_pred, score)`` of a text column."""

    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(text or "") for text in texts],
                            columns=["lang_pred", "score"])

    return F.pandas_udf(by_task(found), "lang_pred string, score double")(text)


def held_out_rows(id_column: str = "doc_id", parts: int = 5) -> Column:
    """Whether a row is kept out of learning: a fixed share by the checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % parts == 0


def learning_rows(docs: DataFrame) -> DataFrame:
    """Documents that are not held out."""
    return docs.where(~held_out_rows()).select("text", "lang")


def profiles_of_documents(docs: DataFrame) -> Profiles:
    """Profiles from the documents that are not held out."""
    return learn_profiles(learning_rows(docs))


def least_usual_score(docs: DataFrame, profiles: Profiles) -> float:
    """Half of what 99 % of the labelled documents score in their own language.

    A text below it is in none of the known languages.  Without labels it is 0.
    """
    labelled = learning_rows(docs).where("lang is not null")
    rows = labelled.select("lang", language_of(F.col("text"), profiles).alias("found"))
    right = F.when(F.col("found.lang_pred") == F.col("lang"), F.col("found.score"))
    low = rows.agg(F.percentile_approx(right, 0.01, 10_000)).first()[0]
    return (low or 0.0) / 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    found = language_of(F.col("text"), profiles_of_documents(docs))
    return (docs.select("doc_id", held_out_rows().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))
