"""Quality rules: plain counts and a log-likelihood ratio against trusted text.

Words and word pairs are hashed to buckets.  Two multinomials over the buckets
are counted, one over the trusted documents and one over the whole corpus.
A document's score is the logarithm of the ratio of its likelihoods, divided
by the number of its n-grams, so that long and short texts compare.  Every
document is judged by the same threshold; nothing is drawn at random.

Trusted and rejected examples are a bounded sample of the labelled rows,
chosen by a hash of their ids: one half gives the trusted counts, the other
half sets the threshold, at the least of the weighted errors.  Without
labels, documents are judged by the plain rules alone.  Null and empty texts
have no words and fail the plain rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readmitkit.llm.words import Words, mix, text_blocks, windows_within

BUCKETS = 1 << 16
SAMPLE_ROWS = 20_000
_SYMBOLS = b"#*$%&|<>"
_NOT_WORD_CHARACTERS = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])
_NEXT = np.uint64(0x9FB21C651E98DF25)


def ngram_buckets(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text that each belongs to."""
    text = words.text_index()
    pairs = np.flatnonzero(windows_within(words.bounds, 2))
    pair = mix(hashes[pairs] * _NEXT + hashes[np.minimum(pairs + 1, len(hashes) - 1)])
    keys = np.concatenate([hashes, pair]) % np.uint64(BUCKETS)
    return keys.astype(np.int64), np.concatenate([text, text[pairs]])


def repeated_words(words: Words, hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text, the words inside windows of ``size`` words that occur more than once in it."""
    n, starts = len(words.bounds) - 1, np.flatnonzero(windows_within(words.bounds, size))
    if not len(starts):
        return np.zeros(n, dtype=np.int64)
    key = words.text_index()[starts].astype(np.uint64)
    for k in range(size):
        key = mix(key * _NEXT + hashes[starts + k])
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes), dtype=bool)
    repeated = starts[counts[inverse] > 1]
    for k in range(size):
        covered[repeated + k] = True
    return np.bincount(words.text_index()[covered], minlength=n)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def scores(words: Words, hashes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio per n-gram of each text; 0 for texts without words."""
    bucket, text = ngram_buckets(words, hashes)
    n = len(words.bounds) - 1
    total = np.bincount(text, weights=ratios[bucket], minlength=n)
    return total / np.maximum(1, np.bincount(text, minlength=n))


def _ratio_scores(text: Column, ratios: np.ndarray) -> Column:
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        parts = [scores(w := Words(block), w.hashes(), ratios) for _, block in text_blocks(texts)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return scored(text.cast("binary"))


class QualityModel:
    """Log ratios per bucket and the least score that is kept."""

    def __init__(self, ratios: np.ndarray, threshold: float):
        self.ratios, self.threshold = ratios, threshold


def best_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The score that separates good from bad with the least sum of error rates.

    Among equal ones it lies in the middle of the gap; without examples of
    both kinds nothing is rejected.
    """
    if not len(good) or not len(bad):
        return float("-inf")
    cuts = np.unique(np.concatenate([good, bad]))
    good, bad = np.sort(good), np.sort(bad)
    lost = np.searchsorted(good, cuts) / len(good)
    let_in = 1 - np.searchsorted(bad, cuts) / len(bad)
    best = int(np.argmin(lost + let_in))
    return float((cuts[best] + cuts[max(0, best - 1)]) / 2)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    labels = labels.where("quality is not null and doc_id is not null")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = min(1.0, sample_rows / max(1, labels.count()))
    sample = (labels.where(place < share * 1_000_000).groupBy("doc_id")
              .agg(F.max("quality").alias("quality"))
              .withColumn("fits", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0))
    marked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(sample), "doc_id", "left")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            trusted = batch["trusted"].to_numpy(dtype=bool)
            for first, block in text_blocks(batch["text"]):
                words = Words(block)
                bucket, text = ngram_buckets(words, words.hashes())
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[trusted[first + text]], minlength=BUCKETS)
        found = np.flatnonzero(total[0])
        yield pd.DataFrame({"bucket": found, "raw": total[0, found], "trusted": total[1, found]})

    counts = (marked.select("text", F.expr("coalesce(quality = 1 and fits, false)").alias("trusted"))
              .mapInPandas(counted, "bucket long, raw long, trusted long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
              .toPandas())
    table = np.ones((2, BUCKETS))
    table[:, counts["bucket"]] += counts[["raw", "trusted"]].to_numpy().T
    ratios = np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum())
    judged = (marked.where("not fits").select("quality", _ratio_scores(F.col("text"), ratios).alias("score"))
              .toPandas())
    good = judged["quality"] == 1
    return QualityModel(ratios, best_threshold(judged["score"][good].to_numpy(), judged["score"][~good].to_numpy()))


def judged_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: plain counts, whether the plain rules fail, the score and the verdict.

    The plain rules reject texts of fewer than 50 words and texts in which
    more than half of the words lie in repeated windows of three words.
    """
    ratios = model.ratios

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, score double")
    def measured(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for _, block in text_blocks(texts):
            words = Words(block)
            hashes = words.hashes()
            parts.append(pd.DataFrame({
                "n_words": words.counts(),
                "word_chars": [len(t.translate(None, _NOT_WORD_CHARACTERS)) for t in block],
                "n_symbols": [len(t) - len(t.translate(None, _SYMBOLS)) for t in block],
                "n_dup_lines": [repeated_lines(t) for t in block],
                "n_repeat_words": repeated_words(words, hashes),
                "score": scores(words, hashes, ratios)}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])

    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (docs.select("doc_id", measured(F.col("text").cast("binary")).alias("found"))
            .select("doc_id", "found.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold)))
