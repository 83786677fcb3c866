"""Exact token counts at every prefix of a text, by dynamic programming.

A byte-level BPE encoding is right exactly when each two neighbouring tokens
are what their own bytes would be merged into.  So the encoding of a prefix is
the encoding of a shorter prefix plus one last token that fits behind it, and
a table over prefixes, filled from left to right, holds the last token and the
number of tokens of each.  The counts answer how many tokens a truncated text
has, and how much of a text fits a budget, without encoding anything again.
New words are taken in alphabetical order, so that each goes on from the
prefix that it shares with the one before it.

Nulls count as empty texts and have no tokens.  Special tokens that occur in a
text count as one token each, as the tokenizer file declares them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readmitkit.llm.bpe import SPLIT_PATTERN, PieceCache, task_cache

CACHED_PAIRS = 1_600_000
_CONTRACTION = regex.compile(r"'(?:re|ve|ll)").fullmatch


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from code point 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts tokens at prefixes, for a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        letters, vocabulary = byte_letters(), parts["model"]["vocab"]
        self.ids = {bytes(map(letters.__getitem__, word)): i for word, i in vocabulary.items()}
        self.longest = max(map(len, self.ids))
        #: Merged token and its place in the merge order for each mergeable pair, and the reverse.
        self.merged, self.parts = {}, {}
        for order, pair in enumerate(parts["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            token = vocabulary[left + right]
            self.merged[vocabulary[left], vocabulary[right]] = order
            self.parts.setdefault(token, (order, vocabulary[left], vocabulary[right]))
        special = [regex.escape(x["content"]) for x in parts.get("added_tokens", [])]
        self.special = regex.compile("|".join(special) or "(?!)")
        self.fitting: dict[tuple[int, int], bool] = {}
        self.cache = PieceCache(SPLIT_PATTERN, self.piece_totals, sum)

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again.

        Undoes the merges on either side of the border, latest first.  A pair
        across the border that would have been merged before the merge that
        was undone shows that the border could not have lasted.
        """
        pair = (left, right)
        if (known := self.fitting.get(pair)) is not None:
            return known
        none = (-1, 0, 0)
        before, strict = 1 << 60, False
        while True:
            order = self.merged.get((left, right))
            if order is not None and (order < before or order == before and not strict):
                good = False
                break
            a, b = self.parts.get(left, none), self.parts.get(right, none)
            if a[0] < 0 and b[0] < 0:
                good = True
                break
            # Of equal merges, the left one is made first, so the right one is undone first.
            if a[0] > b[0]:
                before, strict, left = a[0], True, a[2]
            else:
                before, strict, right = b[0], False, b[1]
        if len(self.fitting) > CACHED_PAIRS:
            self.fitting.clear()
        self.fitting[pair] = good
        return good

    def _fill(self, piece: bytes, last: list[int], counts: list[int]) -> None:
        """Go on with the last tokens and token counts of a piece's prefixes, up to the whole piece.

        Only one last token fits, so the short ones, which are the likeliest, come first.
        """
        ids, fits = self.ids, self.fits
        for stop in range(len(counts), len(piece) + 1):
            for start in range(stop - 1, max(0, stop - self.longest) - 1, -1):
                token = ids.get(piece[start:stop])
                if token is not None and (start == 0 or fits(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break

    def piece_prefixes(self, piece: bytes) -> list[int]:
        """Token counts of the first 0, 1, ... bytes of a piece."""
        counts = [0]
        self._fill(piece, [-1], counts)
        return counts

    def piece_totals(self, pieces: list[str]) -> Iterator[int]:
        """Token counts of whole pieces, which stand in alphabetical order."""
        last, counts, previous = [-1], [0], b""
        for piece in map(str.encode, pieces):
            shared = next((i for i, (a, b) in enumerate(zip(previous, piece)) if a != b),
                          min(len(previous), len(piece)))
            del last[shared + 1:], counts[shared + 1:]
            self._fill(piece, last, counts)
            previous = piece
            yield counts[-1]

    def totals(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Number of tokens of each whole text: the count at its last prefix."""
        parts = [self.special.split(text or "") for text in texts]
        counts = self.cache.values(chain.from_iterable(parts))
        return (len(part) - 1 + sum(islice(counts, len(part))) for part in parts)

    def prefixes(self, text: str) -> list[int]:
        """Token counts of the first 0, 1, ... characters of a text.

        Each equals what the tokenizer gives for that prefix as a text of its own.
        """
        counts = [0]
        at = total = 0
        gap, before_gap = "", 0
        for found in [*self.special.finditer(text), None]:
            stop, so_far = found.start() if found else len(text), total
            for piece in self.cache.split(text[at:stop]):
                inside = self.piece_prefixes(piece.encode())
                if _CONTRACTION(piece):
                    inside[2] = 2  # an apostrophe and a letter are separate pieces
                ends = accumulate(len(letter.encode()) for letter in piece)
                counts.extend(total + inside[end] for end in ends)
                if gap and piece[0].isspace():  # cut here, the whole gap is one piece
                    run = self.piece_prefixes((gap + piece[0]).encode())[-1]
                    counts[-len(piece)] = before_gap + run
                gap, before_gap = piece if piece.isspace() else "", total
                total += inside[-1]
            if found:
                # A cut special token is plain text, and so belongs to what stands before it.
                counts.extend(so_far + n for n in self.cache.values(
                    text[at:found.start() + n] for n in range(1, len(found[0]))))
                total += 1
                counts.append(total)
                at, gap = found.end(), ""
        return counts


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_counts(text: Column, tokenizer_path: str) -> Column:
    """``array<int>`` with the token count of each prefix, the empty one first."""

    @F.pandas_udf("array<int>")
    def counts(texts: pd.Series) -> pd.Series:
        of = prefix_counter(tokenizer_path).prefixes
        return texts.map(lambda text: of(text or ""))

    return counts(text)


def tokens_after_truncation(counts: Column, characters: int) -> Column:
    """Tokens left when a text is cut after so many characters, from its prefix counts."""
    return F.element_at(counts, F.least(F.lit(characters), F.size(counts) - 1) + 1)


def characters_within_budget(counts: Column, budget: int) -> Column:
    """Length of the longest prefix with at most ``budget`` tokens, from its prefix counts."""
    fitting = F.transform(counts, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fitting)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: UTF-8 bytes, tokens, and whether the text has more than ``limit`` tokens."""

    @F.pandas_udf("long")
    def total(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with task_cache(prefix_counter(tokenizer_path)) as counter:
            for texts in batches:
                yield pd.Series(list(counter.totals(texts)), dtype="int64")

    text = F.col(text_column)
    return (docs.select(F.col(id_column).alias("doc_id"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        total(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
