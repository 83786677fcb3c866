"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

A text is split by a pattern into pieces, and each piece is merged on its own.
A segment tree over the piece's byte positions keeps, at its root, the
smallest pair rank and the leftmost position that has it.  A merge changes
three leaves at most: the merged pair, its right part, which is gone, and the
pair of the live neighbour on the left, each in logarithmic time.  Very long
pieces therefore take time in proportion to n log n.

Most pieces are short words, so the trees of many pieces stand in one array and
take each step together.

Nulls count as empty texts and give no ids.  Encodings of pieces are kept while
a task runs, in a cache of bounded size, since most pieces of a corpus repeat.
"""

from __future__ import annotations

import base64
import hashlib
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readmitkit.llm.words import give_back_memory

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
                 r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPACE_RUN = regex.compile(r"\s(?: |\Z)").search
CACHED_BYTES = 96_000_000
ENTRY_BYTES = 200
BLOCK_CHARACTERS = 2_000_000
SHORT_PIECE = 62
PIECES_TOGETHER = 4096
_NO_PAIR = 1 << 62
_POSITION = (1 << 32) - 1


class PieceCache:
    """Values of texts that are put together from the values of their pieces.

    ``learn`` gives the values of new pieces, ``join`` that of a text from
    those of its parts.  ``size`` is about the memory that the values take.
    """

    def __init__(self, pattern: str, learn: Callable[[list[str]], Iterable], join: Callable[[Iterable], object]):
        self.split = regex.compile(pattern).findall
        self.learn, self.join = learn, join
        self.pieces: dict[str, object] = {}
        self.words: dict[str, object] = {}
        self.size = 0

    def clear(self) -> None:
        self.pieces.clear()
        self.words.clear()
        self.size = 0

    def values(self, texts: Iterable[str | None]) -> Iterator:
        """The value of each text, in blocks of bounded size; a missing text counts as an empty one."""
        block, size = [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size > BLOCK_CHARACTERS:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> list:
        """No piece crosses a single space between visible characters, so most
        texts are looked up by what stands between their spaces."""
        split, join, pieces, words = self.split, self.join, self.pieces, self.words
        if self.size > CACHED_BYTES:
            self.clear()
        parts = []
        for text in texts:
            first, *rest = [text] if SPACE_RUN(text) else text.split(" ")
            parts.append((split(first), rest))
        cut = {word: split(" " + word) for word in set().union(*(rest for _, rest in parts)).difference(words)}
        found = set().union(*(first for first, _ in parts), *cut.values())
        new = sorted(found.difference(pieces))
        pieces.update(zip(new, self.learn(new)))
        for word, inside in cut.items():
            words[word] = join(map(pieces.__getitem__, inside))
        # A text without spaces counts twice: as a word, and by its pieces.
        self.size += sum(5 * len(text) + ENTRY_BYTES for text in chain(new, cut))
        return [join(chain(map(pieces.__getitem__, first), map(words.__getitem__, rest))) for first, rest in parts]


class Codec:
    """Encodes texts to token ids and back, by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.cache = PieceCache(pattern, self.merge_all, b"".join)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {(ranks[token[:i]] << 32 | ranks[token[i:]]): rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[pair] for pair in self.pairs.tolist()])

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        return (np.frombuffer(ids, dtype=np.int32) for ids in self.cache.values(texts))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def merge_all(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece, four bytes each; pieces of like length are merged together."""
        data = [piece.encode() for piece in pieces]
        out = [self.ranks[piece].to_bytes(4, sys.byteorder) if piece in self.ranks else None for piece in data]
        left = sorted((i for i, ids in enumerate(out) if ids is None), key=lambda i: len(data[i]))
        while left and len(data[left[-1]]) > SHORT_PIECE:
            i = left.pop()
            out[i] = np.array(self.merge(data[i]), dtype=np.int32).tobytes()
        for start in range(0, len(left), PIECES_TOGETHER):
            some = left[start:start + PIECES_TOGETHER]
            for i, ids in zip(some, self.merge_together([data[i] for i in some])):
                out[i] = ids
        return out

    def _leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Leaves of the pairs of two tokens each; a token of -1 stands for none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.pair_ranks[at] << 32 | position, _NO_PAIR)

    def merge_together(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Token ids of several short pieces, four bytes each, one merge of each at a time.

        Row by row, ``token`` holds the token that starts at each position, and
        ``after`` and ``before`` the positions of its neighbours.  The column
        behind the last byte stands for a missing neighbour on either side.
        """
        n, lengths = len(pieces), np.array([len(piece) for piece in pieces])
        width = int(lengths.max())
        leaves = 1 << width.bit_length()
        data = np.frombuffer(b"".join(piece.ljust(width + 1, b"\0") for piece in pieces), dtype=np.uint8)
        columns = np.arange(width + 1)
        token = np.where(columns < lengths[:, None], self.bytes[data.reshape(n, -1)], -1)
        after, before = np.tile(columns + 1, (n, 1)), np.tile(columns - 1, (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * leaves), _NO_PAIR)
        tree[:, leaves:leaves + width] = self._leaves(token[:, :-1], token[:, 1:], columns[:-1])
        level = leaves // 2
        while level:
            tree[:, level:2 * level] = tree[:, 2 * level:4 * level].reshape(n, level, 2).min(axis=2)
            level //= 2
        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] != _NO_PAIR]):
            best = tree[rows, 1]
            merged, left = best >> 32, best & _POSITION
            right, previous = after[rows, left], before[rows, left]
            stop = after[rows, right]
            token[rows, left], token[rows, right] = merged, -1
            after[rows, left], before[rows, stop] = stop, left
            changed = leaves + np.stack([left, right, previous])
            tree[rows, changed] = np.stack([
                self._leaves(merged, token[rows, stop], left), np.full(len(rows), _NO_PAIR),
                self._leaves(token[rows, previous], merged, previous)])
            while changed[0, 0] > 1:
                changed >>= 1
                tree[rows, changed] = np.minimum(tree[rows, 2 * changed], tree[rows, 2 * changed + 1])
        ids = token[token >= 0].astype(np.int32).tobytes()
        stops = (4 * np.cumsum((token >= 0).sum(axis=1))).tolist()
        return (ids[start:stop] for start, stop in zip([0, *stops], stops))

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece of any length that is not a token itself."""
        ranks, n = self.ranks, len(piece)
        leaves = n - 1
        tree = [_NO_PAIR] * (2 * leaves)
        for i in range(leaves):
            rank = ranks.get(piece[i:i + 2])
            if rank is not None:
                tree[leaves + i] = rank << 32 | i
        for i in range(leaves - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        end = list(range(1, n + 1))
        before = list(range(-1, n))

        def put(position: int, stop: int | None) -> None:
            """Set the rank of the pair that spans ``position`` to ``stop``; None: there is none."""
            rank = ranks.get(piece[position:stop]) if stop and stop - position <= self.longest else None
            value = _NO_PAIR if rank is None else rank << 32 | position
            i = leaves + position
            tree[i] = value
            while i > 1:
                value = min(value, tree[i ^ 1])
                i >>= 1
                if tree[i] == value:
                    break
                tree[i] = value

        while tree[1] != _NO_PAIR:
            left = tree[1] & _POSITION
            right = end[left]
            stop = end[right]
            end[left], before[stop] = stop, left
            if right < leaves:
                put(right, None)
            put(left, end[stop] if stop < n else None)
            if before[left] >= 0:
                put(before[left], stop)
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:end[i]]])
            i = end[i]
        return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@contextmanager
def task_cache(model):
    """Use a model with a piece cache, which is emptied at the end, as workers outlive their tasks."""
    try:
        yield model
    finally:
        model.cache.clear()
        give_back_memory()


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(read_ranks(path))


def encoded(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column as ``array<int>``; null gives an empty array."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_cache(codec(ranks_path)) as model:
            for texts in batches:
                rows = list(model.encode_all(text.as_py() for text in texts))
                stops = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                yield pa.ListArray.from_arrays(stops, np.concatenate(rows or [np.empty(0, np.int32)]))

    return ids(text)


def decoded(ids: Column, ranks_path: str) -> Column:
    """Bytes of an id column; null gives no bytes."""

    @F.pandas_udf("binary")
    def data(rows: pd.Series) -> pd.Series:
        decode = codec(ranks_path).decode
        return rows.map(lambda row: decode([] if row is None else row))

    return data(ids)


def round_trip_digests(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Per row: the number of ids, and digests of the ids and of their decoded bytes.

    Ids are digested as decimal numbers joined by one space.  Rows are neither
    merged nor dropped; repeated rows give repeated results.
    """

    def digest(model: Codec, numbers: dict[int, str], ids: list[int]) -> tuple[int, str, str]:
        listed = " ".join(map(numbers.__getitem__, ids)).encode()
        return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(model.decode(ids)).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with task_cache(codec(ranks_path)) as model:
            numbers = {i: str(i) for i in model.tokens}
            for texts in batches:
                yield pd.DataFrame([digest(model, numbers, ids.tolist()) for ids in model.encode_all(texts)],
                                   columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_column).alias("doc_id"), digests(F.col(text_column)).alias("made"))
            .select("doc_id", "made.*"))
