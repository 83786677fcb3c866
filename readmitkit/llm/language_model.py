"""Scoring texts with a language model kept in log-frequency Bloom filters.

The model is a word bigram model with absolute discounting.  Its filters hold,
for each n-gram, one entry per level of its quantised logarithmic count; a
lookup asks for level 1, 2, ... until one is missing.  A count therefore costs
no stored n-gram and no number, only a few bits.  What the pairs of a first word
leave of its count is kept in the same way, and is shared out by the second
word's own probability.  Counts of pairs are rounded down and those of first
words up, so the probabilities after a word never sum to more than one, apart
from the filters' rare false hits.

The filters hold all n-grams of the training texts, however rare.  They are
split by n-gram hash into shards of bounded size, whose number grows with the
texts, so they are too large to broadcast.  Instead texts are taken in blocks,
each block sends its distinct n-grams to their shards, and the levels found
there come back to the block.  The filters can be kept, and texts that arrive
later are then scored from them alone.  Exact word counts for the plain unigram score take the
same way.  Pairs are kept in the shard of their first word; only those of the
most frequent words are spread over all shards, and what they leave is added up.

Words are runs of characters other than ASCII white space, with ASCII letters
in lower case; each text ends with an end token.  Null and empty texts have
just that token.  Repeated rows count repeatedly in learning.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.llm.words import BLOCK_BYTES, Words, mix, text_blocks
from readmitkit.session import checkpoint_dir, path_in

TEXT_BYTES = 8 * BLOCK_BYTES
SHARD_BYTES = 64 * BLOCK_BYTES
LEAST_SHARDS = 1024
RATIO = 1.25
#: So many words for each shard have their pairs spread over all shards.
SPREAD_WORDS = 4
DISCOUNT = 0.75
BITS_PER_ENTRY = 16
END = mix(np.array([0xE17D], dtype=np.uint64))[0]
_PAIR, _LEFT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_SPREAD = 1 << 31
_LEVEL = 0x27D4EB2F165667C5
#: Block number of the rows that hold a filter.
_FILTER = -1
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
           "score double")
_STORED = "block long, shard int, a binary, b binary, c binary, d binary"


class LogFrequencyFilter:
    """Bloom filter that maps keys to small levels, one entry for each level up to a key's own."""

    def __init__(self, slots: np.ndarray):
        self.slots, self.bits = slots, len(slots).bit_length() - 1

    @classmethod
    def of(cls, keys: np.ndarray, levels: np.ndarray) -> LogFrequencyFilter:
        """A filter that holds each key's level."""
        entries = int(levels.sum())
        model = cls(np.zeros(1 << max(10, (entries * BITS_PER_ENTRY // 64).bit_length()), dtype=np.uint64))
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            slot, mask = model._place(keys, level)
            np.bitwise_or.at(model.slots, slot, mask)
        return model

    def _place(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        x = mix(keys + np.uint64(level * _LEVEL % (1 << 64)))
        mask = np.uint64(1) << (x & np.uint64(63))
        for shift in (6, 12, 18):
            mask |= np.uint64(1) << (x >> np.uint64(shift) & np.uint64(63))
        return (x >> np.uint64(64 - self.bits)).astype(np.int64), mask

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, found by repeated membership tests; 0 for keys without an entry."""
        found = np.zeros(len(keys), dtype=np.uint8)
        left, level = np.arange(len(keys)), 1
        while len(left) and level < 256:
            slot, mask = self._place(keys[left], level)
            left = left[self.slots[slot] & mask == mask]
            found[left] = level
            level += 1
        return found


def _level(counts: np.ndarray) -> np.ndarray:
    """Level of each count: 0 for none, and one more for each factor of ``RATIO``."""
    return np.where(counts > 0, 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(RATIO) + 1e-9), 0).astype(np.int64)


_STEPS = RATIO ** np.arange(257.0)
#: Least and largest count of each level.
LEAST = np.concatenate([[0.0], np.ceil(_STEPS[:255] - 1e-6)])
LARGEST = np.concatenate([[0.0], np.maximum(LEAST[1:], np.ceil(_STEPS[1:256] - 1e-6) - 1)])


def tokens_of(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each with its end token, and where each text's tokens stop."""
    words = Words([text.lower() for text in block])
    stops = words.bounds[1:] + np.arange(1, len(block) + 1)
    tokens = np.full(stops[-1], END, dtype=np.uint64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[stops - 1] = False
    tokens[inside] = words.hashes()
    return tokens, stops


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the stretches of an array between ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values in all rows of a binary column, and the bounds of each row's own."""
    rows = column.to_pylist()
    size = np.dtype(kind).itemsize
    return (np.frombuffer(b"".join(rows), dtype=kind),
            np.cumsum([0, *(len(row) // size for row in rows)]))


class TextBlock:
    """Tokens of some texts as places in the sorted list of their distinct words."""

    def __init__(self, words: bytes, places: bytes, stops: bytes, rows: bytes):
        self.words = np.frombuffer(words, dtype=np.uint64)
        # Places are stored byte by byte: first the lowest byte of all, and so on.
        planes = np.frombuffer(places, dtype=np.uint8).reshape(4, -1)
        self.place = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
        self.stops = np.frombuffer(stops, dtype=np.int64)
        self.lengths = np.diff(self.stops, prepend=0)
        self.ids = np.frombuffer(rows[:8 * len(self.stops)], dtype=np.int64)
        self.held_out, self.no_id = np.frombuffer(rows[8 * len(self.stops):], dtype=bool).reshape(2, -1)
        self.before = np.concatenate([self.place[-1:], self.place[:-1]])  # texts follow an end token


class Shards:
    """Where words and pairs are kept; ``spread`` are the words whose pairs are in all shards, in rising order."""

    def __init__(self, number: int, spread: np.ndarray):
        self.number, self.spread = number, spread
        self.edges = np.array([(s << 64) // number for s in range(1, number)], dtype=np.uint64)

    def spread_place(self, words: np.ndarray) -> np.ndarray:
        """Position of each word among the spread ones, or -1."""
        if not len(self.spread):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.spread, words), len(self.spread) - 1)
        return np.where(self.spread[at] == words, at, -1)

    def pairs(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of a block by shard: keys, first words' places and shards; and each token's pair."""
        both, pair = np.unique(block.before.astype(np.uint64) << np.uint64(32) | block.place, return_inverse=True)
        first = (both >> np.uint64(32)).astype(np.int64)
        keys = mix(block.words[first] * _PAIR + block.words[both & np.uint64(0xFFFFFFFF)])
        spread = self.spread_place(block.words)[first] >= 0
        shard = np.searchsorted(self.edges, np.where(spread, keys, block.words[first]), side="right")
        order = np.argsort(shard, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return keys[order], first[order], shard[order], rank[pair]


def _stored_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, block in text_blocks(batch.column(2).to_pylist(), TEXT_BYTES):
            tokens, stops = tokens_of(block)
            words, place = np.unique(tokens, return_inverse=True)
            ids, held_out = (batch.column(i).slice(start, len(block)) for i in range(2))
            flags = [held_out.to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)]
            values = [words, place.astype(np.uint32).view(np.uint8).reshape(-1, 4).T, stops.astype(np.int64)]
            rows = ids.fill_null(0).to_numpy().tobytes() + np.concatenate(flags).astype(bool).tobytes()
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([number]), "shard": pa.array([-1], pa.int32()),
                **{name: pa.array([x.tobytes()], pa.binary()) for name, x in zip("abc", values, strict=True)},
                "d": pa.array([rows], pa.binary())})
            number += 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, TextBlock]]:
    for batch in batches:
        for number, *parts in zip(*(batch.column(name).to_pylist() for name in ("block", *"abcd")), strict=True):
            yield number, TextBlock(*parts)


def _frequent(shards: int):
    """Words of each block that may be among the most frequent ones, with their counts."""

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches):
            counts = np.bincount(block.place)
            many = counts * 2 * SPREAD_WORDS * shards >= len(block.place)
            yield pa.RecordBatch.from_arrays([pa.array(block.words[many].view(np.int64)), pa.array(counts[many])],
                                             ["word", "n"])

    return frequent


def _questions(shards: Shards):
    """Distinct words and pairs of each block, with their counts in training texts, by shard."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _blocks(batches):
            learned = np.repeat(~block.held_out, block.lengths)
            keys, first, shard, pair = shards.pairs(block)
            word_shard = np.searchsorted(shards.edges, block.words, side="right")
            # Only shards that hold something of this block get a row.
            asked_of = np.union1d(word_shard, shard)
            words = np.append(np.searchsorted(word_shard, asked_of), len(block.words))
            pairs = np.append(np.searchsorted(shard, asked_of), len(shard))
            counts = [np.bincount(place[learned], minlength=n).astype(np.uint32)
                      for place, n in ((block.place, len(block.words)), (pair, len(keys)))]
            # A first word is given by its place in the row's own words, or among the spread ones.
            spread = shards.spread_place(block.words)[first]
            own = first - words[np.searchsorted(asked_of, shard)]
            first = np.where(spread >= 0, spread + _SPREAD, own).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(asked_of), number)), pa.array(asked_of.astype(np.int32)),
                 _cut(block.words, words), _cut(counts[0], words), _cut(keys, pairs), _cut(counts[1], pairs),
                 _cut(first, pairs)], ["block", "shard", *"abcde"])

    return asked


def _answers(spread: int, keep: bool):
    """Build one shard's filter and look up what each block asks of it; ``keep`` adds a row with the filter."""

    def answered(table: pa.Table) -> pa.Table:
        (words, word_rows), (pairs, pair_rows) = (_joined(table[name], np.uint64) for name in "ac")
        words, word = np.unique(words, return_inverse=True)
        pairs, one, pair = np.unique(pairs, return_index=True, return_inverse=True)
        counts, pair_counts = (np.bincount(place, weights=_joined(table[name], np.uint32)[0], minlength=n).astype(
            np.int64) for place, name, n in ((word, "b", len(words)), (pair, "d", len(pairs))))
        levels, pair_levels = _level(counts), _level(pair_counts)
        first = _joined(table["e"], np.uint32)[0][one].astype(np.int64)
        own = first < _SPREAD
        row = np.searchsorted(pair_rows, one[own], side="right") - 1
        used = np.where(pair_counts > 0, LEAST[pair_levels] - DISCOUNT, 0.0)
        left = LARGEST[levels] - np.bincount(word[word_rows[row] + first[own]], weights=used[own],
                                             minlength=len(words))
        # In quarters, which are whole numbers.
        model = LogFrequencyFilter.of(np.concatenate([words, pairs, words * _LEFT]),
                                      np.concatenate([levels, pair_levels, _level(4 * left)]))
        sums = np.bincount(first[~own] - _SPREAD, weights=used[~own], minlength=spread).astype(np.float64)
        top, none = np.arange(table.num_rows) == 0, [None] * (table.num_rows - 1)
        some = np.flatnonzero(sums)
        answers = pa.table({
            "block": table["block"], "shard": table["shard"],
            "a": _cut(model.levels(words)[word], word_rows), "b": _cut(counts[word], word_rows),
            "c": _cut(model.levels(pairs)[pair], pair_rows),
            "d": _cut(model.levels(words * _LEFT)[word], word_rows),
            "tokens": pa.array(top * counts.sum()), "types": pa.array(top * np.count_nonzero(counts)),
            "first": pa.array([some, *none], pa.list_(pa.int64())),
            "used": pa.array([sums[some], *none], pa.list_(pa.float64()))})
        if not keep:
            return answers
        row = {"block": _FILTER, "shard": table["shard"][0].as_py(), "a": model.slots.tobytes(), "tokens": 0, "types": 0}
        return pa.concat_tables([answers, pa.Table.from_pylist([row], answers.schema)])

    return answered


def _looked_up(questions: pa.Table, filters: pa.Table) -> pa.Table:
    """What a kept filter holds of each block's words and pairs; nothing if no text had any of the shard's."""
    (words, word_rows), (pairs, pair_rows) = (_joined(questions[name], np.uint64) for name in "ac")
    slots = filters["slots"][0].as_py() if filters.num_rows else bytes(8)
    model = LogFrequencyFilter(np.frombuffer(slots, dtype=np.uint64))
    levels = model.levels(words)
    return pa.table({
        "block": questions["block"], "shard": questions["shard"], "a": _cut(levels, word_rows),
        "b": _cut(LEAST[levels].astype(np.int64), word_rows), "c": _cut(model.levels(pairs), pair_rows),
        "d": _cut(model.levels(words * _LEFT), word_rows)})


def _scored(shards: Shards, used: np.ndarray, tokens: int, types: int):
    """Scores of a block's texts from the block and the answers of all shards."""

    def scored(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        block = TextBlock(*(table[name][0].as_py() for name in "abcd"))
        answers = table.slice(1)
        levels, counts, pair_levels, left_levels = (_joined(answers[name], kind)[0] for name, kind in (
            ("a", np.uint8), ("b", np.int64), ("c", np.uint8), ("d", np.uint8)))
        pair = shards.pairs(block)[3]
        spread = shards.spread_place(block.words)
        context, left = LARGEST[levels], LEAST[left_levels] / 4
        left[spread >= 0] = context[spread >= 0] - used[spread[spread >= 0]]
        new = (context == 0) | (left <= 0)
        context[new] = left[new] = 1.0
        single = (LEAST[levels] + 1) / (tokens + types + 1)
        direct = np.where(pair_levels > 0, LEAST[pair_levels] - DISCOUNT, 0.0)
        log = np.log10((direct[pair] + left[block.before] * single[block.place]) / context[block.before])
        gain = np.log10(counts + 1.0) - np.log10(tokens + types + 1)
        known, gain, score = (np.add.reduceat(x, block.stops - block.lengths) for x in (
            (counts > 0).astype(np.int64)[block.place], gain[block.place], log))
        return pa.table({
            "doc_id": pa.array(block.ids, mask=block.no_id), "held_out": pa.array(block.held_out),
            "n_tokens": pa.array(block.lengths), "n_known": pa.array(known),
            "train_tokens": pa.array(np.full(len(known), tokens)), "base_score": pa.array(gain),
            "score": pa.array(score)})

    return scored


def held_out_rows(id_column: str = "doc_id", parts: int = 7, part: int = 2) -> Column:
    """Whether a row is kept out of learning, by the checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % parts == part


def _writer(spark: SparkSession) -> Callable[[DataFrame, str], DataFrame]:
    """Writes rows to a new shared folder under a name and reads them back."""
    folder = path_in(checkpoint_dir(spark), f"language-model-{uuid.uuid4().hex}")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = path_in(folder, name)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return stored


def _text_rows(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"),
                       F.col("text").cast("binary").alias("text"))


def score_documents(docs: DataFrame, keep_in: str | None = None) -> DataFrame:
    """Learn from the documents that are not held out, and score all of them.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of exact unigram counts with one added to each.  The model is written to the
    new folder ``keep_in``, if given, for ``score_new_documents``.
    """
    spark = docs.sparkSession
    stored = _writer(spark)
    rows = _text_rows(docs, F.coalesce(held_out_rows(), F.lit(False)))
    blocks = stored(rows.mapInArrow(_stored_blocks, _STORED), "blocks")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = max(LEAST_SHARDS, size // SHARD_BYTES)
    frequent = (blocks.mapInArrow(_frequent(number), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "word").limit(SPREAD_WORDS * number).collect())
    shards = Shards(number, np.sort(np.array([row["word"] for row in frequent], dtype=np.int64).view(np.uint64)))
    answers = stored(blocks.mapInArrow(_questions(shards), f"{_STORED}, e binary").groupBy("shard").applyInArrow(
        _answers(len(frequent), keep_in is not None),
        f"{_STORED}, tokens long, types long, first array<long>, used array<double>"), "answers")
    tokens, types = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types"))).first()
    used = np.zeros(len(frequent))
    sums = (answers.select(F.explode(F.arrays_zip("first", "used")).alias("pairs"))
            .groupBy("pairs.first").agg(F.sum("pairs.used").alias("used")))
    for row in sums.collect():  # at most one row for each spread word
        used[row["first"]] = row["used"]
    if keep_in is not None:
        answers.where(F.col("block") == _FILTER).select("shard", F.col("a").alias("slots")).write.parquet(
            path_in(keep_in, "filters"))
        spark.createDataFrame([(number, tokens, types, shards.spread.tobytes(), used.tobytes())],
                              "shards long, tokens long, types long, spread binary, used binary").coalesce(1).write.parquet(
            path_in(keep_in, "totals"))
        answers = answers.where(F.col("block") != _FILTER)
    return (blocks.unionByName(answers.select(*blocks.columns)).groupBy("block")
            .applyInArrow(_scored(shards, used, tokens, types), _SCORES))


def score_new_documents(docs: DataFrame, kept_in: str) -> DataFrame:
    """Score documents by a model that ``score_documents`` kept, without learning again.

    Returns doc_id, n_tokens, n_known (tokens that the filters hold) and score.
    A text gets the score that it would have got as a held-out one.
    """
    spark = docs.sparkSession
    stored = _writer(spark)
    totals = spark.read.parquet(path_in(kept_in, "totals")).first()
    shards = Shards(totals["shards"], np.frombuffer(totals["spread"], dtype=np.uint64))
    blocks = stored(_text_rows(docs, F.lit(True)).mapInArrow(_stored_blocks, _STORED), "blocks")
    filters = spark.read.parquet(path_in(kept_in, "filters"))
    answers = (blocks.mapInArrow(_questions(shards), f"{_STORED}, e binary").groupBy("shard")
               .cogroup(filters.groupBy("shard")).applyInArrow(_looked_up, _STORED))
    return (blocks.unionByName(answers).groupBy("block")
            .applyInArrow(_scored(shards, np.frombuffer(totals["used"]), totals["tokens"], totals["types"]), _SCORES)
            .select("doc_id", "n_tokens", "n_known", "score"))
