"""Near-duplicate documents by SimHash fingerprints, compared in bit slices.

A fingerprint has a bit set where more than half of a text's word shingles
have it set in their 64-bit hash.  Two fingerprints that differ in at most r
bits agree in at least two of r + 2 blocks of bits, so comparing fingerprints
that share two blocks finds every pair; no pair within the radius is lost.

Fingerprints that share two blocks are compared in bit slices: the k-th bits
of all of them lie side by side, one XOR gives the k-th difference of many
pairs, and carry-save adders keep their running distances as counters spread
over a few bit vectors.  Stretches in which every pair is beyond the radius
are dropped before the next bits are added.

Equal fingerprints are merged first, so thousands of copies cost one row.
Groups of many different fingerprints are dealt to slots, and each two slots
meet in a group of their own, so no task gets a whole large group.

Null and empty texts, and texts without a word, have fingerprint zero and are
linked like any others.  Repeated rows of a document are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readmitkit.llm.components import connected_components
from readmitkit.llm.words import by_task, word_lists
from readmitkit.session import checkpoint_dir

HASH_SEED = 42
SLOT_SIZE = 2048
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint_of(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one UTF-8 text as an unsigned number; ASCII letters are lower-cased."""
    ones, total, tail = np.zeros((8, 8), dtype=np.int64), 0, []
    for words in word_lists(text.lower()):
        words = tail + words
        runs = zip(*(islice(words, i, None) for i in range(shingle_words)), strict=False)
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), HASH_SEED) for run in runs])
        for k in range(8) if hashes else ():
            column = np.frombuffer(hashes, dtype=np.uint8)[k::8]
            ones[k] += np.bincount(column, minlength=256) @ _BYTE_BITS
        total += len(hashes) // 8
        tail = words[max(0, len(words) - shingle_words + 1):]
    if not total and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)
    return int.from_bytes(np.packbits(2 * ones.ravel() > total).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed ``long`` with the fingerprint's 64 bits."""

    def made(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint_of(text or b"", shingle_words) for text in texts),
                             dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return F.pandas_udf(by_task(made), "long")(text.cast("binary"))


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save addition of three bit vectors: sum bits and carry bits."""
    odd = a ^ b
    return odd ^ c, (a & b) | (odd & c)


def _count_into(counter: list[np.ndarray], bits: np.ndarray) -> None:
    """Add rows of bits to a counter whose k-th vector holds the bits of weight 2**k.

    The last vector is sticky: once set, the count is known to be that large.
    """
    for k in range(len(counter) - 1):
        rows = np.concatenate([counter[k][None], bits])
        carries = []
        while len(rows) > 1:
            whole = len(rows) // 3 * 3
            if whole:
                total, carry = _add(rows[0:whole:3], rows[1:whole:3], rows[2:whole:3])
                rows = np.concatenate([total, rows[whole:]])
            else:
                carry, rows = (rows[0] & rows[1])[None], (rows[0] ^ rows[1])[None]
            carries.append(carry)
        counter[k] = rows[0]
        bits = np.concatenate(carries) if carries else rows[:0]
    if len(bits):
        counter[-1] = counter[-1] | np.bitwise_or.reduce(bits, axis=0)


def _beyond(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Bit vector of the counts that exceed the radius."""
    more, equal = counter[-1].copy(), ~counter[-1]
    for k in range(len(counter) - 2, -1, -1):
        if radius >> k & 1:
            equal = equal & counter[k]
        else:
            more |= equal & counter[k]
            equal = equal & ~counter[k]
    return more


class _Slices:
    """Bit planes of fingerprints, for comparing each with the one ``d`` places on."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).T
        padded = np.zeros((64, self.n + 16), dtype=np.uint8)
        padded[:, :self.n] = bits
        self.shifted = [np.packbits(padded[:, s:], axis=1) for s in range(8)]

    def within(self, d: int, radius: int, wanted: np.ndarray, planes_at_once: int = 16) -> np.ndarray:
        """Positions i, among those wanted, whose value is within the radius of that at i + d."""
        alive = np.packbits(wanted)
        at = np.flatnonzero(alive)
        counter = [np.zeros(len(at), np.uint8) for _ in range(radius.bit_length() + 1)]
        for k in range(0, 64, planes_at_once):
            here = self.shifted[0][k:k + planes_at_once, at]
            there = self.shifted[d % 8][k:k + planes_at_once, at + d // 8]
            _count_into(counter, here ^ there)
            left = alive[at] & ~_beyond(counter, radius)
            keep = np.flatnonzero(left)
            if not len(keep):
                return keep
            at, counter = at[keep], [x[keep] for x in counter]
        found = np.zeros(len(alive), np.uint8)
        found[at] = left[keep]
        return np.flatnonzero(np.unpackbits(found)[:len(wanted)])


def group_links(groups: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the first position in its group that links within the radius connect it to.

    ``groups`` is sorted.  Only pairs that are not yet connected are compared further.
    """
    parent = np.arange(len(values))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    rows, d = np.arange(len(values)), 1
    while True:
        # Leave out groups that are too small for this distance or already connected.
        _, first, sizes = np.unique(groups[rows], return_index=True, return_counts=True)
        split = np.maximum.reduceat(parent[rows], first) != np.minimum.reduceat(parent[rows], first) \
            if len(rows) else np.zeros(0, bool)
        rows = rows[np.repeat((sizes > d) & split, sizes)]
        if not len(rows):
            return parent
        slices, group = _Slices(values[rows]), groups[rows]
        for d in range(d, 2 * d):
            if d >= len(rows):
                break
            wanted = (group[d:] == group[:-d]) & (parent[rows[d:]] != parent[rows[:-d]])
            if not wanted.any():
                continue
            i = slices.within(d, radius, wanted)
            for a, b in {*zip(parent[rows[i]].tolist(), parent[rows[i + d]].tolist(), strict=True)}:
                a, b = sorted((top(a), top(b)))
                parent[b] = a
            while (up := parent[parent]).tobytes() != parent.tobytes():
                parent = up
        d += 1


def _links_in_partition(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between the nodes of each group; a partition is sorted by group."""

    def linked(table: pa.Table) -> pa.RecordBatch:
        group = table["group"].to_numpy()
        number = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
        node = table["node"].to_numpy()
        first = group_links(number, table["fingerprint"].to_numpy(), radius)
        apart = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(node[apart]), pa.array(node[first[apart]])], ["a", "b"])

    kept: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        size += batch.num_rows
        if size >= 16 * SLOT_SIZE:
            table = pa.Table.from_batches(kept)
            group = table["group"].to_numpy()
            whole = int(np.searchsorted(group, group[-1]))
            if whole:
                yield linked(table.slice(0, whole))
            kept, size = table.slice(whole).to_batches(), size - whole
    if kept:
        yield linked(pa.Table.from_batches(kept))


def fingerprint_links(nodes: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes within the radius, directly or over others.

    ``nodes`` has the columns ``node`` and ``fingerprint`` (long), each
    fingerprint once.  Not every pair is listed: within a group of close
    fingerprints the links form a tree.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << stop - start) - 1)
             for start, stop in zip(edges, edges[1:], strict=False)]
    keys = F.array(*(F.xxhash64(F.lit(10 * i + j), parts[i], parts[j])
                     for i, j in combinations(range(blocks), 2)))
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("key"))
    slots = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select(
        "key", F.ceil(F.col("size") / SLOT_SIZE).cast("int").alias("slots"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("slots")).cast("int")
    meeting = F.transform(F.sequence(F.lit(0), F.col("slots") - 1), lambda other: F.xxhash64(
        "key", F.least("own", other), F.greatest("own", other)))
    grouped = (keyed.join(slots, "key").withColumn("own", own)
               .select(F.explode(meeting).alias("group"), "node", "fingerprint"))
    return (grouped.repartition("group").sortWithinPartitions("group", "node")
            .mapInArrow(lambda batches: _links_in_partition(batches, radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, radius: int = 3, shingle_words: int = 3,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the fingerprint and the group of near duplicates.

    Two documents are in a group when a chain of documents connects them in
    which neighbours differ in at most ``radius`` bits.  Returns ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id in the group.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_column).alias("doc_id"),
                         fingerprints(F.col(text_column), shingle_words).alias("fingerprint")).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(fingerprint_links(nodes, radius))
    named = (nodes.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
