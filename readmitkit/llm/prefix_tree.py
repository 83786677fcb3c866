"""The tree of shared beginnings of conversations, which shows what prefix caching saves.

Each distinct sequence of first turns is a node, and a node's members are the
conversations that start with it.  Conversations are sorted by their turns, so
that a node's members stand together, and cut into ranges of bounded size.
Inside a range, turns become small numbers in a padded matrix.  What a
conversation shares with the one before it follows from the columns where the
two rows differ, and sums over stretches of rows give the figures of all nodes
of a depth.

Only nodes on the way to a range's first or last conversation can go on in the
next range.  Their figures are added up over the ranges, less what two
neighbouring ranges both count, because neither sees that its outermost
conversation shares turns with the other's.

Null roles and texts count as empty ones, and a conversation without turns (or
with null for them) belongs to the root alone.  Repeated conversations are
members each.  Rows without an id are left out, as members are told by id.  An
empty table has no nodes.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readmitkit.session import checkpoint_dir, path_in

#: Turns and conversations in a range, on average.
RANGE_SIZE = 250_000
COLUMNS = 16
_ID_BYTES = 16
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = pa.schema([
    ("range", pa.int32()), ("depth", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS),
    ("ends_sha256", pa.string()), ("ends", pa.binary()),
    ("first", pa.binary()), ("first_sizes", pa.list_(pa.int64())), ("last", pa.binary())])
_NODES_DDL = ("range int, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends binary, "
              "first binary, first_sizes array<long>, last binary")
_NO_ENDS = hashlib.sha256().hexdigest()


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, sizes)``: joined digests of the turns, and the lengths of their texts."""
    def digest(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.coalesce(F.length(turn["text"]), F.lit(0)).cast("long")).alias("sizes"))


def _prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each beginning of a path, the empty one first."""
    digest = hashlib.md5(usedforsecurity=False)
    keys = [digest.digest()]
    for at in range(0, len(path), _ID_BYTES):
        digest.update(path[at:at + _ID_BYTES])
        keys.append(digest.digest())
    return keys


class SortedConversations:
    """Conversations in the order of their turns, with the number of first turns that each shares with the last one."""

    def __init__(self, conv_ids: np.ndarray, paths: list[bytes], sizes: np.ndarray):
        self.lengths = np.array([len(path) // _ID_BYTES for path in paths], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        halves = np.frombuffer(b"".join(paths), dtype=">u8").astype(np.uint64).reshape(-1, 2)
        order = np.lexsort((halves[:, 1], halves[:, 0]))
        new = np.ones(len(order), dtype=np.int64)
        new[1:] = (halves[order[1:]] != halves[order[:-1]]).any(axis=1)
        self.turns = np.empty(len(order), dtype=np.int64)
        self.turns[order] = np.cumsum(new)
        deepest = int(self.lengths.max(initial=0))
        order = np.argsort(conv_ids, kind="stable")
        for start in reversed(range(0, deepest, COLUMNS)):
            deep = self.lengths[order] > start
            rows = order[deep]
            order = np.concatenate([order[~deep], rows[np.lexsort(self._matrix(rows, start).T[::-1])]])
        self.shared = np.zeros(len(order), dtype=np.int64)
        same = np.ones(len(order), dtype=bool)
        for start in range(0, deepest, COLUMNS):
            place = np.flatnonzero(self.lengths[order] > start)
            matrix = self._matrix(order[place], start)
            changed = np.ones(matrix.shape, dtype=bool)
            changed[1:] = matrix[1:] != matrix[:-1]
            changed[1:, 0] |= np.diff(place) > 1
            changed[:, 0] |= ~same[place]
            changed = np.logical_or.accumulate(changed, axis=1)
            self.shared[place] += (~changed & (matrix > 0)).sum(axis=1)
            same[place] = ~changed[:, -1]
        self.shared[:1] = -1
        self.conv_ids, self.lengths, self.starts = conv_ids[order], self.lengths[order], self.starts[order]
        self.ends = [paths[order[0]], paths[order[-1]]]
        self.characters = np.concatenate([[0], np.cumsum(sizes)])

    def _matrix(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Numbers of some turns of each row, 0 where there is none."""
        columns = np.arange(start, min(start + COLUMNS, int(self.lengths[rows].max())))
        at = np.minimum(self.starts[rows][:, None] + columns, len(self.turns) - 1)
        return np.where(columns < self.lengths[rows][:, None], self.turns[at], 0)

    def text_sizes(self, row: int) -> np.ndarray:
        return np.diff(self.characters[self.starts[row]:self.starts[row] + self.lengths[row] + 1])

    def levels(self) -> Iterator[dict]:
        """Figures of all nodes of each depth.

        ``outer`` is 1 for a node with the first conversation, 2 for one with the last, else 0.
        """
        n = len(self.conv_ids)
        leaf = np.ones(n, dtype=np.int64)
        leaf[:-1] = self.shared[1:] < self.lengths[:-1]
        parent, parent_outer = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int8)
        rows = np.arange(n)
        for depth in range(int(self.lengths.max()) + 1):
            rows = rows[self.lengths[rows] >= depth]
            shared, starts = self.shared[rows], self.starts[rows]
            first = np.flatnonzero(shared < depth)
            members = np.diff(first, append=len(rows))
            saved = self.characters[starts + np.maximum(shared, 0)] - self.characters[starts + max(depth - 1, 0)]
            sums = np.add.reduceat(np.stack([
                (self.lengths[rows] > depth) & (shared <= depth), leaf[rows], np.where(shared >= depth, saved, 0),
                self.lengths[rows] == depth]).astype(np.int64), first, axis=1)
            outer = np.zeros(len(first), dtype=np.int8)
            outer[-1:] = 2 * (rows[-1] == n - 1)
            if rows[0] == 0:
                outer[0] = 1
            smallest = np.minimum.reduceat(self.conv_ids[rows], first)
            yield {"depth": depth, "first": rows[first], "conv_id": smallest, "parent_conv_id": parent[rows[first]],
                   "outer": outer, "parent_outer": parent_outer[rows[first]], "n_convs": members,
                   "n_children": sums[0], "n_leaves": sums[1], "saved_tokens": sums[2], "n_ends": sums[3]}
            parent[rows], parent_outer[rows] = np.repeat(smallest, members), np.repeat(outer, members)


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of sorted conversations, and its outermost conversations.

    Nodes that may go on in a neighbouring range have a key, and list the conversations that end there.
    """
    rows = pa.Table.from_batches(batches, schema=None) if (batches := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    number = TaskContext.get().partitionId()
    sizes = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in rows["sizes"].chunks])
    table = SortedConversations(rows["conv_id"].to_numpy(), rows["path"].to_pylist(), sizes)
    keys = [None, *map(_prefix_keys, table.ends)]

    def batch(n: int, **columns) -> pa.RecordBatch:
        columns = {"range": np.full(n, number), **columns}
        return pa.RecordBatch.from_arrays([
            pa.array(columns[field.name], field.type) if field.name in columns else pa.nulls(n, field.type)
            for field in _NODES], schema=_NODES)

    yield batch(1, first=[table.ends[0]], first_sizes=[table.text_sizes(0)], last=[table.ends[1]])
    for level in table.levels():
        depth, outer, above = level["depth"], level["outer"].tolist(), level["parent_outer"].tolist()
        listed = [",".join(map(str, table.conv_ids[a:a + n].tolist())).encode() if n else None
                  for a, n in zip(level["first"].tolist(), level["n_ends"].tolist(), strict=True)]
        yield batch(
            len(outer), depth=np.full(len(outer), depth),
            key=[keys[side][depth] if side else None for side in outer],
            parent_key=[keys[side][depth - 1] if side and depth else None for side in above],
            ends_sha256=[hashlib.sha256(ids).hexdigest() if ids else _NO_ENDS for ids in listed],
            ends=[ids if side else None for ids, side in zip(listed, outer, strict=True)],
            **{name: level[name] for name in ("conv_id", *_COUNTS)},
            parent_conv_id=pa.array(level["parent_conv_id"], mask=np.full(len(outer), depth == 0)))


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes that two neighbouring ranges share."""
    for rows in batches:
        for row in rows.to_pylist():
            last, following = row["last"], row["next_first"]
            turns = [a == b for a, b in zip(*(
                [path[i:i + _ID_BYTES] for i in range(0, len(path), _ID_BYTES)] for path in (last, following)),
                strict=False)]
            shared = (turns + [False]).index(False)
            depth = np.arange(shared + 1)
            sizes = np.array([0, *row["next_sizes"][:shared]], dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "key": _prefix_keys(following[:shared * _ID_BYTES]),
                "n_convs": np.zeros(shared + 1, dtype=np.int64),
                "n_children": -(depth < shared).astype(np.int64),
                "n_leaves": np.full(shared + 1, -int(shared * _ID_BYTES == len(last))),
                "saved_tokens": np.cumsum(sizes[::-1])[::-1]})


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids that end at each node, from rows sorted by node and range."""
    now, digest = None, None
    for rows in batches:
        for key, ids in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
            if key == now:
                digest.update(b"," + ids)
                continue
            if now is not None:
                yield pa.RecordBatch.from_pydict({"key": [now], "ends_sha256": [digest.hexdigest()]})
            now, digest = key, hashlib.sha256(ids)
    if now is not None:
        yield pa.RecordBatch.from_pydict({"key": [now], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(conversations: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one (the root) included.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``role`` and
    ``text``.  A node is told by its smallest member and its depth.
    ``n_leaves`` counts the childless nodes below it or at it, ``saved_tokens``
    the characters there that members after a node's first need not read
    again, and ``ends_sha256`` is a digest of the members that end at it.
    """
    spark = conversations.sparkSession
    folder = path_in(checkpoint_dir(spark), f"prefix-tree-{uuid.uuid4().hex}")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(path_in(folder, name))
        return spark.read.schema(rows.schema).parquet(path_in(folder, name))

    paths = stored(turn_paths(conversations), "paths")
    size = paths.agg(F.coalesce(F.sum(F.size("sizes") + 1), F.lit(0))).first()[0]
    ranges = max(1, math.ceil(size / range_size))
    parts = stored(paths.repartitionByRange(ranges, "path", "conv_id").mapInArrow(_range_nodes, _NODES_DDL), "nodes")
    following = Window.orderBy("range")
    borders = (parts.where("first is not null")
               .select("last", F.lead("first").over(following).alias("next_first"),
                       F.lead("first_sizes").over(following).alias("next_sizes"))
               .where("next_first is not null"))
    nodes = parts.where("depth is not null")
    outer = nodes.where("key is not null")
    twice = borders.mapInArrow(_counted_twice, "key binary, " + ", ".join(f"{name} long" for name in _COUNTS))
    joined = (outer.where("ends is not null").repartition("key").sortWithinPartitions("key", "range")
              .select("key", "ends").mapInArrow(_joined_ends, "key binary, ends_sha256 string"))
    totals = stored(
        outer.select("key", "parent_key", "depth", "conv_id", *_COUNTS).unionByName(twice, allowMissingColumns=True)
        .groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"),
                            F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in _COUNTS))
        .join(joined, "key", "left").fillna(_NO_ENDS, "ends_sha256"), "outer")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    parents = totals.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Children of a common node are joined range by range, as most of a level can hang on one node.
    near = outer.select("range", F.col("key").alias("parent_key")).distinct().join(parents, "parent_key")
    inner = nodes.where("key is null")
    return (inner.where("parent_key is null").select(*columns)
            .unionByName(inner.where("parent_key is not null").drop("parent_conv_id")
                         .join(near, ["range", "parent_key"]).select(*columns))
            .unionByName(totals.join(parents, "parent_key", "left").select(*columns)))
