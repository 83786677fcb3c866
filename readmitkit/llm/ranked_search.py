"""Ranked search of documents by the words of query texts, with an inverted index.

Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  A document's score for a query adds up, for each query term (repeats
included), the term's weight times a saturating share of its occurrences in the
document, lower for long documents; all in whole numbers.

The index has one segment for every ``SEGMENT_BYTES`` of text.  In a segment,
each term has a list of the documents that hold it, compressed in blocks.  A
block also tells its greatest number of occurrences and its shortest document,
which bound every score in it whatever else is indexed.

A search reads only the lists of its terms.  Each task goes through its segments
with the best documents so far of every query.  Lists that together can't lift
a document among these are not essential: only documents from the other lists
are candidates, and a candidate is given up as soon as its score, with the
bounds of its blocks in the lists that are left, is too low.  These blocks are
never decompressed.  The best documents of all tasks are merged at the end.

Null and empty texts have no terms: such documents are never found, and such
queries find nothing.  Repeated documents and repeated queries count each.
Documents without an id are returned without one, after others of equal score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readmitkit.llm.decontamination import plain
from readmitkit.llm.words import BLOCK_BYTES, Words

SEGMENT_BYTES = 16 * BLOCK_BYTES
BLOCK_POSTINGS = 128
QUERIES_TOGETHER = 10_000
_NO_ID = (1 << 63) - 1
_INDEX = "segment long, term long, n_docs long, n_terms long, blocks binary, postings binary"


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in as many bytes of seven bits as each needs, and where each one ends."""
    size = np.ones(len(values), dtype=np.int64)
    for bits in (7, 14, 21, 28):
        size += values >= 1 << bits
    stops = np.cumsum(size)
    out = np.zeros(int(stops[-1]) if len(stops) else 0, dtype=np.uint8)
    for k in range(int(size.max(initial=0))):
        some = size > k
        more = (size[some] > k + 1).astype(np.int64) << 7
        out[(stops - size)[some] + k] = (values[some] >> 7 * k) & 127 | more
    return out, stops


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that ``packed`` made these bytes from."""
    stops = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], stops[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, stops - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts) if len(starts) else starts[:0]


def _binary(values: np.ndarray, stops: np.ndarray) -> pa.Array:
    """A binary column of the stretches of an array that end at ``stops``."""
    offsets = (np.concatenate([[0], stops]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(stops), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _segment(number: int, ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
    """A row with the documents of a segment, and one for each of its terms."""
    words = Words([plain(text) for text in texts])
    hashes, doc = words.hashes().view(np.int64), words.text_index()
    order = np.argsort(hashes, kind="stable")
    term, doc = hashes[order], doc[order]
    new_term = np.diff(term, prepend=~term[:1]) != 0
    first = np.flatnonzero(new_term | (np.diff(doc, prepend=-1) != 0))
    times = np.diff(first, append=len(doc))
    term, doc, new_term = term[first], doc[first], new_term[first]
    lists = np.flatnonzero(new_term)
    sizes = np.diff(lists, append=len(doc))
    new_block = (np.arange(len(doc)) - np.repeat(lists, sizes)) % BLOCK_POSTINGS == 0
    blocks = np.flatnonzero(new_block)
    steps = np.where(new_block, doc, np.diff(doc, prepend=0))
    data, stops = packed(np.stack([steps, times], axis=1).ravel())
    lengths = words.counts()
    last = np.append(blocks[1:], len(doc)) - 1
    block_lists = np.searchsorted(blocks, lists)
    block_stops = np.append(block_lists[1:], len(blocks))
    list_stops = stops[2 * (lists + sizes) - 1]
    begins = np.repeat(np.append([0], list_stops[:-1]), block_stops - block_lists)
    bounds = (np.stack([
        doc[last], np.maximum.reduceat(times, blocks), np.minimum.reduceat(lengths[doc], blocks), last + 1 - blocks,
        stops[2 * last + 1] - begins], axis=1) if len(doc) else np.empty((0, 5))).astype(np.int32)
    known = np.array([_NO_ID if i is None else i for i in ids], dtype=np.int64)
    column = lambda one, many: pa.array(np.append([one], many).astype(np.int64))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(lists) + 1, number)), pa.array([None, *term[lists].tolist()], pa.int64()),
        column(np.count_nonzero(lengths), sizes), column(lengths.sum(), np.add.reduceat(times, lists) if len(lists) else []),
        pa.concat_arrays([pa.array([known.tobytes()], pa.binary()), _binary(bounds.ravel(), 5 * block_stops)]),
        pa.concat_arrays([pa.array([lengths.astype(np.int64).tobytes()], pa.binary()), _binary(data, list_stops)]),
    ], ["segment", "term", "n_docs", "n_terms", "blocks", "postings"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if texts and size + len(text or b"") > SEGMENT_BYTES:
                yield _segment(number, ids, texts)
                number, ids, texts, size = number + 1, [], [], 0
            ids.append(doc_id)
            texts.append(text or b"")
            size += len(texts[-1])
    if texts:
        yield _segment(number, ids, texts)


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index all documents (``doc_id``, ``text``) in a new Parquet table, and read it."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    index = rows.mapInArrow(_segments, _INDEX)
    index.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


class Collection:
    """How many documents have a term, and how many terms they have; what scores are relative to."""

    def __init__(self, n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms

    def share(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What so many occurrences of a term count for in documents of these lengths."""
        size = 75 + 25 * lengths.astype(np.int64) * self.n_docs // self.n_terms
        times = times.astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 12 * size)

    def weight(self, n_docs: int) -> int:
        """Weight of a term that so many documents have."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n_docs + 1)))


class Postings:
    """The documents of a segment that have a term; blocks are decompressed when they are needed."""

    def __init__(self, size: int, blocks: bytes, data: bytes, lengths: np.ndarray, collection: Collection):
        last, times, shortest, self.sizes, stops = np.frombuffer(blocks, dtype=np.int32).reshape(-1, 5).T
        self.data, self.lengths, self.collection = np.frombuffer(data, dtype=np.uint8), lengths, collection
        self.last, self.stops = last, stops
        self.limits = collection.share(times, shortest)
        self.limit = int(self.limits.max())
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.missing = np.ones(len(last), dtype=bool)
        self.docs = np.repeat(last, self.sizes)  # in order, whichever blocks are missing
        self.shares = np.zeros(size, dtype=np.int64)

    def read(self, blocks: np.ndarray) -> None:
        """Decompress some blocks, given as a mask, unless that is done."""
        blocks = np.flatnonzero(blocks & self.missing)
        if not len(blocks):
            return
        self.missing[blocks] = False
        starts = np.where(blocks > 0, self.stops[blocks - 1], 0)
        data = np.concatenate([self.data[a:b] for a, b in zip(starts, self.stops[blocks], strict=True)])
        steps, times = unpacked(data).reshape(-1, 2).T
        sizes = self.sizes[blocks]
        first = np.cumsum(sizes) - sizes
        docs = np.cumsum(steps)
        docs -= np.repeat(docs[first] - steps[first], sizes)
        place = np.arange(len(docs)) + np.repeat(self.starts[blocks] - first, sizes)
        self.docs[place] = docs
        self.shares[place] = self.collection.share(times, self.lengths[docs])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        self.read(self.missing)
        return self.docs, self.shares

    def blocks_of(self, docs: np.ndarray) -> np.ndarray:
        """The block where each document would be; one too many behind the last block."""
        return np.searchsorted(self.last, docs)

    def shares_of(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(self.last) + 1, dtype=bool)
        wanted[blocks] = True
        self.read(wanted[:-1])
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[at] == docs, self.shares[at], 0)


class Best:
    """The best documents of a query so far."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.scores, self.ids = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.least = max(1, int(self.scores[-1]))


def search_segment(terms: list[tuple[Postings, int]], ids: np.ndarray, best: Best) -> None:
    """Look for better documents in one segment, by the lists of a query's terms and their weights."""
    terms = sorted(terms, key=lambda term: -term[0].limit * term[1])
    limits = [postings.limit * weight for postings, weight in terms]
    left = [sum(limits[i:]) for i in range(len(terms) + 1)]
    if left[0] < best.least:
        return
    essential = next(i for i, limit in enumerate(left) if limit < best.least)
    scores = np.zeros(len(ids), dtype=np.int64)
    for postings, weight in terms[:essential]:
        docs, shares = postings.all()
        scores[docs] += weight * shares
    docs = np.flatnonzero(scores + left[essential] * (scores > 0) >= best.least)
    for i, (postings, weight) in enumerate(terms[essential:], essential):
        blocks = postings.blocks_of(docs)
        hopeful = scores[docs] + weight * np.append(postings.limits, 0)[blocks] + left[i + 1] >= best.least
        docs = docs[hopeful]
        scores[docs] += weight * postings.shares_of(docs, blocks[hopeful])
    docs = docs[scores[docs] >= best.least]
    if len(docs):
        best.add(scores[docs], ids[docs])


def _searched(queries: list[dict[int, int]], collection: Collection, size: int):
    """Best documents of each query in a task's segments, whose rows stand together."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in queries]
        for _, segment in groupby(rows(batches), key=lambda row: row[0]):
            found = {term: parts for _, term, *parts in segment}
            _, ids, lengths = found.pop(None)
            ids, lengths = (np.frombuffer(data, dtype=np.int64) for data in (ids, lengths))
            lists = {term: Postings(*parts, lengths, collection) for term, parts in found.items()}
            for query, documents in zip(queries, best, strict=True):
                terms = [(lists[term], weight) for term, weight in query.items() if term in lists]
                if terms:
                    search_segment(terms, ids, documents)
        ids = np.concatenate([documents.ids for documents in best])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), [len(documents.ids) for documents in best])),
            pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([documents.scores for documents in best]))],
            ["query", "doc_id", "score"])

    return searched


def _query_terms(text: str | None) -> Counter:
    return Counter(Words([plain(text)]).hashes().view(np.int64).tolist())


def search(index: DataFrame, queries: DataFrame, size: int = 20) -> DataFrame:
    """The ``size`` best documents of each query (``item_id``, ``text``), with score and rank.

    Documents without any term of a query, or only with terms of no weight, are
    not among them; equal scores are ranked by ascending id.  Queries are taken
    ``QUERIES_TOGETHER`` at a time, which bounds what a task holds of them.
    """
    spark = index.sparkSession
    all_docs = index.where("term is null")
    collection = Collection(*all_docs.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("n_docs", "n_terms"))).first())
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = spark.createDataFrame([], queries.select("item_id").schema.add("rank", "integer").add("doc_id", "long")
                                  .add("score", "long"))
    rows = queries.select("item_id", "text").toLocalIterator()
    while items := list(islice(rows, QUERIES_TOGETHER)):
        terms = [_query_terms(item["text"]) for item in items]
        asked = spark.createDataFrame([(term,) for term in set().union(*terms)], "term long")
        lists = index.join(F.broadcast(asked), "term", "left_semi").select(*index.columns)
        weights = {row["term"]: collection.weight(row["n"])
                   for row in lists.groupBy("term").agg(F.sum("n_docs").alias("n")).collect()}
        weighted = [{term: times * weights[term] for term, times in query.items() if weights.get(term, 0) > 0}
                    for query in terms]
        best = (lists.unionByName(all_docs).repartition("segment").sortWithinPartitions("segment")
                .select("segment", "term", "n_docs", "blocks", "postings")
                .mapInArrow(_searched(weighted, collection, size), "query long, doc_id long, score long")
                .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= size))
        numbered = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)],
                                         queries.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        found = found.unionByName(best.join(F.broadcast(numbered), "query").select("item_id", "rank", "doc_id", "score"))
    return found
