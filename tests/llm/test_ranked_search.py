"""Ranked search against scores worked out one by one, on small texts made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re
import tempfile

import numpy as np
import pytest

from readmitkit.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))


def brute_force(docs, queries, size):
    counted = [(doc_id, collections.Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    having = collections.Counter(term for _, c in counted for term in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, c in counted:
            length = 75 + 25 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if missing else doc_id, -score)
                for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:size], 1)]
    return collections.Counter(out)


@pytest.mark.parametrize("segment_bytes,block", [(3000, 4), (1 << 24, 128)])
def test_search_against_brute_force(spark, monkeypatch, segment_bytes, block):
    # The index is built in this process, where the changed sizes hold.
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["Éa", "éA", "x_y", "it's"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 40, 200])))) for i in range(600)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)] + [(700, None), (701, ""), (702, " .,- "), (None, docs[4][1])]
    docs += [docs[5], (800, "w1 " * 5000)]
    queries = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(30)]
    queries += [(50, docs[3][1]), (51, None), (52, "nowhere"), (53, "w1 w1 W1"), (50, docs[4][1])]
    batches = ranked_search.pa.Table.from_pydict({"id": [d for d, _ in docs], "text": [
        text and text.encode() for _, text in docs]}).to_batches(max_chunksize=100)

    class Task:
        partitionId = staticmethod(lambda: 0)

    monkeypatch.setattr(ranked_search.TaskContext, "get", lambda: Task)
    index = spark.createDataFrame(ranked_search.pa.Table.from_batches(ranked_search._segments(batches)))
    assert index.select("segment").distinct().count() > (segment_bytes == 3000)
    found = ranked_search.search(index, spark.createDataFrame(queries, "item_id long, text string"))
    assert collections.Counter(map(tuple, found.collect())) == brute_force(docs, queries, 20)


def test_empty_tables(spark):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b", 2)], "doc_id long, text string, term long")
    folder = tempfile.mkdtemp()
    assert ranked_search.search(ranked_search.build_index(docs.limit(0), f"{folder}/none"), queries).collect() == []
    index = ranked_search.build_index(docs, f"{folder}/one")
    assert [row["doc_id"] for row in ranked_search.search(index, queries).collect()] == [1]
    assert ranked_search.search(index, queries.limit(0)).collect() == []


def test_packed_numbers_round_trip():
    values = np.array([0, 1, 127, 128, 16383, 16384, 1 << 21, (1 << 31) - 1])
    assert ranked_search.unpacked(ranked_search.packed(values)[0]).tolist() == values.tolist()
