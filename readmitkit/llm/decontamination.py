"""Benchmark passages in documents, exact or with some words changed.

Texts are compared as sequences of lower-case words without punctuation.  Long
items are looked for by parts of at most ``PART_WORDS`` words: of the parts of a
copy with the allowed edits, one at least has no more than its own share of
them.  For every length of a part, the windows of that many words are looked at
all through each document:

1. A window within the allowed edits of a part must share a certain number of
   word triples with it.  Windows with fewer triples of parts of their length
   are left out; none that could match is lost.  As words can be missing, a
   window may run past the end of its text by the allowed edits; its places
   there are empty.
2. The others are embedded by random walks (CGK): a walk repeats or advances
   each word by a coin that depends on the word and the step, so that texts
   with few edits fall into step again and agree in most places.  Some places
   of the embedding are sampled as a key, and windows with a part's key are
   its candidates.  Walks are repeated until the target recall is reached.
3. Each candidate is verified by the exact edit distance of the whole item.

Items of fewer than ``MIN_WORDS`` words allow no edits and are looked up as they
are.  Null and empty texts match nothing, and neither do items without a word.
Repeated items are each reported.  Benchmarks are taken in blocks of ``BLOCK_ITEMS`` items,
so that what a task holds of them is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readmitkit.llm.words import Words, by_task, mix, text_blocks, windows_within

MIN_WORDS = 6
BLOCK_ITEMS = 50_000
EDITS_PER_WORD = 0.15
SAMPLED = 3
PART_WORDS = 32
#: Share of embedded places that agree between a part and a copy with the allowed edits.
AGREEMENT = 0.65
STRETCH = 3
_NEXT = np.uint64(0x8CB92BA72F3D8DD7)
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def plain(text: str | bytes | None) -> bytes:
    """ASCII letters in lower case, other ASCII characters than letters and digits as spaces."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_PLAIN)


def triple_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix((hashes[:-2] * _NEXT + hashes[1:-1]) * _NEXT + hashes[2:])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the words from each one on; runs past the end go on at the beginning."""
    run = hashes.copy()
    for step in range(1, length):
        run = mix(run * _NEXT + np.roll(hashes, -step))
    return run


def short_items(items: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length under ``MIN_WORDS``, hashes of the items of that length, in order, and which items these are."""
    found = {}
    for length in range(1, MIN_WORDS):
        some = np.array([i for i, words in enumerate(items) if len(words) == length], dtype=np.int64)
        if len(some):
            runs = np.concatenate([run_hashes(items[i], length)[:1] for i in some])
            order = np.argsort(runs, kind="stable")
            found[length] = runs[order], some[order]
    return found


def edit_distance(item: list, text: list) -> tuple[int, int]:
    """Least edits from ``item`` to any stretch of ``text``, and where the stretch ends."""
    item, text = np.asarray(item), np.asarray(text)
    row, steps = np.zeros(len(text) + 1, dtype=np.int64), np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        np.minimum(row[1:] + 1, row[:-1] + (text != word), out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
    end = int(np.argmin(row))
    return int(row[end]), end


class BenchmarkIndex:
    """Items of a benchmark, ready to be found in texts."""

    def __init__(self, items: list[tuple[int, str | None]], recall: float = 0.98,
                 edits_per_word: float = EDITS_PER_WORD):
        words = Words([plain(text) for _, text in items] or [b""])
        hashes = words.hashes()
        split = [hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        kept = [i for i, x in enumerate(split) if len(x) and i < len(items)]
        self.ids = [items[i][0] for i in kept]
        self.words = [split[i] for i in kept]
        self.edits = [int(edits_per_word * len(x)) for x in self.words]
        self.short = short_items(self.words)
        #: Item and first word of each part, and its words.
        self.places, self.parts = [], []
        for item, x in enumerate(self.words):
            if len(x) >= MIN_WORDS:
                cuts = np.linspace(0, len(x), math.ceil(len(x) / PART_WORDS) + 1).astype(int).tolist()
                self.places += [(item, cut) for cut in cuts[:-1]]
                self.parts += [x[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        self.lengths = np.unique([len(x) for x in self.parts]).astype(np.int64)
        # For each triple, the lengths of the parts that have it, as positions in ``lengths``.
        triples = np.concatenate([triple_hashes(x) for x in self.parts] or [hashes[:0]])
        sizes = np.repeat([len(x) for x in self.parts], [len(x) - 2 for x in self.parts]).astype(np.int64)
        self.triples, number = np.unique(triples, return_inverse=True)
        pairs = np.unique(number * (len(self.lengths) + 1) + np.searchsorted(self.lengths, sizes))
        self.length_of = pairs % (len(self.lengths) + 1)
        self.length_bounds = np.searchsorted(pairs // (len(self.lengths) + 1), np.arange(len(self.triples) + 1))
        self.known = np.zeros(1 << 22, dtype=bool)
        self.known[self.triples >> np.uint64(42)] = True
        self.walks = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT ** SAMPLED))
        longest = int(self.lengths[-1]) if len(self.lengths) else 0
        draws = np.random.default_rng(7)
        #: For each walk and length, the steps whose words make up the key.
        self.sampled = np.zeros((self.walks, longest + 1, STRETCH * longest), dtype=bool)
        for walk in range(self.walks):
            places = draws.random(SAMPLED)
            for length in self.lengths:
                self.sampled[walk, length, (places * 2 * length).astype(int)] = True
        flat = np.concatenate(self.parts or [hashes[:0]])
        sizes = np.array([len(x) for x in self.parts], dtype=np.int64)
        keys = self.keys(flat, np.cumsum(sizes) - sizes, sizes, np.cumsum(sizes))
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.sorted_keys = np.take_along_axis(keys, self.order, axis=1)

    def keys(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Key of each window in each walk: sampled places of its random-walk embedding.

        ``ends`` are where the windows' words stop, which can be before their full length.
        """
        out = np.empty((self.walks, len(starts)), dtype=np.uint64)
        for walk in range(self.walks):
            at = starts.copy()
            key = mix(lengths.astype(np.uint64) + np.uint64(walk << 32))
            for step in range(2 * int(lengths.max()) if len(lengths) else 0):
                inside = at < ends
                word = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0))
                taken = self.sampled[walk, lengths, step]
                key[taken] = mix(key[taken] * _NEXT + word[taken])
                coin = mix(word + np.uint64((walk << 20) + step + 1)) & np.uint64(1)
                at += coin.astype(np.int64)
            out[walk] = key
        return out

    def windows(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, lengths and ends of the windows with enough word triples of the benchmark."""
        triple = triple_hashes(hashes)
        place = np.flatnonzero(self.known[triple >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.triples, triple[place]), len(self.triples) - 1)
        right = self.triples[at] == triple[place]
        place, at = place[right], at[right]
        # Each known triple counts for every length of which an item has it.
        times = self.length_bounds[at + 1] - self.length_bounds[at]
        entry = np.arange(times.sum()) + np.repeat(self.length_bounds[at] - np.cumsum(times) + times, times)
        kind, place = self.length_of[entry], np.repeat(place, times)
        order = np.argsort(kind, kind="stable")
        place, bounds = place[order], np.searchsorted(kind[order], np.arange(len(self.lengths) + 1))
        starts, lengths = [], []
        for k, length in enumerate(self.lengths):
            # A changed or missing word spoils three triples; an added one spoils two and pushes one out.
            needed = max(1, length - 2 - 3 * int(EDITS_PER_WORD * length))
            mine = place[bounds[k]:bounds[k + 1]]
            if len(mine) < needed:
                continue
            first, last = mine[:len(mine) - needed + 1], mine[needed - 1:]
            close = np.flatnonzero(last - first < length - 2)
            # A window holds these triples if it starts at the first one or a little before it.
            slack = length - 2 - (last - first)[close]
            found = np.repeat(first[close] + 1, slack) - (
                np.arange(1, slack.sum() + 1) - np.repeat(np.cumsum(slack) - slack, slack))
            found = np.unique(found[found >= 0])
            starts.append(found)
            lengths.append(np.full(len(found), length))
        if not starts:
            return place[:0], place[:0], place[:0]
        starts, lengths = np.concatenate(starts), np.concatenate(lengths)
        stops = words.bounds[np.searchsorted(words.bounds, starts, side="right")]
        inside = starts + lengths <= stops + (EDITS_PER_WORD * lengths).astype(np.int64)
        starts, lengths, stops = starts[inside], lengths[inside], stops[inside]
        return starts, lengths, np.minimum(starts + lengths, stops)

    def candidates(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, text and first word of each possible copy; one of several that lie close together."""
        if len(hashes) < MIN_WORDS or not self.parts:
            return
        starts, lengths, ends = self.windows(words, hashes)
        if not len(starts):
            return
        keys, found = self.keys(hashes, starts, lengths, ends), set()
        for walk in range(self.walks):
            left = np.searchsorted(self.sorted_keys[walk], keys[walk], side="left")
            right = np.searchsorted(self.sorted_keys[walk], keys[walk], side="right")
            for window in np.flatnonzero(right > left):
                for part in self.order[walk, left[window]:right[window]]:
                    item, cut = self.places[part]
                    found.add((item, int(np.searchsorted(words.bounds, starts[window], side="right")),
                               int(starts[window]) - cut))
        before, covered = None, 0
        for item, text, start in sorted(found):
            if (item, text) != before or start > covered:
                before, covered = (item, text), start + self.edits[item]
                yield item, text - 1, start

    def verified(self, words: Words, hashes: np.ndarray, text: int, item: int, start: int) -> tuple[int, int]:
        """Edits and place of an item's best copy that starts near a word or up to the allowed edits after it."""
        size, edits, begin = len(self.words[item]), self.edits[item], int(words.bounds[text])
        first = max(begin, start - edits)
        last = min(int(words.bounds[text + 1]), start + size + 3 * edits + 1)
        distance, end = edit_distance(self.words[item], hashes[first:last])
        return distance, max(0, first + end - size - begin)

    def matches(self, block: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, edits, first word)`` for each item in each text, at its best place."""
        words = Words([plain(text) for text in block])
        hashes = words.hashes()
        best = {}
        for length, (runs, items) in self.short.items():
            found = np.flatnonzero(windows_within(words.bounds, length))
            run = run_hashes(hashes, length)[found]
            left, right = (np.searchsorted(runs, run, side=side) for side in ("left", "right"))
            for window in np.flatnonzero(right > left)[::-1].tolist():
                start = int(found[window])
                text = int(np.searchsorted(words.bounds, start, side="right")) - 1
                for item in items[left[window]:right[window]].tolist():
                    best[text, item] = 0, start - int(words.bounds[text])
        for item, text, start in self.candidates(words, hashes):
            found = self.verified(words, hashes, text, item, start)
            if found[0] <= self.edits[item]:
                best[text, item] = min(best.get((text, item), found), found)
        for (text, item), (distance, place) in best.items():
            yield text, item, distance, place


def benchmark_blocks(benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> Iterator[BenchmarkIndex]:
    """Indexes over ``benchmark`` (``item_id``, ``text``), each of about ``block_items`` items."""
    blocks = max(1, math.ceil(benchmark.count() / block_items))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = benchmark.where(part == block).select("item_id", "text").collect()
        yield BenchmarkIndex([(row["item_id"], row["text"]) for row in rows])


def benchmark_matches(text: Column, index: BenchmarkIndex) -> Column:
    """Items found in a text column: an array of item, edits and position in words."""

    def found(texts: pd.Series) -> pd.Series:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, block in text_blocks(texts):
            for row, item, edits, place in index.matches(block):
                out[first + row].append({"item_id": index.ids[item], "edits": edits, "first_word": place})
        return pd.Series(out)

    kind = "array<struct<item_id: long, edits: int, first_word: int>>"
    return F.pandas_udf(by_task(found), kind)(text.cast("binary"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it, with the number of edited words."""
    found = None
    for index in benchmark_blocks(benchmark):
        rows = (docs.select("doc_id", F.explode(benchmark_matches(F.col("text"), index)).alias("match"))
                .select("doc_id", "match.*"))
        found = rows if found is None else found.unionByName(rows)
    return found
