"""Removal of word passages that occur more than once in a corpus.

A window is a number of consecutive words of one document.  Every word inside
a window that also starts anywhere else, in the same document or another, is
removed, the first occurrence included.

Three passes keep the exact work small:

1. Each window is represented by its least word n-gram, by hash.  Neighbouring
   windows mostly share one occurrence of it, so there are far fewer of them
   than windows, and equal windows have equal ones.  Each partition counts them in a count-min
   sketch; the merged sketch never underestimates, so a window whose estimate
   is one occurs once and needs no further look.
2. The other windows are sent in runs that share their n-gram.  Equal runs,
   such as those of copied documents, are first merged with their number; all
   windows of a run that occurs twice are repeated.
3. A run that occurs once can still share windows with other runs of its
   n-gram.  Those are grouped exactly, by the two hashes of n-gram and window
   (128 bits).  The repeated positions then go back to their texts.

The sketch has a bounded size.  In a corpus too large for it more windows are
looked at exactly; none is lost.  Null and empty texts have no words.  Repeated
rows count as further occurrences of their windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readmitkit.llm.words import Words, mix, text_blocks, windows_within
from readmitkit.session import checkpoint_dir

GRAM_WORDS = 18
SKETCH_ROWS = 2
LARGEST_SKETCH_BITS = 29
SEGMENT_BITS = 20
RUN_LENGTH = 60
_STEP = 0xA24BAED4963EE407
_PLACE = np.uint64((1 << 26) - 1)  # bits that hold a word's place in a block of texts
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_tables.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        _tables[base] = np.cumprod(steps)
    return _tables[base][:n]


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    forth, back = (_powers(x, len(hashes) + 1) for x in (_STEP, pow(_STEP, -1, 1 << 64)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * forth[:-1])])
    return mix((total[size:] - total[:-size]) * back[:len(total) - size])


def first_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the least of each ``size`` consecutive values, the first one of equals.

    Values are compared by their high bits; a position takes the low ones.
    """
    least, step = values & ~_PLACE | np.arange(len(values), dtype=np.uint64), 1
    while 2 * step <= size:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:len(least) - size + step], least[size - step:])
    return (least & _PLACE).astype(np.int64)


class Runs:
    """Runs of neighbouring windows with the same place of their least n-gram, in a block of texts."""

    def __init__(self, block: list[bytes], window: int):
        words = Words(block)
        hashes = words.hashes()
        starts = np.flatnonzero(windows_within(words.bounds, window))
        if not len(starts):
            self.key = self.first = self.text = self.start = starts
            return
        grams = sequence_hashes(hashes, GRAM_WORDS)
        least = first_minimum(grams, window - GRAM_WORDS + 1)[starts]
        self.windows = sequence_hashes(hashes, window)[starts]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
        begun = np.flatnonzero(new)
        since = np.arange(len(starts)) - np.repeat(begun, np.diff(np.append(begun, len(starts))))
        self.first = np.flatnonzero(since % RUN_LENGTH == 0)
        self.key = grams[least[self.first]]
        self.text = words.text_index()[starts[self.first]]
        self.start = starts[self.first] - words.bounds[self.text]


class Sketch:
    """Count-min sketch of n-grams that tells one occurrence from several.

    Counters stop at two, so a merged sketch is one bit per counter: whether
    its count is two or more.
    """

    def __init__(self, bits: int, twice: np.ndarray | None = None):
        self.bits, self.twice = bits, twice

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Counter of each key in each row; the rows lie one after the other."""
        return np.stack([(mix(keys + np.uint64(row + 1)) >> np.uint64(64 - self.bits)).astype(np.int64)
                         + (row << self.bits) for row in range(SKETCH_ROWS)])

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have occurred more than once."""
        cells = self.cells(keys)
        return np.logical_and.reduce(self.twice[cells >> 3] >> (cells & 7).astype(np.uint8) & 1)


def _sketch_parts(batches: Iterator[pa.RecordBatch], window: int, sketch: Sketch) -> Iterator[pa.RecordBatch]:
    """The sketch of a partition, as lists of counters at one and at two, by segment."""
    found, size = [], 0

    def parts() -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        segments, first = np.unique(cells >> SEGMENT_BITS, return_index=True)
        cells = (cells & (1 << SEGMENT_BITS) - 1).astype(np.int32)
        split = [x.tobytes() for x in np.split(cells, first[1:])]
        more = [x[n > 1].tobytes() for x, n in zip(np.split(cells, first[1:]), np.split(counts, first[1:]),
                                                   strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(segments), pa.array(split, pa.binary()),
                                           pa.array(more, pa.binary())], ["segment", "once", "twice"])

    for batch in batches:
        for _, block in text_blocks(batch.column(0).to_pylist()):
            keys = Runs(block, window).key
            if len(keys):
                found.append(sketch.cells(keys.astype(np.uint64)).ravel())
                size += len(found[-1])
            if size > 1 << 23:
                yield parts()
                found, size = [], 0
    if size:
        yield parts()


def _merged_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.itertuples():
            for planes in (once, twice):
                planes.setdefault(row.segment, np.zeros(1 << SEGMENT_BITS, dtype=bool))
            cells = np.frombuffer(row.once, dtype=np.int32)
            twice[row.segment][cells[once[row.segment][cells]]] = True
            twice[row.segment][np.frombuffer(row.twice, dtype=np.int32)] = True
            once[row.segment][cells] = True
    if twice:
        yield pd.DataFrame({"segment": list(twice), "bits": [
            np.packbits(x, bitorder="little").tobytes() for x in twice.values()]})


def build_sketch(texts: DataFrame, window: int) -> Sketch:
    """Merged sketch over all partitions of a one-column frame of binary texts."""
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    bits = min(LARGEST_SKETCH_BITS, max(SEGMENT_BITS, int(size // 10).bit_length()))
    sketch = Sketch(bits)
    merged = (texts.mapInArrow(lambda batches: _sketch_parts(batches, window, sketch),
                               "segment long, once binary, twice binary")
              .repartition("segment").mapInPandas(_merged_segments, "segment long, bits binary"))
    twice = np.zeros(SKETCH_ROWS << bits >> 3, dtype=np.uint8)
    length = 1 << SEGMENT_BITS >> 3
    for row in merged.toLocalIterator():
        twice[row["segment"] * length:(row["segment"] + 1) * length] = np.frombuffer(row["bits"], np.uint8)
    return Sketch(bits, twice)


def _candidate_runs(batches: Iterator[pa.RecordBatch], window: int, sketch: Sketch,
                    hashed: bool) -> Iterator[pa.RecordBatch]:
    """Runs of windows that the sketch estimates to be repeated: their hashes, or their text and place."""
    for batch in batches:
        owners, marks = batch.column(0), batch.column(1)
        for first, block in text_blocks(batch.column(2).to_pylist()):
            runs = Runs(block, window)
            if not len(runs.key):
                continue
            ends = np.append(runs.first[1:], len(runs.windows))
            kept = np.flatnonzero(sketch.repeated(runs.key))
            lengths = (ends - runs.first)[kept]
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            chosen = np.arange(offsets[-1]) + np.repeat(runs.first[kept] - offsets[:-1], lengths)
            windows = runs.windows[chosen]
            # Equal runs have equal sums of their windows' hashes, each mixed with its place.
            place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(windows + place.astype(np.uint64)))])
            columns = {"gram": pa.array(runs.key[kept].view(np.int64)),
                       "run": pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64))}
            if hashed:
                columns["windows"] = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                                              pa.array(windows.view(np.int64)))
            else:
                rows = pa.array(runs.text[kept] + first)
                columns |= {"owner": owners.take(rows), "mark": marks.take(rows),
                            "start": pa.array(runs.start[kept].astype(np.int64))}
            yield pa.RecordBatch.from_pydict(columns)


def _kept_words(text: bytes | None, places: list | None, window: int) -> tuple[int, int, bytes]:
    """Number of words, number of removed ones, and the others joined by a space."""
    words = (text or b"").split()
    if places is None or not len(places):
        return len(words), 0, b" ".join(words)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    for place in places:
        bits = np.flatnonzero(np.unpackbits(np.array([place["bits"]]).view(np.uint8), bitorder="little"))
        np.add.at(edge, place["start"] + bits, 1)
        np.add.at(edge, place["start"] + bits + window, -1)
    left = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    return len(words), len(words) - len(left), b" ".join([words[i] for i in left])


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Where repeated windows start, from the binary ``text`` and its key, ``owner`` and ``mark``.

    Returns one row per text with any, and an array ``places``: a word
    position and a bit for each window from there on that is repeated.  The
    texts are read again for the places of runs, which costs less than
    keeping these for all candidates.
    """
    checkpoint_dir(docs.sparkSession)
    sketch = docs.sparkSession.sparkContext.broadcast(build_sketch(docs.select("text"), window))
    texts = docs.select("owner", "mark", "text")
    distinct = (texts.mapInArrow(lambda batches: _candidate_runs(batches, window, sketch.value, True),
                                 "gram long, run long, windows array<long>")
                .groupBy("gram", "run").agg(F.count("*").alias("n"), F.any_value("windows").alias("windows"))
                .checkpoint())
    unlike = distinct.groupBy("gram").agg(F.count("*").alias("runs")).where("runs > 1").select("gram")
    single = (distinct.join(unlike, "gram")
              .select("gram", "run", "n", F.posexplode("windows").alias("place", "window")))
    again = (single.groupBy("gram", "window")
             .agg(F.sum("n").alias("n")).where("n > 1").select("gram", "window"))
    partly = (single.where("n = 1").join(again, ["gram", "window"]).groupBy("gram", "run")
              .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits")))
    wholly = distinct.where("n > 1").select("gram", "run", F.expr("shiftleft(1L, size(windows)) - 1").alias("bits"))
    runs = texts.mapInArrow(lambda batches: _candidate_runs(batches, window, sketch.value, False),
                            "gram long, run long, owner long, mark long, start long")
    return (runs.join(wholly.unionByName(partly), ["gram", "run"])
            .groupBy("owner", "mark").agg(F.collect_list(F.struct("start", "bits")).alias("places")))


def without_repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed``, the kept words and their digest."""
    if not GRAM_WORDS <= window:
        raise ValueError(f"a window has at least {GRAM_WORDS} words")
    text = F.col(text_column).cast("binary")
    # The mark tells a missing id from zero, and rows with the same id but other texts.
    number = F.col(id_column).cast("long")
    rows = docs.select(number.alias("doc_id"), text.alias("text"), F.coalesce(number, F.lit(0)).alias("owner"),
                       F.xxhash64(F.col(id_column), text).alias("mark"))

    @F.pandas_udf("n_words long, n_removed long, kept binary, kept_sha256 string")
    def cleaned(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        made = [_kept_words(*row, window) for row in zip(texts, places, strict=True)]
        return pd.DataFrame([(n, gone, kept, hashlib.sha256(kept).hexdigest()) for n, gone, kept in made],
                            columns=["n_words", "n_removed", "kept", "kept_sha256"])

    joined = rows.join(repeated_windows(rows, window), ["owner", "mark"], "left")
    return (joined.select("doc_id", cleaned("text", "places").alias("made"))
            .select("doc_id", "made.n_words", "made.n_removed",
                    F.col("made.kept").cast("string").alias("kept_text"), "made.kept_sha256"))
