"""Benchmark passages inside training documents, found with a suffix automaton.

The automaton holds every run of words of every benchmark item. It reads a
document word by word and always knows how many of the last words occur in
some item in this order, so one pass finds all passages of any length. Words
that no item has end a match; stretches between them that are too short to
hold a window are passed over with array operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.blocks import ALPHANUMERIC, Words, find_words, hash_spans, text_blocks, texts_of
from tripgrid.plans.common import stored_copy

# Text of benchmark items in one automaton; it takes about a hundred times as much memory.
PART_BYTES = 1 << 20
MARKED = "doc_id long, text string, hit binary, item_ids array<string>"


class SuffixAutomaton:
    """All runs of words of some sequences, with the sequences that hold each window."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int) -> None:
        self.window = window
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        # Ends of windows: the state that a window's words lead to, and the items with it.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        for item, words in items:
            if not words:
                continue
            for at, size, state in self.follow(words):
                if len(words) >= window:
                    if size >= window:
                        self.windows.setdefault(self._suffix(state, window), set()).add(item)
                elif at == len(words) - 1:
                    self.short.setdefault(self._suffix(state, len(words)), (len(words), set()))[1].add(item)
        # The nearest shorter run that is a whole short item, for each state.
        self.above = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.above[state] = up if up in self.short else self.above[up]

    def _extend(self, last: int, w: int) -> int:
        """Add word ``w`` after the run that ``last`` stands for."""
        if w in self.steps[last]:
            to = self.steps[last][w]
            return to if self.length[to] == self.length[last] + 1 else self._split(last, w, to)
        new = len(self.link)
        self.steps.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and w not in self.steps[at]:
            self.steps[at][w] = new
            at = self.link[at]
        if at >= 0:
            to = self.steps[at][w]
            self.link[new] = to if self.length[to] == self.length[at] + 1 else self._split(at, w, to)
        return new

    def _split(self, at: int, w: int, to: int) -> int:
        """Give the shorter runs that end in ``to`` a state of their own."""
        copy = len(self.link)
        self.steps.append(dict(self.steps[to]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[to])
        self.link[to] = copy
        while at >= 0 and self.steps[at].get(w) == to:
            self.steps[at][w] = copy
            at = self.link[at]
        return copy

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of what led to ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its position, how many words up to it match, and the state reached."""
        state = size = 0
        for at, w in enumerate(words):
            while state and w not in self.steps[state]:
                state = self.link[state]
                size = self.length[state]
            if w in self.steps[state]:
                state = self.steps[state][w]
                size += 1
            yield at, size, state

    def passages(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Windows in ``words``: first word, word after the last, and the items that hold it."""
        for at, size, state in self.follow(words):
            if size >= self.window:
                yield at + 1 - self.window, at + 1, self.windows.get(self._suffix(state, self.window), set())
            while state > 0:
                if state in self.short and self.short[state][0] <= size:
                    yield at + 1 - self.short[state][0], at + 1, self.short[state][1]
                state = self.above[state]


class Benchmark(NamedTuple):
    automaton: SuffixAutomaton
    known: np.ndarray
    shortest: int


def _words(batch: pa.RecordBatch) -> tuple:
    texts = texts_of(batch.column("text"))
    found = find_words(texts, ALPHANUMERIC)
    return texts, found, hash_spans(texts.data, found.starts, found.ends, ALPHANUMERIC)


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> Benchmark:
    batch = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in items], pa.string())})
    _, found, hashes = _words(batch)
    known, at = np.unique(hashes, return_inverse=True)
    parts = [at[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:])]
    automaton = SuffixAutomaton([(item, words) for (item, _), words in zip(items, parts)], window)
    return Benchmark(automaton, known, min((min(len(p), window) for p in parts if p), default=window))


class Hits(NamedTuple):
    """Which words of some texts are hit, how many of each text, and the items found in it."""

    words: np.ndarray
    counts: np.ndarray
    items: dict[int, set[str]]


def _hits(benchmark: Benchmark, found: Words, hashes: np.ndarray) -> Hits:
    automaton, known, shortest = benchmark
    at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
    ids = np.where(known[at] == hashes, at, -1) if len(known) else np.full(len(hashes), -1)
    hit = np.zeros(len(ids), bool)
    held: dict[int, set[str]] = {}
    # Stretches of known words inside one text.
    breaks = np.unique(np.concatenate([found.first, np.flatnonzero(ids < 0), np.flatnonzero(ids < 0) + 1]))
    long = np.flatnonzero(np.diff(breaks) >= shortest)
    for a, b in zip(breaks[long], breaks[long + 1]):
        if ids[a] < 0:
            continue
        for first, end, which in automaton.passages(ids[a:b].tolist()):
            hit[a + first : a + end] = True
            held.setdefault(int(np.searchsorted(found.first, a, side="right")) - 1, set()).update(which)
    total = np.concatenate([[0], np.cumsum(hit)])
    return Hits(hit, total[found.first[1:]] - total[found.first[:-1]], held)


def _all_hits(benchmark: Benchmark, batch: pa.RecordBatch, found: Words, hashes: np.ndarray) -> Hits:
    """Hits of this benchmark, and those that earlier parts of it left in the batch."""
    hits = _hits(benchmark, found, hashes)
    if "hit" not in batch.schema.names:
        return hits
    bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(batch.column("hit").to_pylist(), np.diff(found.first))]
    words = hits.words | np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool)
    for k, items in enumerate(batch.column("item_ids").to_pylist()):
        if items:
            hits.items.setdefault(k, set()).update(items)
    total = np.append(0, np.cumsum(words))
    return Hits(words, total[found.first[1:]] - total[found.first[:-1]], hits.items)


def _mark(items: object, window: int) -> Callable:
    """Add to each row which of its words are hit so far, and the items found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            _, found, hashes = _words(batch)
            hits = _all_hits(_automaton(items.value, window), batch, found, hashes)
            bits = [np.packbits(hits.words[a:b]).tobytes() for a, b in zip(found.first[:-1], found.first[1:])]
            which = pa.array([sorted(hits.items.get(k, ())) for k in range(batch.num_rows)], pa.list_(pa.string()))
            kept = [c for c in batch.schema.names if c not in ("hit", "item_ids")]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(bits, pa.binary()), which], [*kept, "hit", "item_ids"])

    return run


def _find(items: object, window: int, cut: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = _automaton(items.value, window)
        for batch in text_blocks(batches):
            texts, found, hashes = _words(batch)
            hit, n_hit, held = _all_hits(benchmark, batch, found, hashes)
            which = [sorted(held.get(k, ())) for k in range(batch.num_rows)]
            columns = {
                "doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(found.first)), "n_hit": pa.array(n_hit),
                "n_items": pa.array([len(x) for x in which], pa.int64()), "item_ids": pa.array(which, pa.list_(pa.string())),
                "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in which],
            }
            if cut:
                columns["rest"] = pa.array([_without(texts, found, hit, k) if n_hit[k] else None for k in range(batch.num_rows)], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _without(texts: tuple, found: tuple, hit: np.ndarray, k: int) -> str:
    """Text k without its passages; what stood between two words of a passage goes too."""
    a, b = found.first[k], found.first[k + 1]
    edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0)) + a
    at, kept = texts.bounds[k], []
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(texts.data[at : found.starts[first]].tobytes())
        at = found.ends[end - 1]
    return b"".join([*kept, texts.data[at : texts.bounds[k + 1]].tobytes()]).decode()


def _parts(benchmark: DataFrame) -> list[DataFrame]:
    """The items' ids and texts in parts of about ``PART_BYTES``."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k) for k in range(parts)]


def _held(part: DataFrame) -> object:
    """A part of the items on every executor."""
    return part.sparkSession.sparkContext.broadcast(tuple(sorted(tuple(r) for r in part.collect())))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5, cut: bool = False) -> DataFrame:
    """Find words of documents that belong to passages of benchmark items.

    Needs ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the benchmark; other columns are ignored. A passage is ``window``
    consecutive words of an item, or the whole item if it has fewer. Words are
    runs of digits, letters and characters beyond ASCII; A-Z read as a-z.

    Returns a row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside passages), ``n_items``, ``items_sha256`` (of the comma-joined item
    ids, sorted as text), ``contaminated`` (at least ``percent`` % of the words
    are hit) and ``item_ids``. With ``cut``, ``rest`` holds the text without
    its passages, null where there are none.

    Null texts have no words. Items that are null or have no words match
    nothing; rows that repeat an item id count as one item. A large benchmark
    is searched for in parts, one after another, so memory does not grow with it.
    """
    schema = "doc_id long, n_words long, n_hit long, n_items long, item_ids array<string>, items_sha256 string" + ", rest string" * cut
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    *earlier, last = _parts(benchmark)
    for part in earlier:
        items = _held(part)
        rows = stored_copy(rows.mapInArrow(_mark(items, window), MARKED), "benchmark-hits")
        items.unpersist()
    found = rows.mapInArrow(_find(_held(last), window, cut), schema)
    judged = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    first = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"]
    return found.select(*first, judged.alias("contaminated"), "item_ids", *["rest"] * cut)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Drop documents of which benchmark passages are at least ``percent`` %.

    All columns stay. Each row is judged by its own text, so repeated or null
    ids do not matter.
    """
    parts = _parts(benchmark)
    if len(parts) > 1:
        # Texts that a large benchmark contaminates, without their rows' other columns.
        judged = benchmark_passages(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark, window, percent)
        bad = stored_copy(judged.where("contaminated").select(F.col("doc_id").alias("bad text")).distinct(), "contaminated-texts")
        return docs.join(bad, F.xxhash64("text") == F.col("bad text"), "left_anti")
    held = _held(parts[0])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            _, found, hashes = _words(batch)
            n_hit = _hits(_automaton(held.value, window), found, hashes).counts
            yield batch.filter(pa.array((n_hit == 0) | (100 * n_hit < percent * np.diff(found.first))))

    return docs.mapInArrow(keep, docs.schema)
