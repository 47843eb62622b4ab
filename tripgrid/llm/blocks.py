"""Texts of Arrow batches as flat byte arrays, and the words inside them.

The functions work on UTF-8 bytes directly, so a task handles a few megabytes
of text with a handful of array operations and builds no string objects.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of a 64-bit mixer and of the positional hash, and a fixed seed.
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BASE = 0x9E3779B97F4A7C15
SEED = 20130101
BLOCK_BYTES = 4 << 20
SPAN_BYTES = 1 << 18

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


class Texts(NamedTuple):
    """``data`` holds the texts one after another; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words; those of text i are first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column (null reads as empty)."""
    column = pc.fill_null(column, "") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``size`` bytes of text each, or one longer text."""
    for batch in batches:
        bounds = texts_of(batch.column(column)).bounds
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


@lru_cache
def _lookup(letters: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and each byte's random value; A-Z count as a-z."""
    fold = np.arange(256)
    fold[0x41:0x5B] += 0x20
    inside = np.isin(fold, np.frombuffer(letters, np.uint8))
    return inside, np.random.default_rng(SEED).integers(1, 2**64, 256, dtype=np.uint64)[fold]


def find_words(texts: Texts, letters: bytes) -> Words:
    """Maximal runs of bytes that belong to ``letters`` once A-Z read as a-z."""
    inside = _lookup(letters)[0][texts.data]
    filled = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[filled] = inside[filled]
    closes[filled[1:] - 1] = inside[filled[1:] - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.bounds))


def not_whitespace() -> bytes:
    """All bytes but blanks and the line controls 09 to 0D."""
    return bytes(b for b in range(256) if b not in WHITESPACE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 2**64)
    up, down = np.full(size, BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: bytes | None = None) -> np.ndarray:
    """A 64-bit hash of each byte span; spans must ascend and not overlap.

    With ``letters``, A-Z hash as a-z.
    """
    out = np.empty(len(starts), np.uint64)
    values = _lookup(letters)[1] if letters else np.random.default_rng(SEED + 1).integers(1, 2**64, 256, dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, base + SPAN_BYTES, side="right")))
        size = int(ends[end - 1] - base)
        up, down = _powers(1 << max(18, (size - 1).bit_length()))
        terms = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base : base + size]] * up[:size], out=terms[1:])
        s, e = starts[at:end] - base, ends[at:end] - base
        out[at:end] = mix((terms[e] - terms[s]) * down[s] + (e - s).astype(np.uint64))
        at = end
    return out


def windows_of(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, text by text.

    A text with fewer words, but not none, has one run: all its words.
    Returns the hashes and the position of each text's first.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    room = np.repeat(first[1:], runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + np.where(at + k < room, padded[at + k], np.uint64(k + 1))
    return mix(total), begin
