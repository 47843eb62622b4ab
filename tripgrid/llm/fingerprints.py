"""Fingerprints of texts that survive edits: digests of chunks whose borders the content sets.

A rolling gear hash of the last 32 bytes decides where a chunk ends, so an edit
changes the chunks around it and no others, wherever it shifts the rest. Borders
are normalised: rare at first, frequent once a chunk has its normal length, so
that lengths vary little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripgrid.llm.blocks import SEED, Texts, hash_spans, text_blocks, texts_of
from tripgrid.llm.ordered import in_id_order

LEAST, NORMAL, MOST = 32, 64, 256
GEAR = np.random.default_rng(SEED).integers(0, 2**32, 256, dtype=np.uint32)
RARE_BITS, FREQUENT_BITS = 6, 5


def chunk_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of all texts end, and how many each text has."""
    rolling = GEAR[texts.data]
    for k in (1, 2, 4, 8, 16):
        rolling[k:] = rolling[k:] + (rolling[:-k] << np.uint32(k))
    found = np.flatnonzero(rolling >> np.uint32(32 - FREQUENT_BITS) == 0)
    rare = (rolling[found] >> np.uint32(32 - RARE_BITS) == 0).tolist()
    borders, k = (found + 1).tolist(), 0
    borders.append(len(texts.data) + MOST)
    rare.append(True)
    ends, counts = [], []
    for start, stop in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
        before = len(ends)
        while start < stop:
            while borders[k] < start + LEAST:
                k += 1
            while not rare[k] and borders[k] < start + NORMAL:
                k += 1
            start = min(borders[k], start + MOST, stop)
            ends.append(start)
        counts.append(len(ends) - before)
    return np.array(ends, np.int64), np.array(counts, np.int64)


def fingerprints(texts: Texts) -> list[np.ndarray]:
    """For each text its different chunks, ascending: 48 bits of digest, 16 of length."""
    ends, counts = chunk_ends(texts)
    starts = np.concatenate([texts.bounds[:1], ends[:-1]]) if len(ends) else ends
    chunks = hash_spans(texts.data, starts, ends) << np.uint64(16) | (ends - starts).astype(np.uint64)
    return [np.unique(x) for x in np.split(chunks, np.cumsum(counts)[:-1])] if len(counts) else []


def _length(chunks: np.ndarray) -> int:
    return int((chunks & np.uint64(0xFFFF)).sum())


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """How much of text ``a``, by length, is in ``b``: 1 if all of it is.

    Two empty texts are alike; an empty and another text are not.
    """
    whole = _length(a)
    return _length(np.intersect1d(a, b, assume_unique=True)) / whole if whole else float(not len(b))


def _as_text(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").tobytes().hex()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the one after it; the last of a range only serves the one before."""
    held: list[tuple] = []

    def out(rows: list[tuple]) -> pa.RecordBatch:
        edited = [a[1][: len(a[1]) - len(a[1]) // 2] + b[1][: len(a[1]) // 2] for a, b in zip(rows, rows[1:])]
        marks = fingerprints(texts_of(pa.array(edited, pa.large_string())))
        columns = {
            "doc_id": pa.array([r[0] for r in rows[:-1]], pa.int64()), "n_chars": pa.array([len(r[1]) for r in rows[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            "fingerprint": pa.array([_as_text(r[2]) for r in rows[:-1]], pa.string()), "edited_fingerprint": pa.array(map(_as_text, marks), pa.string()),
            "near_edited": pa.array([containment(r[2], m) for r, m in zip(rows, marks)], pa.float64()),
            "near_next": pa.array([containment(a[2], b[2]) for a, b in zip(rows, rows[1:])], pa.float64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in text_blocks(batches):
        texts = [x or "" for x in batch.column("text").to_pylist()]
        rows = list(zip(batch.column("doc_id").to_pylist(), texts, fingerprints(texts_of(batch.column("text"))), batch.column("after").to_pylist()))
        own = [r for r in rows if not r[3]]
        if held and held[-1][3]:
            continue
        held += own + [r for r in rows if r[3]][:1]
        yield out(held)
        held = held[-1:]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and a copy whose second half comes from the next document.

    Needs ``doc_id`` and ``text``. The next document is the one with the next
    doc_id, after the last the first; rows that repeat a doc_id follow each
    other in the order of their texts, and null ids come first. Returns a row
    per input row: ``doc_id``, ``n_chars`` (code points; null texts are empty),
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and how much of
    the text, by its fingerprint, is in the edited text (``near_edited``) and in
    the next document (``near_next``).
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_id_order(docs, parts, with_next=True).mapInArrow(_compare, schema)
