"""Token ids of documents in compressed files that give back single documents.

A file is a row of independent Zstandard frames and works with any Zstandard
reader. The last data frame lists the documents; behind it, a skippable frame
holds the seek table: sizes and checksum of every frame. A reader loads the end
of the file, then decompresses only frames with documents it wants.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.llm.blocks import text_blocks
from tripgrid.llm.ordered import in_id_order
from tripgrid.plans.common import new_output_path

FRAME_BYTES = 1 << 20
# The public seekable format: a skippable frame's number, the seek table's own, and the flag for checksums.
SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "<u1"), ("frame", "<u4"), ("start", "<u8"), ("ids", "<u8")])
ID = np.dtype("<u4")
CACHED_WORDS = 500_000
# A character that words hardly ever hold, to part words encoded in one go.
MARK = "\x01"
# How tokenizers write that they keep letters, single digits and other signs apart.
SIGNS_APART = r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Frame(NamedTuple):
    at: int
    packed: int
    size: int
    checksum: int


class TokenFileWriter:
    """Write documents one after another; ``close`` adds the list and the seek table."""

    def __init__(self, to: BinaryIO, frame_bytes: int = FRAME_BYTES) -> None:
        self.to, self.frame_bytes = to, frame_bytes
        self.pack = zstandard.ZstdCompressor(level=1)
        self.waiting: list[bytes] = []
        self.size, self.ids = 0, 0
        self.frames: list[bytes] = []
        self.docs: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Add a document's token ids, as little-endian unsigned 32-bit integers."""
        self.docs.append((doc_id or 0, doc_id is not None, len(self.frames), self.size, len(ids) // ID.itemsize))
        self.waiting.append(ids)
        self.size += len(ids)
        self.ids += len(ids) // ID.itemsize
        if self.size >= self.frame_bytes:
            self._frame(b"".join(self.waiting))

    def _frame(self, data: bytes) -> None:
        packed = self.pack.compress(data)
        self.to.write(packed)
        self.frames.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._frame(b"".join(self.waiting))
        self._frame(np.array(self.docs, DOCUMENT).tobytes())
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), CHECKSUMS, SEEKABLE)
        self.to.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Documents of a file, by position; ``docs`` lists them."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        end = file.seek(0, os.SEEK_END)
        file.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("not a token file")
        file.seek(end - 9 - 12 * count)
        at, self.frames = 0, []
        for packed, size, checksum in struct.iter_unpack("<III", file.read(12 * count)):
            self.frames.append(Frame(at, packed, size, checksum))
            at += packed
        self.docs = np.frombuffer(self.frame(count - 1), DOCUMENT)

    def frame(self, k: int) -> bytes:
        """Decompress one frame and check it."""
        f = self.frames[k]
        self.file.seek(f.at)
        data = zstandard.ZstdDecompressor().decompress(self.file.read(f.packed), max_output_size=max(1, f.size))
        if len(data) != f.size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != f.checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def read(self, wanted: Iterable[int]) -> Iterator[tuple[int, memoryview]]:
        """Positions and token ids; frames without wanted documents stay compressed."""
        held, data = -1, b""
        for k in wanted:
            doc = self.docs[k]
            if doc["frame"] != held:
                held, data = int(doc["frame"]), self.frame(int(doc["frame"]))
            start = int(doc["start"])
            yield k, memoryview(data)[start : start + int(doc["ids"]) * ID.itemsize]


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space, so that words encode apart.

    Most words of a text occurred before; their ids are looked up. If the tokenizer
    keeps signs apart from letters, a word is known with any full stop or comma behind it.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        cuts = json.loads(tokenizer)["pre_tokenizer"] or {}
        patterns = [cut.get("pattern", {}).get("Regex", "") for cut in cuts.get("pretokenizers", [cuts])[:1]]
        self.ends = ".,;:!?" if patterns[0].endswith(SIGNS_APART) else ""
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if new := set(words).difference(self.known):
            if len(self.known) > CACHED_WORDS:
                # Words still in use return from the older half.
                self.known, self.older, new = {}, self.known, set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        cut = {}
        for word in words:
            if (stem := word.rstrip(self.ends)) != word and stem[-1:].lower().isalnum():
                cut[word] = stem, word[len(stem) :]
        whole = words.difference(cut).union(*cut.values()).difference(self.known)
        self.known.update((w, self.older[w]) for w in whole if w in self.older)
        unseen = list(whole.difference(self.known))
        self.known.update(zip(unseen, self._encode(unseen)))
        self.known.update((word, self.known[stem] + self.known[end]) for word, (stem, end) in cut.items())

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one text of all of them unless a word holds the mark."""
        if words and len(self.mark) == 1:
            text = f" {MARK} ".join(words)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID)
            marks = np.flatnonzero(ids == self.mark[0])
            if len(marks) == len(words) - 1:
                data, at = ids.tobytes(), marks * ID.itemsize
                return [data[x:y] for x, y in zip([0, *(at + ID.itemsize).tolist()], [*at.tolist(), len(data)])]
        return [np.array(found.ids, ID).tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One for all tasks of a Python worker, so that later tasks find known words."""
    return WordEncoder(tokenizer)


def _write(tokenizer: object, end_id: int, folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer.value), np.array([end_id], ID).tobytes()
        part = TaskContext.get().partitionId()
        store, at = FileSystem.from_uri(folder)
        store.create_dir(at)
        # Each attempt writes a file of its own; a lost task leaves nothing that is read.
        path = f"{at}/part-{part:06d}-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(path, compression=None) as to:
            writer = TokenFileWriter(to)
            for batch in text_blocks(batches):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    writer.add(doc_id, encode(text or "") + end)
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [path.rpartition("/")[2]], "ids": pa.array([writer.ids], pa.int64())})

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending order of doc_id.

    Needs ``doc_id`` and ``text``; null texts are empty. Each document ends
    with ``end_id``. Null ids come first, and rows that repeat an id follow
    each other in the order of their texts. The tokenizer must drop white
    space. Returns the written files: ``part`` (their order), ``file`` and
    ``ids`` (how many it has). Files that a failed attempt left are not listed.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_id_order(docs, parts).mapInArrow(_write(tokenizer, end_id, folder), "part int, file string, ids long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def _read(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{at}/{row['file']}") as file:
                    reader = TokenFileReader(file)
                    sums = [zlib.crc32(ids) for _, ids in reader.read(range(len(reader.docs)))]
                    docs = reader.docs
                    ids = pa.array(docs["doc_id"].astype(np.int64), mask=docs["known"] == 0)
                    counts = docs["ids"].astype(np.int64)
                    starts = row["before"] + np.cumsum(counts) - counts
                    yield pa.RecordBatch.from_arrays([ids, pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_positions(files: DataFrame, folder: str) -> DataFrame:
    """What the files hold: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32``."""
    # One row a file.
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("part", "file", F.coalesce(before, F.lit(0)).alias("before"))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionById(parts, F.col("part")).mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_round_trip(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the documents' token files to the shared folder and read them back."""
    folder = new_output_path(docs.sparkSession, "token-ids")
    return read_token_positions(write_token_files(docs, folder, tokenizer_path, end_id), folder)
