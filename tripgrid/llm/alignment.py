"""Align the tokens that two tokenizers make of the same texts.

Both cut a text's bytes. Where a token of each ends at the same byte, a group
ends; the tokens inside a group belong together. How often two token ids are
linked over the whole corpus tells which id of one vocabulary stands for an id
of the other.

Both tokenizers cut between words, so a group never reaches over a word's end,
and each different word is aligned once for a task.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.blocks import text_blocks
from tripgrid.plans.common import stored_copy

BLOCK_BYTES = 1 << 20
CACHED_WORDS = 400_000
# Groups with more links than this are counted by their different ids.
LARGE_GROUP = 4_096
# Up to this many pairs of ids are sent to all tasks.
FREQUENT_PAIRS = 400_000
SPACE = "▁"

# Where words may be cut, and texts that need the slower way to do it.
BREAKS = re.compile(r"(?<=\S)(?=[ \n])|(?<=\S\n)(?=\S)")
UNUSUAL = re.compile(r"\0|\s\s|\n\Z|[^\S \n]")


def _byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else the next from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(SPACE, " ").encode()


def common_ends(a_ends: Iterable[int], b_ends: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where both id lists are cut: for each byte offset at which a token of each ends, how many tokens end by then."""
    a_at = {end: k for k, end in enumerate(a_ends, 1)}
    b_at = {end: k for k, end in enumerate(b_ends, 1)}
    both = sorted(a_at.keys() & b_at.keys())
    return tuple(np.fromiter(map(at.__getitem__, both), np.int64, len(both)) for at in (a_at, b_at))


class Side(NamedTuple):
    """Tokens of one tokenizer: their ids, and for each group its first token and how many it has."""

    ids: np.ndarray
    first: np.ndarray
    sizes: np.ndarray


def _expand(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions start, start + 1, ... of runs with these sizes, and the run of each."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(run)) + (starts - np.cumsum(sizes) + sizes)[run], run


def _links(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs of ids as one number each, how often each occurs, and its group."""
    large = np.flatnonzero(a.sizes * b.sizes > LARGE_GROUP)
    sizes = a.sizes * b.sizes
    sizes[large] = 0
    k, group = _expand(np.zeros(len(sizes), np.int64), sizes)
    pairs = a.ids[a.first[group] + k // b.sizes[group]] << 32 | b.ids[b.first[group] + k % b.sizes[group]]
    found = [(pairs, np.ones(len(pairs), np.int64), group)]
    for g in large:
        # Few different ids make up such a group.
        (x, m), (y, n) = (np.unique(s.ids[s.first[g] : s.first[g] + s.sizes[g]], return_counts=True) for s in (a, b))
        found.append(((x[:, None] << 32 | y).ravel(), np.outer(m, n).ravel(), np.full(len(x) * len(y), g)))
    pairs, times, group = map(np.concatenate, zip(*found))
    order = np.argsort(group, kind="stable") if len(large) else slice(None)
    return pairs[order], times[order], group[order]


class Aligner:
    """Align texts by a byte-level tokenizer (its JSON) and a model of pieces (its bytes)."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = _byte_letters()
        special = {x["id"] for x in json.loads(tokenizer)["added_tokens"]}
        words = (self.a.id_to_token(k) for k in range(self.a.get_vocab_size()))
        self.a_bytes = [b"" if k in special else bytes(letters[c] for c in word) for k, word in enumerate(words)]
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = list(map(_piece_bytes, pieces))
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        cuts = json.loads(tokenizer)["pre_tokenizer"] or {}
        #: Whether no token of either reaches over a word's end.
        self.apart = cuts.get("type") == "ByteLevel" and cuts["use_regex"] and self.b.piece_to_id("<0x0A>") != self.b.unk_id()
        self.apart = self.apart and not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each word: tokens of both, groups, links, and 1 if the tokens do not spell it.
        self.counts = array("q")
        self.pairs: dict[int, int] = {}
        self.linked, self.times, self.first = array("i"), array("q"), array("q", [0])

    def words(self, text: str) -> list[str]:
        """``text``, which starts with a blank, in parts that both tokenizers treat apart."""
        if not self.apart:
            return [text]
        if UNUSUAL.search(text):
            return BREAKS.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")[1:]

    def learn(self, words: list[str]) -> None:
        """Align words not met before, all in one go."""
        # A model of pieces puts a blank before a text; behind a line feed, words stay as they are.
        b_ids = self.b.encode(["\n" + w for w in words] if self.apart else [w[1:] for w in words], num_threads=1)
        b_ids = [b[2:] for b in b_ids] if self.apart else b_ids
        a_ids = [found.ids for found in self.a.encode_batch_fast(words, add_special_tokens=False)]
        spelt = lambda tokens, ids: b"".join(map(tokens.__getitem__, ids))
        texts = [w.encode() for w in words]
        if not spelt(self.a_bytes, chain.from_iterable(a_ids)) == spelt(self.b_bytes, chain.from_iterable(b_ids)) == b"".join(texts):
            good = [spelt(self.a_bytes, a) == spelt(self.b_bytes, b) == t for a, b, t in zip(a_ids, b_ids, texts)]
            for word in (w for w, ok in zip(words, good) if not ok):
                self.known[word] = len(self.groups)
                self.groups.append("")
                self.counts.extend((0, 0, 0, 0, 1))
                self.first.append(len(self.linked))
            words, texts, a_ids, b_ids = ([x for x, ok in zip(xs, good) if ok] for xs in (words, texts, a_ids, b_ids))
        if not words:
            return
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        i, j = common_ends(a_ends.tolist(), b_ends.tolist())
        a_side, b_side = (Side(ids, np.append(0, ends[:-1]), np.diff(ends, prepend=0)) for ids, ends in ((a, i), (b, j)))
        # Both tokenizers end at each word's end, so groups do not reach over it.
        word_ends = np.searchsorted(a_ends[i - 1], np.cumsum(list(map(len, texts))), side="right")
        pairs, times, group = _links(a_side, b_side)
        links = np.searchsorted(group, np.append(0, word_ends))
        different, at = np.unique(pairs, return_inverse=True)
        numbers = np.fromiter((self.pairs.setdefault(p, len(self.pairs)) for p in different.tolist()), np.int32, len(different))
        all_times = np.append(0, np.cumsum(times))
        tokens_a, tokens_b = i[word_ends - 1], j[word_ends - 1]
        totals = [np.diff(x, prepend=0) for x in (tokens_a, tokens_b, word_ends)]
        self.counts.frombytes(np.stack([*totals, np.diff(all_times[links]), np.zeros(len(words), np.int64)], axis=1).astype(np.int64).tobytes())
        self.first.frombytes((len(self.linked) + links[1:]).astype(np.int64).tobytes())
        self.linked.frombytes(numbers[at].tobytes())
        self.times.frombytes(times.tobytes())
        written = self._written(a_side, b_side)
        ends = (tokens_a + tokens_b).tolist()
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += ["".join(written[x:y]) for x, y in zip([0, *ends], ends)]

    def _written(self, a: Side, b: Side) -> list[str]:
        """The tokens in writing: first A's of a group, then B's, each with the sign that follows it."""
        out = np.empty(len(a.ids) + len(b.ids), object)
        for side, other, inner, last in ((a, np.zeros(len(a.sizes), np.int64), ",", "|"), (b, a.sizes, ",", ";")):
            at, _ = _expand(a.first + b.first + other, side.sizes)
            ends = np.zeros(len(side.ids), bool)
            ends[side.first + side.sizes - 1] = True
            out[at] = [f"{k}{last if end else inner}" for k, end in zip(side.ids.tolist(), ends.tolist())]
        return out.tolist()

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Counts, groups and different linked pairs of each text."""
        split = [self.words(" " + t) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.clear()
        self.learn(list(set(chain.from_iterable(split)).difference(self.known)))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        doc = np.repeat(np.arange(len(split)), sizes)
        bounds = np.append(0, np.cumsum(sizes))
        sums = np.zeros((len(words) + 1, 5), np.int64)
        np.cumsum(np.array(self.counts).reshape(-1, 5)[words], axis=0, out=sums[1:])
        counts = (sums[bounds[1:]] - sums[bounds[:-1]]).T.copy()
        good = counts[4] == 0
        counts[:, ~good] = 0
        # All links of all words, then one number for a text and a pair.
        words, doc = words[good[doc]], doc[good[doc]]
        first = np.array(self.first)
        at, run = _expand(first[words], first[words + 1] - first[words])
        keys = doc[run] << 32 | np.array(self.linked)[at]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        begins = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(np.array(self.times)[at[order]], begins) if len(keys) else np.zeros(0, np.int64)
        pairs = np.fromiter(self.pairs, np.int64, len(self.pairs))[keys[begins] & 0xFFFFFFFF]
        bounds = np.searchsorted(keys[begins] >> 32, np.arange(len(split) + 1)).astype(np.int32)
        written = ("".join(map(self.groups.__getitem__, map(self.known.__getitem__, s)))[:-1] for s in split)
        digests = [sha256(w.encode()).hexdigest() if s and ok else "" for w, s, ok in zip(written, split, good)]
        return {
            **dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, counts[:4]))),
            "groups_sha256": pa.array(digests, pa.string()),
            "pairs": pa.ListArray.from_arrays(bounds, pa.array(pairs)),
            "times": pa.ListArray.from_arrays(bounds, pa.array(times)),
        }


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    """One for all tasks of a Python worker, so that later tasks find known words."""
    return Aligner(tokenizer, model)


def _align(files: object) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in text_blocks(batches, size=BLOCK_BYTES):
            found = aligner.align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **found})

    return run


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    Tokenizer A is a byte-level one in a JSON file and reads a blank and the
    text; B is a model of pieces, which adds that blank itself. Strings of
    special tokens inside texts are plain text. Needs ``doc_id`` and ``text``;
    other columns are left out.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of an A and a B token in one group), ``n_best`` (links whose pair of
    ids occurs in as many documents as any pair of that A id), ``count_sum``
    (over all links, the documents with that pair) and ``groups_sha256`` (digest
    of the groups, written ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and
    texts that B's pieces do not spell, have no tokens: zeros and ''. Repeated
    rows are documents of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as a, open(model_path, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_align(files), schema)
    aligned = stored_copy(rows.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    # One row for each id of A's vocabulary.
    highest = counted.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("highest"))
    best = (F.col("docs") == F.col("highest")).cast("int").alias("best")
    known = counted.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select("pair", "docs", best)
    known = stored_copy(known, "linked-pairs")
    # No more than FREQUENT_PAIRS pairs can have this share of all; the others are too rare to fill a task.
    total = known.agg(F.sum("docs")).first()[0] or 0
    frequent = F.col("docs") * FREQUENT_PAIRS >= total
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.times")
    common = F.broadcast(known.where(frequent))
    met = links.join(common, "pair").unionByName(links.join(common.select("pair"), "pair", "left_anti").join(known.where(~frequent), "pair"))
    sums = met.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    own = aligned.drop("pairs", "times")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return own.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
