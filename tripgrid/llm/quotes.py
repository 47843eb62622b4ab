"""Rebuild conversations from messages that quote what they answer.

Quoted lines start with ``>``, once for each level. A message answers the one
whose own words it quotes, whole or in part; what that one quoted in turn tells
messages with the same words apart.

Most messages quote all that they answer, which a single hash finds. For the
others every paragraph and line is looked up. One that many messages hold would
pair them all with each message quoting it; of the messages that hold the same
such passages, only the first is compared.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.blocks import BASE, text_blocks
from tripgrid.llm.joins import join_counted
from tripgrid.plans.common import ensure_checkpoint_dir

MARKS = re.compile(r"(?:[ \t]*>)+")
# A paragraph, or a line of one that has several: its hash and length, the paragraph's place and its quote level.
PASSAGE = np.dtype([("hash", "<u8"), ("size", "<u4"), ("place", "<u4"), ("level", "<u4"), ("line", "?")])
PACK = struct.Struct("<QIII?").pack
# Passages in more messages than this are common.
COMMON = 16


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little")


def read_message(text: str) -> tuple[str, list[bytes], bytes | None, bytes]:
    """A message's own text, its digests, the digest of all it quotes, and its passages.

    There is a digest for each quote level, of the words down to that level.
    Line breaks, spacing and case do not change them.
    """
    own, paragraphs, before = [], [], None
    for line in re.split(r"\r?\n", text):
        level = 0
        if marks := MARKS.match(line):
            level, line = marks[0].count(">"), line[marks.end() :].removeprefix(" ")
        else:
            own.append(line)
        plain = " ".join(line.lower().split())
        if plain and level != before:
            paragraphs.append((level, []))
        if plain:
            paragraphs[-1][1].append(plain)
        before = level if plain else None
    levels: dict[int, list[str]] = {}
    passages = []
    for place, (level, lines) in enumerate(paragraphs):
        whole = " ".join(lines)
        levels.setdefault(level, []).append(whole)
        passages.append(PACK(_hash(whole), len(whole), place, level, False))
        if len(lines) > 1:
            passages += [PACK(_hash(x), len(x), place, level, True) for x in lines]
    said, quoted, digests = blake2b(digest_size=16), blake2b(digest_size=16), []
    for level in sorted(levels):
        words = " ".join(levels[level])
        said.update(f"{level} {words}\n".encode())
        digests.append(said.digest())
        if level:
            quoted.update(f"{level - 1} {words}\n".encode())
    return "\n".join(own).strip(" "), digests, quoted.digest() if 1 in levels else None, b"".join(passages)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        found = list(zip(*(read_message(x or "") for x in batch.column("text").to_pylist())))
        kinds = pa.string(), pa.list_(pa.binary()), pa.binary(), pa.binary()
        yield pa.RecordBatch.from_arrays([batch.column("message_id"), *map(pa.array, found, kinds)], ["message_id", "text", "digests", "quoted", "passages"])


def parse_quotes(messages: DataFrame) -> DataFrame:
    """``message_id`` and what ``read_message`` finds: ``text``, ``digests``, ``quoted`` and ``passages``."""
    kind = messages.schema["message_id"].dataType.simpleString()
    return messages.select("message_id", "text").mapInArrow(_read, f"message_id {kind}, text string, digests array<binary>, quoted binary, passages binary")


def _keys(passages: np.ndarray, up: int) -> np.ndarray:
    """Passages with their level, ``up`` levels less: equal where one message quotes another's."""
    return passages["hash"] + (passages["level"].astype(np.uint64) - np.uint64(up)) * np.uint64(BASE)


def _list_keys(quoted: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("passages").to_pylist()
            passages = np.frombuffer(b"".join(packed), PASSAGE)
            owner = np.repeat(np.arange(len(packed)), [len(x) // PASSAGE.itemsize for x in packed])
            used = passages["level"] >= int(quoted)
            pairs = np.unique(np.rec.fromarrays([owner[used], _keys(passages[used], int(quoted))], names="owner,key"))
            yield pa.RecordBatch.from_arrays([batch.column("message_id").take(pa.array(pairs["owner"])), pa.array(pairs["key"].view(np.int64))], ["message_id", "key"])

    return run


def matched_lengths(reply: np.ndarray, original: np.ndarray) -> list[int]:
    """How much of each level that a reply quotes the original has, in characters.

    Lines count where their paragraph is not found whole.
    """
    asked = reply[reply["level"] > 0]
    found = np.isin(_keys(asked, 1), _keys(original, 0))
    whole = found & ~asked["line"]
    counted = whole | (found & ~np.isin(asked["place"], asked["place"][whole]))
    _, level = np.unique(asked["level"], return_inverse=True)
    return np.bincount(level, weights=counted * asked["size"].astype(float)).astype(int).tolist()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of which the second has words the first quotes; missing lengths are negative, so that the best comes first."""
    for batch in batches:
        pairs = zip(batch.column("passages").to_pylist(), batch.column("held").to_pylist())
        lengths = [[-x for x in matched_lengths(np.frombuffer(a, PASSAGE), np.frombuffer(b, PASSAGE))] for a, b in pairs]
        found = pa.RecordBatch.from_arrays([batch.column("message_id"), batch.column("original"), pa.array(lengths, pa.list_(pa.int64()))], ["message_id", "original", "lengths"])
        yield found.filter(pa.array([x[0] < 0 for x in lengths], pa.bool_()))


def _quoted_whole(parsed: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of messages that quote all words of another, and what it quotes, as far as they go."""
    entry = lambda x, asks: F.struct(x.alias("passage"), F.lit(asks).alias("asks"))
    each = F.explode(F.concat(F.transform("digests", lambda x: entry(x, False)), F.array(entry(F.col("quoted"), True))))
    rows = parsed.select("message_id", each.alias("p")).select("message_id", "p.*").where("passage is not null")
    known = rows.groupBy("passage").agg(F.min(F.when(~F.col("asks"), F.col("message_id"))).alias("original"), F.count(F.when(F.col("asks"), 1)).alias("copies"))
    known = known.where("original is not null and copies > 0").checkpoint()
    found = join_counted(rows.where("asks"), known, "passage", known.agg(F.sum("copies")).first()[0] or 0)
    return found.where("original < message_id").select("message_id", F.col("original").alias("parent_id"))


def _quoted_in_part(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of the replies that quote passages of another message.

    The parent has most of the quoted text, then most of what is quoted at each
    deeper level, then the smallest id.
    """
    kind = parsed.schema["message_id"].dataType.simpleString()
    keys = lambda df, quoted: df.select("message_id", "passages").mapInArrow(_list_keys(quoted), f"message_id {kind}, key long")
    total = lambda df, column: df.agg(F.sum(column)).first()[0] or 0
    asks, holds = keys(replies, True).checkpoint(), keys(parsed, False)
    rows = holds.select("key", F.lit(1).alias("held"), F.lit(0).alias("asked")).union(asks.select("key", F.lit(0), F.lit(1)))
    known = rows.groupBy("key").agg(F.sum("held").alias("held"), F.sum("asked").alias("asked")).where("held > 0 and asked > 0").checkpoint()
    holders = join_counted(holds, known.select("key", F.col("held").alias("copies")), "key", total(known, "held")).checkpoint()
    alike = holders.where(F.col("copies") > COMMON).groupBy("message_id").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    first = alike.groupBy("keys").agg(F.min("message_id").alias("original")).select(F.explode("keys").alias("key"), "original")
    some = holders.where(F.col("copies") <= COMMON).select("key", F.col("message_id").alias("original")).union(first)
    table = some.groupBy("key").agg(F.collect_list("original").alias("originals")).join(known.select("key", F.col("asked").alias("copies")), "key")
    pairs = join_counted(asks, table, "key", total(known, "asked")).select("message_id", F.explode("originals").alias("original"))
    pairs = pairs.where("original < message_id").distinct().checkpoint()
    sizes = pairs.groupBy("original").agg(F.count("*").alias("copies"))
    held = parsed.select(F.col("message_id").alias("original"), F.col("passages").alias("held")).join(sizes, "original")
    both = join_counted(pairs, held, "original", pairs.count()).join(replies.select("message_id", "passages"), "message_id")
    found = both.select("message_id", "original", "passages", "held").mapInArrow(_compare, f"message_id {kind}, original {kind}, lengths array<long>")
    return found.groupBy("message_id").agg(F.min(F.struct("lengths", "original")).alias("best")).select("message_id", F.col("best.original").alias("parent_id"))


def _parents(parsed: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of every message that quotes another's own words."""
    whole = _quoted_whole(parsed).checkpoint()
    rest = parsed.where("quoted is not null").join(whole, "message_id", "left_anti").select("message_id", "passages").checkpoint()
    return whole if rest.isEmpty() else whole.union(_quoted_in_part(parsed, rest))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Order messages into conversations by what they quote.

    Needs ``message_id`` (of an orderable type) and ``text``; others are
    ignored. Returns a row per message: ``message_id``, ``conversation_id``
    (its first message), ``parent_id`` (null where nothing known is quoted),
    ``depth`` (messages it builds on) and ``text`` without quotes. Sorted by
    conversation, depth and id, they read as written.

    A message may quote single paragraphs or lines of the one it answers, in
    several places. Among messages that it quotes equally, one quoted whole goes
    first, then the one with the smallest id. Only messages with smaller ids count as originals, so there
    are no circles. Rows that repeat a message_id count once, with the
    alphabetically first text; rows without one are left out.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    single = messages.where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    parsed = parse_quotes(single).checkpoint()
    # Every round doubles how far a message looks back, until it sees the first of its conversation.
    steps = _parents(parsed).select("*", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("ended")).checkpoint()
    while not (looking := steps.where("not ended")).isEmpty():
        above = steps.select(F.col("message_id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"), F.col("ended").alias("last"))
        moved = looking.join(above, "up", "left").select(
            "message_id", "parent_id", F.coalesce("further", "up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("last", F.lit(True)).alias("ended"),
        )
        steps = steps.where("ended").union(moved).checkpoint()
    found = parsed.select("message_id", "text").join(steps, "message_id", "left")
    first, depth = F.coalesce("up", "message_id"), F.coalesce("depth", F.lit(0).cast("long"))
    return found.select("message_id", first.alias("conversation_id"), "parent_id", depth.alias("depth"), "text")
