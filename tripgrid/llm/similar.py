"""Groups of documents whose word n-gram sets are similar (exact Jaccard join).

The join keeps every link and compares few documents:

1. Documents with equal n-gram sets form one class; classes are compared.
2. Every n-gram is counted over all classes. N-grams that only one class has
   cannot be shared, so a class in which they are too many has no partner.
   Most classes end here.
3. The n-grams of a class are put into one global order, rare ones first. Two
   similar classes share at least one n-gram among the first few, so classes
   connected by such n-grams form the candidate groups.
4. Inside a group, the sets go into a prefix tree, common n-grams first. All
   sets of the group walk the tree together; a path that several sets share is
   counted once, and a branch ends when what remains of it is too short to
   reach the threshold. Large groups are split into pairs of blocks.

N-grams travel as packed arrays, so a shuffle moves about eight bytes for each.
N-grams found in a large share of all documents are spotted by a fixed-size
count sketch of all n-grams and never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.blocks import find_words, hash_spans, mix, not_whitespace, text_blocks, texts_of, windows_of
from tripgrid.llm.components import connected_components
from tripgrid.llm.joins import join_counted
from tripgrid.plans.common import stored_copy

SLOT_BITS, CHUNK = 18, 1 << 12
HOT_TIMES, HOT_LEAST = 4, 64
HOT_RANK = np.uint32(1 << 31)
BLOCK_SETS = 64
BLOCK_BYTES = 2 << 20
PACKED = "part int, grams binary, owners binary, classes binary, sizes binary, ranks binary"


def _gram_sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of the batch's texts, each once a text; the n-grams and the class of each text."""
    texts = texts_of(batch.column("text"))
    found = find_words(texts, not_whitespace())
    grams, first = windows_of(hash_spans(texts.data, found.starts, found.ends, not_whitespace()), found.first, words)
    sets = [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:])]
    sizes = np.array([len(s) for s in sets], np.int64)
    grams = np.concatenate([*sets, np.zeros(0, np.uint64)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)))])
    ends = np.cumsum(sizes)
    return grams, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _classify(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document, then the task's part of the count sketch."""
        names = ["doc_id", "text_id", "class", "n", "chunk", "counts"]
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in text_blocks(batches, size=BLOCK_BYTES):
            grams, sizes, classes = _gram_sets(batch, words)
            counts += np.bincount(_slots(grams), minlength=len(counts))
            rest = [pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_id"), pa.array(classes), pa.array(sizes), *rest], names)
        chunks = [k for k in range(len(counts) // CHUNK) if counts[k * CHUNK : (k + 1) * CHUNK].any()]
        rest = [pa.nulls(len(chunks), pa.int64())] * 4
        packed = pa.array([counts[k * CHUNK : (k + 1) * CHUNK].astype(np.uint32).tobytes() for k in chunks], pa.binary())
        yield pa.RecordBatch.from_arrays([*rest, pa.array(chunks, pa.int32()), packed], names)

    return run


def _add_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
            total[k] = total.get(k, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["chunk", "counts"])


def _common_slots(rows: DataFrame) -> np.ndarray:
    """The rank of n-grams in crowded sketch slots; 0 elsewhere. Its size is fixed."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    summed = rows.where("chunk is not null").select("chunk", "counts").repartition("chunk").mapInArrow(_add_chunks, "chunk int, counts binary")
    for k, packed in summed.collect():
        counts[k * CHUNK : (k + 1) * CHUNK] = np.frombuffer(packed, np.int64)
    crowded = counts > HOT_TIMES * counts.mean() + HOT_LEAST
    return np.where(crowded, HOT_RANK + np.minimum(counts, HOT_RANK - np.uint32(1)).astype(np.uint32), 0).astype(np.uint32)


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal significance together: ascending values then compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _pack(parts: np.ndarray, grams: np.ndarray, classes: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each part: its n-grams in ascending order, and whose they are."""
    order = np.lexsort((grams, parts))
    cuts = np.flatnonzero(np.diff(parts[order], prepend=-1, append=-1))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        k = order[a:b]
        table, at, owner = np.unique(classes[k], return_index=True, return_inverse=True)
        rows.append((int(parts[k[0]]), _planes(grams[k]), _planes(owner.astype(np.uint32)), table.tobytes(), sizes[k][at].astype(np.uint32).tobytes(), _planes(ranks[k])))
    kinds = [pa.int32(), *[pa.binary()] * 5]
    names = ["part", "grams", "owners", "classes", "sizes", "ranks"]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _unpack(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """N-grams, classes, set sizes and ranks of all rows."""
    found = [[np.zeros(0, k)] for k in (np.uint64, np.int64, np.int64, np.uint32)]
    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in range(1, 6))):
            owner = _values(row[1], np.uint32)
            parts = _values(row[0], np.uint64), np.frombuffer(row[2], np.int64)[owner], np.frombuffer(row[3], np.uint32)[owner].astype(np.int64), _values(row[4], np.uint32)
            for to, x in zip(found, parts):
                to.append(x)
    return tuple(np.concatenate(x) for x in found)


def _spread_grams(words: int, common: np.ndarray, parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """N-grams by value, so that equal ones meet; common ones by class."""
        for batch in text_blocks(batches, size=BLOCK_BYTES):
            grams, sizes, classes = _gram_sets(batch, words)
            keep = np.zeros(len(sizes), bool)
            keep[np.unique(classes, return_index=True)[1]] = True
            used = np.repeat(keep, sizes)
            grams, classes, sizes = grams[used], np.repeat(classes, sizes)[used], np.repeat(sizes, sizes)[used]
            ranks = common[_slots(grams)]
            by = np.where(ranks > 0, mix(classes.view(np.uint64)), grams)
            yield from _pack(((by >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), grams, classes, sizes, ranks)

    return run


def _count_classes(parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """N-grams of at least two classes, with their number of classes, by class."""
        grams, classes, sizes, ranks = _unpack(batches)
        order = np.argsort(grams, kind="stable")
        same = grams[order][1:] == grams[order][:-1]
        order = order[np.append(same, False) | np.insert(same, 0, False) | (ranks[order] > 0)] if len(order) else order
        order = order[np.lexsort((classes[order], grams[order]))]
        g, c = grams[order], classes[order]
        order = order[np.insert((g[1:] != g[:-1]) | (c[1:] != c[:-1]), 0, True)] if len(order) else order
        _, at, counts = np.unique(grams[order], return_inverse=True, return_counts=True)
        counts = np.where(ranks[order] > 0, ranks[order], counts[at]).astype(np.uint32)
        order, counts = order[counts > 1], counts[counts > 1]
        to = (classes[order].view(np.uint64) % np.uint64(parts)).astype(np.int64)
        yield from _pack(to, grams[order], classes[order], sizes[order], counts)

    return run


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set of ``n`` shares with any similar set, at least."""
    return -(-percent * n // 100)


def _sets_with_partners(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sets that may have a partner: shared n-grams, rare first, and those that find partners."""
        grams, classes, sizes, ranks = _unpack(batches)
        order = np.lexsort((grams, ranks, classes))
        grams, classes, sizes, ranks = grams[order], classes[order], sizes[order], ranks[order]
        once = np.ones(len(grams), bool)
        once[1:] = (grams[1:] != grams[:-1]) | (classes[1:] != classes[:-1])
        grams, classes, sizes = grams[once], classes[once], sizes[once]
        cuts = np.append(np.flatnonzero(np.insert(classes[1:] != classes[:-1], 0, True)), len(classes)) if len(classes) else np.zeros(1, np.int64)
        n = sizes[cuts[:-1]]
        probes = np.diff(cuts) - _needed(n, percent) + 1
        for k in range(0, len(n), 1000):
            kept = [i for i in range(k, min(k + 1000, len(n))) if probes[i] > 0]
            found = [grams[cuts[i] : cuts[i + 1]] for i in kept]
            columns = [
                pa.array(classes[cuts[kept]] if kept else [], pa.int64()), pa.array(n[kept] if kept else [], pa.int64()),
                pa.array([x.tobytes() for x in found], pa.binary()), pa.array([x[: probes[i]].view(np.int64) for x, i in zip(found, kept)], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["class", "n", "grams", "probes"])

    return run


def tree_links(left: list[np.ndarray], right: list[np.ndarray], left_n: np.ndarray, right_n: np.ndarray, percent: int) -> np.ndarray:
    """Pairs (i, j) of similar sets, by walking a prefix tree of ``right`` with all of ``left``.

    Sets are arrays in one global order. ``left_n`` and ``right_n`` are whole
    set sizes; n-grams that no other set has may be missing from the arrays.
    """
    known = np.unique(np.concatenate(left))
    member = np.zeros((len(known) + 1, len(left)), np.uint8)
    for i, x in enumerate(left):
        member[np.searchsorted(known, x), i] = 1
    paths = []
    for x in right:
        at = np.searchsorted(known, x)
        paths.append(np.where(known[np.minimum(at, len(known) - 1)] == x, at, len(known)))
    order = sorted(range(len(right)), key=lambda j: right[j].astype(">u8").tobytes())
    found = []
    todo = [(0, len(order), 0, np.zeros(len(left), np.int64))]
    while todo:
        a, b, depth, hits = todo.pop()
        first, last = right[order[a]], right[order[b - 1]]
        room = min(len(first), len(last))
        differs = np.flatnonzero(first[depth:room] != last[depth:room])
        end = depth + int(differs[0]) if len(differs) else room
        hits = hits + member[paths[order[a]][depth:end]].sum(axis=0, dtype=np.int64)
        while a < b and len(right[order[a]]) == end:
            j = order[a]
            found += [(i, j) for i in np.flatnonzero((100 + percent) * hits >= percent * (left_n + right_n[j]))]
            a += 1
        while a < b:
            step, c = right[order[a]][end], a + 1
            while c < b and right[order[c]][end] == step:
                c += 1
            inside = order[a:c]
            most, least = max(len(right[j]) for j in inside) - end, min(right_n[j] for j in inside)
            if ((100 + percent) * (hits + most) >= percent * (left_n + least)).any():
                todo.append((a, c, end, hits))
            a = c
    return np.array(found, np.int64).reshape(-1, 2)


def link_blocks(percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        """Links that connect all similar sets of a pair of blocks, the same for any order of rows.

        Each class with similar ones is also linked to itself, with the number of their documents.
        """
        table = table.sort_by("class")
        classes, n = table.column("class").to_numpy(), table.column("n").to_numpy()
        block, i, j = (table.column(k).to_numpy() for k in ("block", "i", "j"))
        # Common n-grams first, in an order that all sets of the group share: long common paths.
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        values, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.empty(len(values), np.uint64)
        place[np.lexsort((values, -counts))] = np.arange(len(values), dtype=np.uint64)
        cuts = np.cumsum([len(x) for x in sets])[:-1]
        sets = [np.sort(x) for x in np.split(place[at], cuts)]
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        pairs = np.zeros((0, 2), np.int64)
        if len(left) and len(right):
            pairs = tree_links([sets[k] for k in left], [sets[k] for k in right], n[left], n[right], percent)
        root = list(range(len(sets)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        links, copies = [], table.column("copies").to_numpy()
        similar = np.zeros(len(sets), np.int64)
        x, y = left[pairs[:, 0]], right[pairs[:, 1]]
        np.add.at(similar, x[x != y], copies[y[x != y]])
        if not np.array_equal(left, right):
            # Within one block, each pair is found from both sides.
            np.add.at(similar, y, copies[x])
        for x, y in zip(left[pairs[:, 0]], right[pairs[:, 1]]):
            if (p := find(x)) != (q := find(y)):
                root[p] = q
                links.append((classes[x], classes[y]))
        some = np.flatnonzero(similar)
        ends = np.concatenate([np.array(links, np.int64).reshape(-1, 2), np.stack([classes[some]] * 2, axis=1)])
        return pa.table({"a": ends[:, 0], "b": ends[:, 1], "similar": np.concatenate([np.zeros(len(links), np.int64), similar[some]])})

    return run


def similar_documents(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """Link documents whose sets of ``words``-word n-grams have a Jaccard similarity of ``percent`` or more.

    Needs the columns ``doc_id`` and ``text``; others are ignored. Returns a
    row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id``, the smallest doc_id reachable by links, its own included,
    and ``n_links``, the number of other rows it is linked with.

    A-Z read as a-z; words are runs of characters other than blanks and the
    controls 09 to 0D. A text with fewer words than ``words`` has one n-gram,
    all its words. Null texts and texts without words have none and link with
    nothing. Rows with equal sets, repeated rows among them, are linked; a row
    with a null doc_id takes its group's smallest doc_id, null if it has none.
    N-grams are compared by 64-bit hashes.
    """
    return _grouped(docs, percent, words).select("doc_id", "n_shingles", "component_id", "n_links")


def _text_id() -> Column:
    return F.xxhash64("text")


def _grouped(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """As ``similar_documents``, with ``text_id`` (a hash of the text) and ``group_id``.

    Rows of one group share ``group_id``, whatever their doc_ids; it is null
    for texts without words.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _text_id().alias("text_id"))
    rows = stored_copy(texts.mapInArrow(_classify(words), "doc_id long, text_id long, class long, n long, chunk int, counts binary"), "gram-classes")
    common = _common_slots(rows)
    rows = rows.where("chunk is null").select("doc_id", "text_id", "class", "n")

    spread = texts.select("doc_id", "text").mapInArrow(_spread_grams(words, common, parts), PACKED)
    shared = spread.repartitionById(parts, F.col("part")).mapInArrow(_count_classes(parts), PACKED)
    sets = shared.repartitionById(parts, F.col("part")).mapInArrow(_sets_with_partners(percent), "class long, n long, grams binary, probes array<long>")
    sets = stored_copy(sets, "gram-sets")

    probes = sets.select("class", F.explode("probes").alias("gram"))
    hubs = probes.groupBy("gram").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub < last").select("gram", "hub")
    groups = connected_components(probes.join(hubs, "gram").select("class", "hub"), "class", "hub").toDF("class", "group")
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        groups.join(blocks, "group")
        .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
        .select("class", "group", "block", other.alias("other"))
        .select("class", "group", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    first = rows.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    compared = sets.select("class", "n", "grams").join(placed.join(first.select("class", "copies"), "class"), "class")
    links = stored_copy(compared.groupBy("group", "i", "j").applyInArrow(link_blocks(percent), "a long, b long, similar long"), "similar-classes")
    joined = connected_components(links).toDF("class", "component")
    similar = links.where("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("similar").alias("similar"))

    linked = joined.join(first, "class").join(similar, "class")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    merged = linked.join(lowest, "component").select("class", "lowest", "component", "similar")
    n_links = F.col("copies") - 1 + F.coalesce("similar", F.lit(0))
    least = first.join(merged, "class", "left").select(
        "class", F.coalesce("lowest", "first").alias("component_id"), F.coalesce("component", "class").alias("group_id"), n_links.alias("n_links"), "copies"
    )
    alone = rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"), "text_id", F.lit(None).cast("long").alias("group_id"))
    least = stored_copy(least, "class-components")
    found = join_counted(rows.where("n > 0"), least, "class", least.agg(F.sum("copies")).first()[0] or 0)
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id", "n_links", "text_id", "group_id").union(alone)


def one_of_each_group(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """Keep one document of each group of similar documents, the one with the smallest doc_id.

    All columns stay. Rows are told apart by doc_id and text: different texts
    under one doc_id are judged each for itself, and of repeated rows one
    remains. Null ids come last. Documents without words all stay.
    """
    found = stored_copy(_grouped(docs, percent, words), "similar-documents")
    heads = found.where("n_shingles > 0 and doc_id <=> component_id").groupBy("group_id")
    chosen = stored_copy(heads.agg(F.min("doc_id").alias("kept id"), F.min("text_id").alias("kept text"), F.count("*").alias("rows")), "kept-documents")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("kept id")) & (_text_id() == F.col("kept text"))
    wordless = found.where("n_shingles = 0").select("doc_id", "text_id")
    single = chosen.where("rows = 1").select("kept id", "kept text").union(wordless)
    kept = docs.join(single, same, "left_semi")
    repeated = chosen.where("rows > 1").select("kept id", "kept text")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
