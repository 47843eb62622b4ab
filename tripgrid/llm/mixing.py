"""Mix sources to target weights and deal the mix to output shards.

Each source's documents are hashed into a fixed number of blocks. The mix takes
whole passes over a source plus some of its blocks, so its words come near the
target at any size. How many of a source's draws go to which shard is decided by
a splitting tree: the draws of all sources are split in two equal halves by a
multivariate hypergeometric draw, each half again, down to the shards. A shard
then takes its draws from each source's permuted list, where no other shard takes
them. The result is distributed as if all draws had been shuffled together, yet
only the small table of blocks is ever ordered.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.plans.common import new_output_path

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1024
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it in ``then``."""
    return F.transform(F.array(value), then)[0]


def _uniform(*keys: Column) -> Column:
    """A repeatable random number above 0 and below 1."""
    return (F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) + 0.5) / (1 << 52)


def _block() -> Column:
    """The block of a document within its source."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")


def _log_factorial(n: Column) -> Column:
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``marked`` items are among ``drawn`` of ``total`` ones, by inversion at ``u``."""
    choose = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    mean = drawn * marked / F.greatest(total, F.lit(1))
    deviation = F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1))) + 1)
    low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean - 10 * deviation)).cast("long")
    high = F.least(marked, drawn, F.ceil(mean + 10 * deviation)).cast("long")

    def invert(ends: Column) -> Column:
        first = F.exp(choose(marked, ends.low) + choose(total - marked, drawn - ends.low) - choose(total, drawn))

        def step(state: Column, x: Column) -> Column:
            share = state.share * (marked - x) * (drawn - x) / ((x + 1.0) * (total - marked - drawn + x + 1))
            passed = state.below + state.share < u
            return F.struct(share.alias("share"), (state.below + state.share).alias("below"), F.when(passed, x + 1).otherwise(state.at).alias("at"))

        start = F.struct(first.alias("share"), F.lit(0.0).alias("below"), ends.low.alias("at"))
        return F.least(F.aggregate(F.sequence(ends.low, ends.high), start, step).at, ends.high)

    return _let(F.struct(low.alias("low"), high.alias("high")), invert)


def split_draws(sources: DataFrame, levels: int) -> DataFrame:
    """Deal the ``draws`` of each source ``no`` to 2 ** ``levels`` shards of equal size.

    Returns ``no`` and ``ends``: for each shard, how many of the source's draws
    it and the shards before it take.
    """
    whole = F.array_sort(F.collect_list(F.struct("no", F.col("draws").cast("long").alias("draws"))))
    nodes = sources.agg(whole.alias("parts")).select(F.lit(0).alias("shard"), "parts")
    for level in range(levels):

        def half(node: Column, parts: Column, level: int = level) -> Column:
            total = F.aggregate(parts, F.lit(0).cast("long"), lambda t, p: t + p.draws)

            def step(state: Column, p: Column) -> Column:
                taken = hypergeometric(_uniform(F.lit(level), node, p.no), state.total, p.draws, state.room)
                return _let(taken, lambda t: F.struct((state.total - p.draws).alias("total"), (state.room - t).alias("room"), F.concat(state.taken, F.array(t)).alias("taken")))

            start = lambda t: F.struct(t.alias("total"), F.floor(t / 2).alias("room"), F.array().cast("array<bigint>").alias("taken"))
            return F.aggregate(parts, _let(total, start), step).taken

        split = nodes.select("shard", "parts", F.explode(F.array(half(F.col("shard"), F.col("parts")))).alias("taken"))
        left = F.zip_with("parts", "taken", lambda p, t: F.struct(p.no.alias("no"), t.alias("draws")))
        right = F.zip_with("parts", "taken", lambda p, t: F.struct(p.no.alias("no"), (p.draws - t).alias("draws")))
        both = F.array(F.struct((F.col("shard") * 2).alias("shard"), left.alias("parts")), F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("parts")))
        nodes = split.select(F.explode(both).alias("node")).select("node.*")
    dealt = nodes.select("shard", F.explode("parts").alias("part")).select("shard", "part.*")
    add = lambda sums, x: F.concat(sums, F.array(F.coalesce(F.element_at(sums, -1), F.lit(0)) + x.draws))
    listed = dealt.groupBy("no").agg(F.array_sort(F.collect_list(F.struct("shard", "draws"))).alias("shards"))
    return listed.select("no", F.aggregate("shards", F.array().cast("array<bigint>"), lambda sums, x: _let(sums, lambda s: F.when(F.size(s) == 0, F.array(x.draws)).otherwise(add(s, x)))).alias("ends"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``no`` and ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share
    the sum of all sizes. No target exceeds three times its source's size;
    what is above goes to the others by weight.
    """
    # One row per source; the order decides the weights.
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod("no", F.lit(len(WEIGHTS))) + 1).cast("int"))
    cap = MOST_REPEATS * F.col("source_size")
    # Sources reach their limit in the order of limit by weight. The level at
    # which all others share is the highest that any beginning of it gives.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = rest / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = sources.withColumn("no", number).withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
    target = F.least(F.col("cap").cast("double"), F.max("level").over(Window.partitionBy()) * F.col("weight"))
    return levelled.select("source", "no", "source_size", target.alias("target"))


def _chosen(blocks: Column, room: Column) -> Column:
    """Blocks that together come near ``room`` words, in the given order.

    A block listed again may be taken again: small documents then make up for
    a long one that does not fit.
    """
    fits = lambda s, b: F.struct((s.room - b.words).alias("room"), F.concat(s.taken, F.array(b.block)).alias("taken"))
    step = lambda s, b: F.when((b.words > 0) & (b.words <= s.room), fits(s, b)).otherwise(s)
    start = F.struct(room.alias("room"), F.array().cast("array<int>").alias("taken"))

    def nearer(s: Column) -> Column:
        left = F.filter(blocks, lambda b: (b.words > 0) & ~F.array_contains(s.taken, b.block))
        least = F.array_min(F.transform(left, lambda b: F.struct(b.words.alias("words"), b.block.alias("block"))))
        return _let(least, lambda b: F.when(b.words < 2 * s.room, F.concat(s.taken, F.array(b.block))).otherwise(s.taken))

    return _let(F.aggregate(blocks, start, step), nearer)


def plan_mix(sized: DataFrame, levels: int) -> DataFrame:
    """How often each block of each source is taken, and by which shards.

    Needs ``source``, ``block`` and ``size`` of each document.
    """
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    order = F.xxhash64("source", "block")
    listed = blocks.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "block", F.col("words").cast("double").alias("words")))).alias("blocks"),
    )
    aimed = listed.join(source_targets(listed.select("source", "source_size")).withColumnRenamed("source", "s").drop("source_size"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    # A table of its own: the choice is made once, though several columns use it.
    path = new_output_path(sized.sparkSession, "mix-plan")
    again = F.flatten(F.array_repeat("blocks", (MOST_REPEATS - F.col("passes")).cast("int")))
    aimed.withColumn("passes", passes).withColumn("extra", _chosen(again, rest)).write.parquet(path)
    planned = sized.sparkSession.read.parquet(path)
    draws = F.col("passes") * F.size("blocks") + F.size("extra")
    dealt = planned.join(split_draws(planned.select("no", draws.alias("draws")), levels), "no")
    each = dealt.select("source", "source_size", "target", "passes", "extra", "ends", F.size("blocks").alias("all"), F.posexplode("blocks").alias("place", "b"))
    # Places of the block's draws in its source's list: one in each pass, others among the extra blocks.
    extra = F.filter(F.transform("extra", lambda x, k: F.when(x == F.col("b.block"), F.col("passes") * F.col("all") + k)), lambda at: at.isNotNull())
    whole = F.when(F.col("passes") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes") - 1), lambda p: p * F.col("all") + F.col("place"))).otherwise(F.array().cast("array<bigint>"))
    places = F.concat(whole, extra)
    shards = F.transform(places, lambda at: F.size(F.filter("ends", lambda end: end <= at)))
    return each.select("source", F.col("b.block").alias("block"), "source_size", "target", shards.alias("shards"))


def _sizes_and_plan(docs: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """The size and block of every document, stored, and the plan for the blocks."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    path = new_output_path(docs.sparkSession, "document-sizes")
    docs.select("doc_id", "source", size.alias("size"), _block().alias("block")).write.parquet(path)
    sized = docs.sparkSession.read.parquet(path)
    return sized, plan_mix(sized, levels).withColumnsRenamed({"source": "mix source", "block": "mix block", "shards": "mix shards"})


def mix_sources(docs: DataFrame, levels: int = 6) -> DataFrame:
    """Take words of each source near its target (see ``source_targets``).

    Needs ``doc_id``, ``text`` and ``source``; others are ignored. Returns a
    row per input row: ``doc_id``, ``size`` (words; null texts have none),
    ``source_size``, ``target`` (its source's), ``taken`` (words that the mix
    takes, repeats counted) and ``shards``: the output shard of each copy,
    one of 2 ** ``levels``. Reruns give the same. Rows that repeat a doc_id are
    taken together; documents without words follow their block and add nothing.
    """
    sized, plan = _sizes_and_plan(docs, levels)
    taken = sized.join(plan, F.col("source").eqNullSafe(F.col("mix source")) & (F.col("block") == F.col("mix block")))
    shards = F.col("mix shards")
    return taken.select("doc_id", "size", "source_size", "target", (F.size(shards) * F.col("size")).alias("taken"), shards.alias("shards"))


def mixed_documents(docs: DataFrame, levels: int = 6) -> DataFrame:
    """The mix itself: documents as often as it takes them, shuffled within each shard.

    All columns stay. Rows that repeat a doc_id are taken as often as each
    other within a source. Documents meet the plan by source and block, so the
    texts need no shuffle of their own to learn how often they are taken. A shard is dealt by chance over several tasks, more of them the more shuffle
    partitions the session has, so no task holds a whole shard of a large mix.
    """
    plan = _sizes_and_plan(docs, levels)[1].select("mix source", "mix block", "mix shards")
    found = docs.join(plan, docs["source"].eqNullSafe(F.col("mix source")) & (_block() == F.col("mix block")))
    each = found.select(*docs.columns, F.posexplode("mix shards").alias("mix copy", "mix shard"))
    order = F.xxhash64(F.col("mix shard"), F.col("doc_id"), F.col("mix copy"))
    pieces = math.ceil(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / 2**levels)
    return each.repartition("mix shard", F.pmod(order, F.lit(pieces))).sortWithinPartitions("mix shard", order).select(docs.columns)
