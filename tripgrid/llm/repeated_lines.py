"""Drop lines that many documents repeat, and keep each where it occurs last.

Documents arrive in batches, those with the highest ids first. The lines that
earlier batches settled lie in sorted runs: a batch is merged against the runs,
what none of them holds is new, and becomes a run of its own. Runs of one level
are merged into one of the next, so a line is rewritten a few times at most and
a batch meets few runs. All steps are DataFrame expressions.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.plans.common import new_output_path, stored_copy

BLANKS = " \t\n\x0b\x0c\r"
KEY = ["line_a", "line_b"]
RUNS_PER_LEVEL = 3
LOWEST = -(2**63)
SECOND_SEED = 7


class LineRuns:
    """Settled line hashes in sorted runs; every hash is in one run at most.

    A run is a table bucketed and sorted by hash, so a merge with it moves none
    of its rows. ``close`` takes the runs out of the catalogue; their files stay.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = new_output_path(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.schema = "line_a long, line_b long, last long"

    def runs(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The lines whose hash is in no run."""
        for name in self.runs():
            lines = lines.join(self.spark.table(name).select(*KEY), KEY, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Make a run of lines with new, different hashes; merge the runs of full levels."""
        self.levels[0].append(self._write(lines))
        for k, level in enumerate(self.levels):
            if len(level) < RUNS_PER_LEVEL:
                break
            if k + 1 == len(self.levels):
                self.levels.append([])
            self.levels[k + 1].append(self._write(self._union(level)))
            self._forget(level)
            self.levels[k] = []

    def all(self) -> DataFrame:
        """Every settled line; stays readable after ``close``."""
        return self._union(self.runs())

    def close(self) -> None:
        self._forget(self.runs())

    def _union(self, names: list[str]) -> DataFrame:
        # A run without lines has no files.
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{name}" for name in names])

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        placed = lines.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
        placed.option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _keys(text: Column) -> Column:
    """Each line without blanks at its ends, A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lower, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))


def _hashes(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias(KEY[0]), F.xxhash64(F.lit(SECOND_SEED), line).alias(KEY[1]))


def _last_holders(held: DataFrame, batches: int) -> DataFrame:
    """The highest id that holds each line: ``line_a``, ``line_b``, ``last``."""
    spark = held.sparkSession
    shares = [k / batches for k in range(1, batches)]
    found = held.agg(F.percentile_approx("at", F.array(*map(F.lit, shares)), F.lit(10_000))).first()[0] if shares else []
    bounds = [None, *sorted(set(found or [])), None]
    runs = LineRuns(spark)
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        batch = held if low is None else held.where(F.col("at") > low)
        batch = batch if high is None else batch.where(F.col("at") <= high)
        runs.add(runs.unseen(batch.groupBy(*KEY).agg(F.max("at").alias("last"))))
    runs.close()
    return runs.all()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents share.

    Lines are compared without blanks at their ends and with A-Z in lower case;
    those with under ``min_chars`` code points always stay. A repeated line stays
    in the document with the highest ``doc_id`` that holds it, as often as it
    stands there, and goes from all others. ``batches`` changes no result.

    Needs ``doc_id`` and ``text``; other columns are left out. A null or empty
    text is one empty line. Null ids count as lower than all others. Repeated
    rows are documents of their own, so two rows with the highest id both keep
    the line. An empty table gives no rows. Returns ``doc_id``, ``n_lines``
    (before dropping), ``n_dropped`` and ``text``.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"at": F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)), "mark": F.xxhash64("text")}
    )
    long = lambda line: F.char_length(line) >= min_chars
    once = F.array_distinct(F.transform(F.filter(_keys(F.col("text")), long), _hashes))
    shared = rows.select(F.explode(once).alias("k")).groupBy("k.line_a", "k.line_b").count().where(F.col("count") >= min_docs)
    # Stored, so that the join can split a line that very many documents hold.
    shared = stored_copy(shared.select(*KEY), "shared-keys")
    numbered = F.transform(_keys(F.col("text")), lambda line, k: F.struct(k.alias("line"), F.when(long(line), _hashes(line)).alias("k")))
    lines = rows.select("at", "mark", F.explode(F.filter(numbered, lambda x: x["k"].isNotNull())).alias("x"))
    held = stored_copy(lines.select("at", "mark", "x.line", "x.k.*").join(shared, KEY, "left_semi"), "shared-lines")
    goes = held.join(_last_holders(held, batches), KEY).where(F.col("at") != F.col("last"))
    # A document's own line numbers; rows that repeat a document find each number more than once.
    dropped = goes.groupBy("at", "mark").agg(F.collect_set("line").alias("dropped"))
    split = rows.select("doc_id", "at", "mark", F.split("text", "\n", -1).alias("lines")).join(dropped, ["at", "mark"], "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.transform(places, lambda k: F.col("lines")[k])
    return split.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(places)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("text"),
    )
