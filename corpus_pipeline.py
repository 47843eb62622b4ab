"""Turn raw documents into a deduplicated, decontaminated, mixed and sharded corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps; ``run`` stores each stage's result in the
shared folder before the next one reads it, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgrid.llm.contamination import without_contaminated
from tripgrid.llm.language import without_unknown_language
from tripgrid.llm.mixing import mixed_documents
from tripgrid.llm.shards import place_on_shards
from tripgrid.llm.similar import one_of_each_group
from tripgrid.plans.common import new_output_path
from tripgrid.sources.readers import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: those without a single letter."""
    return without_unknown_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages beyond the limit."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their targets."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the output shard of each document."""
    return place_on_shards(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
