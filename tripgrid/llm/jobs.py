"""The operators applied to whole tables of a folder; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.alignment import align_tokens
from tripgrid.llm.contamination import benchmark_passages
from tripgrid.llm.fingerprints import compare_with_next
from tripgrid.llm.language import languages_by_holdout
from tripgrid.llm.mixing import mix_sources
from tripgrid.llm.rendering import render_pages
from tripgrid.llm.repeated_lines import drop_repeated_lines
from tripgrid.llm.shards import place_on_shards
from tripgrid.llm.similar import similar_documents
from tripgrid.llm.token_files import token_round_trip
from tripgrid.sources.readers import read_table


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return place_on_shards(read_table(spark, tables_dir, "documents").select("doc_id", "source"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix by source weights takes each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that belong to passages of benchmark items."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document."""
    return languages_by_holdout(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, written to files and read back.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_round_trip(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(read_table(spark, tables_dir, "pages"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that every document loses as others repeat them, and a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
