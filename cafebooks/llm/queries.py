"""Each corpus operator applied to its whole table: functions of (spark, tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cafebooks.llm import (decontaminate, exact_dedup, html_wrappers, lexical_search, line_dedup, mixing, near_dedup, ngram_lm,
                           quality, repeats, resample, sharding, token_counts)
from cafebooks.sources.tables import read_table


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of eight, and its slot there."""
    return sharding.shard_listing(read_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_dedup.fingerprint_groups(read_table(spark, tables, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that are common on its source."""
    return line_dedup.drop_boilerplate(read_table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The draws of a mix that evens out the sources, each repeated twice at most."""
    return mixing.draws(read_table(spark, tables, "documents")).select(
        "doc_id", "source", "tokens", "epoch", "block", "mix_order")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the benchmark items that it contains."""
    return decontaminate.contamination_listing(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words, how many repeat earlier passages, and what stays."""
    return repeats.repeat_listing(read_table(spark, tables, "documents"))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's score under a trigram model of all documents."""
    return ngram_lm.corpus_scores(read_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    return quality.quality_listing(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return html_wrappers.page_texts(read_table(spark, tables, "pages"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.best_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def benchmark_like_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it."""
    drawn = resample.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return token_counts.token_listing(read_table(spark, tables, "documents"))
