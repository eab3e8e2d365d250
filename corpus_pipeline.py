"""From raw documents to training shards: five stages, each working on all that
the one before it kept.

Every stage takes (spark, docs, tables folder). All but the last return documents
with their columns unchanged; the last adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cafebooks.llm import decontaminate, mixing, near_dedup, quality, sharding
from cafebooks.session import scratch_path
from cafebooks.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.good_documents(docs, read_table(spark, tables, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return near_dedup.keep_one_each(docs, words_each=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return decontaminate.clean_documents(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Small sources are repeated, twice at most, to even out the mix; no document goes."""
    return mixing.mixed(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents get a shard of nearly equal bytes and a slot there, repeats apart."""
    return sharding.into_shards(docs, shards=8, scattered=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stages to the documents of a tables folder. What a stage returns
    is written to the session's shared folder, and removed once the next one has
    been written."""
    docs, before = read_table(spark, tables, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        before = path
    return docs
