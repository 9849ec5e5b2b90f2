"""From raw documents to sharded training data, in five steps.

Each step takes what the one before kept, decides about all of it, and hands on
rows with the columns of ``documents``; the last one adds the shard number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelabel.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from latelabel.llm.store import written
from latelabel.session import prepare

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels, F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_copies(docs, stored=True)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), stored=True)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out sources until they have their target weights."""
    return mixing.mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Number the shard each row goes to; shards are near equal in bytes."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's rows are written and read again."""
    tables_dir = tables_dir.rstrip("/")
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
