"""The corpus operators applied to whole tables, with production settings.

Every function takes a session and a folder of tables and returns a DataFrame
with one digest row per document or page unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelabel.llm import (
    centroids,
    decontamination,
    html_text,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sharding,
    source_divergence,
    substring_dedup,
    token_counts,
    toxicity,
)
from latelabel.llm.store import written
from latelabel.session import prepare


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold a document belongs to, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels, _fold(3) != 1)
    return toxicity.score(docs, model).select(
        "doc_id",
        F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, by source weights 5, 2, 1 in turn."""
    return mixing.plan(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of near equal bytes."""
    return sharding.plan(_table(spark, tables_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage of ten words."""
    found = decontamination.find(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, similarity of 0.85."""
    return near_duplicates.find(_table(spark, tables_dir, "documents"), width=3, percent=85)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents")).drop("failed_rule")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit: one row per length that occurs."""
    counted = token_counts.lengths(_table(spark, tables_dir, "documents"), token_counts.tokenizer_file())
    return token_counts.histogram(counted)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, tables_dir, "pages"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    features = written(quality_classifier.described(_table(spark, tables_dir, "documents")), "text-statistics")
    model = quality_classifier.train(features, _table(spark, tables_dir, "labels"), _fold(5) != 0)
    return quality_classifier.score(features, model).select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages that earlier documents have."""
    left = substring_dedup.without_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector around 40 centroids, after five rounds of moving them."""
    found = centroids.cluster(_table(spark, tables_dir, "embeddings"), k=40, rounds=5)
    digits = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return centroids.with_inertia(found, F.sha2(digits.cast("binary"), 256).alias("centroid_sha256")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between sources of a language, and the 200 terms each overuses most."""
    return source_divergence.audit(_table(spark, tables_dir, "documents"))
