"""Contiguous shards of near equal bytes, from global prefix sums.

Documents are ordered by the hash of their text, so equal texts lie together.
Sums of bytes over parts of that order give every document its global offset,
and equal cuts of the total give the shards.  Copies of a text share a shard
unless together they exceed one; such a group is spread over the cuts like any
other run of documents.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelabel.llm.prefix import hash_key, range_of, sums_before
from latelabel.llm.store import written

#: Bytes counted for a document besides its text.
ROW_BYTES = 16
_ORDER = ["part", "crowd", "crowd_part", "text_key", "doc_id"]


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        hash_key(text).alias("text_key"),
    )


def _placed(rows: DataFrame, crowds: DataFrame) -> DataFrame:
    """Add the parts of the order; only crowds, of which there are few, are cut within a text."""
    crowded = F.col("_crowd").isNotNull()
    return (
        rows.join(F.broadcast(crowds.select(F.col("text_key").alias("_crowd"))), F.col("text_key") == F.col("_crowd"), "left")
        .withColumn("part", range_of("text_key"))
        .withColumn("crowd", F.coalesce("_crowd", F.lit(-1)))
        .withColumn("crowd_part", F.when(crowded, range_of(hash_key("doc_id"))).otherwise(-1))
        .drop("_crowd")
    )


def _assigned(docs: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """Every document's shard and row offset, and the crowds (at most 100 per shard)."""
    sized = written(_sized(docs), "sharding-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 1
    crowds = written(
        sized.groupBy("text_key").agg(F.sum("size").alias("size")).where(F.col("size") * shards * 100 >= total), "sharding-crowds"
    )
    before = written(sums_before(
        _placed(sized, crowds), [], _ORDER[:3], [*_ORDER[3:], "size"],
        {"bytes_before": F.col("size"), "rows_before": F.lit(1)},
    ), "sharding-sums")
    # A crowd's sums are made in parts, so its place comes from a sum over it; there are few crowds.
    whole = (
        before.where("crowd >= 0").groupBy(F.col("text_key").alias("_whole"))
        .agg((F.min("bytes_before") + F.sum("size") / 2).alias("_middle"), F.sum("size").alias("_size"))
        .where(F.col("_size") * shards <= total).drop("_size")
    )
    before = before.join(F.broadcast(whole), F.col("text_key") == F.col("_whole"), "left").drop("_whole")
    # A text with all its copies goes where its middle byte lies; so does a row, with its repeats, of a crowd that fits no shard.
    own = F.col("bytes_before") + F.col("size") / 2
    middle_of = lambda keys: (F.min(own).over(Window.partitionBy(*keys)) + F.max(own).over(Window.partitionBy(*keys))) / 2
    middle = F.coalesce("_middle", F.when(F.col("crowd") >= 0, middle_of(_ORDER)).otherwise(middle_of(_ORDER[:4])))
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int")
    return written(before.withColumn("shard", shard).drop("_middle"), "sharding-shards"), crowds


def plan(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard).

    ``size`` is the UTF-8 length of the text, 0 if null, plus 16.  Repeated rows
    share a shard and get slots of their own.  Very small tables may leave shards empty.
    """
    placed, _ = _assigned(docs, shards)
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("_first")).alias("slot")
    )


def with_shards(docs: DataFrame, shards: int, column: str = "shard") -> DataFrame:
    """``docs`` with a shard number in ``column`` (replaced if it exists).

    Shards are runs of one order, so each is known by its first key; rows are
    compared with those keys where they are, and no text is moved.
    """
    placed, crowds = _assigned(docs, shards)
    firsts = placed.groupBy("shard").agg(F.min(F.struct(*_ORDER)).alias("first")).orderBy("shard").collect()
    keyed = _placed(
        docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), "doc_id",
                    hash_key(F.coalesce("text", F.lit(""))).alias("text_key")),
        crowds,
    )
    here = F.struct(*_ORDER)
    steps = [F.when(here >= _literal(new["first"]), new["shard"] - old["shard"]).otherwise(0)
             for old, new in zip(firsts, firsts[1:])]
    first = F.lit(firsts[0]["shard"] if firsts else 0)
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c != column]
    return keyed.select(*kept, reduce(add, steps, first).cast("int").alias(column))


def _literal(key) -> Column:
    return F.struct(*(F.lit(key[name]).alias(name) for name in _ORDER))
