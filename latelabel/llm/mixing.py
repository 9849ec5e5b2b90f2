"""Mix sources to target weights by exact word budgets.

Every document gets a key from the hash of its id.  Within a source, documents
are taken in the order of their keys until the source's budget is used up; a
budget above the source's size repeats the source, whole epochs first.  Sums of
words before each document come from sums over equal ranges of keys, so no task
holds a source, and the mix is the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelabel.llm.prefix import hash_key, range_of, sums_before
from latelabel.llm.store import broadcast_if_small, written

WORD = "[^\\x20\\x09-\\x0D]+"


def _budgets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """One row per source: its number, size, target and whole-word budget.

    Targets fill up by weight: ``min(cap, level * weight)`` for the one level
    that uses up the total.  With sources ordered by cap per weight, the level
    is the greatest that any suffix of them would give.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * float(most_repeats))
    )
    left = share * F.sum("source_size").over(everything) - F.sum("cap").over(by_cap) + F.col("cap")
    heavy = F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight")
    return (
        sources.withColumn("level", left / heavy)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))
        .select("source", "source_no", "source_size", "target", "epochs", "rest")
    )


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0,
         key: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Words taken from each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Sources in code point
    order, null last, get ``weights`` in turn and together ``share`` times all
    words; none exceeds ``most_repeats`` times its size.  Adds up to each
    source's target to the word: the document on the cut gives a part of its
    words.  Documents are taken in the order of a hash of ``key``.  Returns doc_id, source, key, size, source_size, target, epochs,
    rest, before (words of the source ahead of it) and taken.
    """
    sizes = written(
        docs.select(
            "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            hash_key(*key).alias("key"),
        ),
        "mixing-sizes",
    )
    sources = written(_budgets(sizes, weights, share, most_repeats), "mixing-sources")
    small = broadcast_if_small(sources)
    rows = (
        sizes.join(small, _same_source(sizes, sources))
        .drop(sources["source"])
        .withColumn("range", range_of("key"))
    )
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))
    return (
        sums_before(rows, ["source_no"], ["range"], ["key", "doc_id", "size"], {"before": F.col("size")})
        .withColumn("taken", F.col("size") * F.col("epochs") + part)
        .drop("range")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """The mixed rows: whole documents, repeated or left out as planned.

    Columns are those of ``docs``.  The document on a source's cut is kept if
    at least half of its words are within the budget, so a source is off its
    target by half a document at most.  Texts stay where they are: each source
    has one cut key, and a row's copies follow from its own key.  Rows without
    words are kept once per epoch.
    """
    key = ("doc_id", "text")  # ids may be null or shared
    planned = plan(docs, weights, share, most_repeats, key)
    over = F.col("before") + F.col("size") / 2 > F.col("rest")
    cuts = written(
        planned.groupBy("source").agg(
            F.first("epochs").alias("_epochs"),
            F.min(F.when(over, F.struct("key", "doc_id"))).alias("_cut"),
            F.max("rest").alias("_rest"),
        ),
        "mixing-cuts",
    )
    here = F.struct(hash_key(*(docs[c] for c in key)).alias("key"), docs["doc_id"])
    extra = F.when(F.col("_rest") <= 0, 0).when(F.col("_cut").isNull() | (here < F.col("_cut")), 1).otherwise(0)
    copies = (F.col("_epochs") + extra).cast("int")
    return (
        docs.join(broadcast_if_small(cuts), _same_source(docs, cuts))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*(docs[c] for c in docs.columns))
    )
