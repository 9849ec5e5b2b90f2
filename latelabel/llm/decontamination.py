"""Benchmark passages in documents, by a prefix-filtered join on rare words.

A passage leaks where a document holds one of an item's windows, ``window``
consecutive words.  A document that holds a window holds its rarest word, so
that word alone is the window's prefix: words of the benchmark are counted over
all documents, every window is joined on its rarest one, the word's place in
the window gives the place where the window would start, and the words there
are compared.  Documents are read as they lie; only the few words around rare
words leave a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelabel.llm.store import ROW_KEY, broadcast_if_small, passing_tables, with_row_keys, written

SEPARATORS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Up to so many words are looked up inside a row; beyond, all words are joined.
INLINE_WORDS = 20_000


def _words(text: Column) -> Column:
    """Words in their own case; null holds none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _folded(words: Column) -> Column:
    return F.transform(words, lambda w: F.translate(w, _UPPER, _LOWER))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Windows of the items: item_id, words (A-Z folded)."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), _folded(_words(F.col("text"))).alias("words"))
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", first.alias("first"))
        .select("item_id", F.slice("words", F.col("first"), F.lit(window)).alias("words"))
        .distinct()
    )


def _inline(words: DataFrame) -> list[str] | None:
    """The words of a one-column table if they are few enough to write into a plan."""
    found = words.limit(INLINE_WORDS + 1).collect()
    return [row[0] for row in found] if len(found) <= INLINE_WORDS else None


def _prefixes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word, ``rare``, and that word's place, ``offset``.

    ``rare`` is in lower case by Unicode, which joins at least what must join.
    """
    spread = windows.select("item_id", "words", F.posexplode(F.transform("words", F.lower)).alias("offset", "rare"))
    vocabulary = written(spread.select("rare").distinct(), "benchmark-words")
    known = _inline(vocabulary)
    words = _words(F.col("text"))
    if known is not None:
        words = F.filter(words, lambda w: F.lower(w).isin(known))
    found = docs.select(F.explode(F.array_distinct(F.transform(words, F.lower))).alias("rare"))
    if known is None:
        found = found.join(vocabulary, "rare", "left_semi")
    counts = found.groupBy("rare").agg(F.count(F.lit(1)).alias("n"))
    return (
        spread.join(counts, "rare", "left")
        .groupBy("item_id", "words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "rare", "offset")).alias("least"))
        .select("item_id", "words", "least.rare", "least.offset")
    )


def _near_rare_words(docs: DataFrame, rare: list[str] | None, window: int) -> DataFrame:
    """A row per rare word of a document, with the words around it; one row if there is none."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
    n = F.size("words")
    places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    if rare is not None:
        places = F.filter(places, lambda i: F.lower(F.get("words", i)).isin(rare))
    near = F.transform(places, lambda i: F.struct(
        i.alias("place"),
        F.lower(F.get("words", i)).alias("rare"),
        F.slice("words", F.greatest(F.lit(1), i - window + 2), F.least(i, F.lit(window - 1)) + window).alias("around"),
    ))
    return rows.select("doc_id", "text_key", n.cast("long").alias("n_words"), F.explode_outer(near).alias("near")).select(
        "doc_id", "text_key", "n_words", "near.place", F.col("near.rare").alias("rare"), _folded(F.col("near.around")).alias("around")
    )


def _covered(spans: Column) -> Column:
    """How many words a set of (begin, end) spans covers together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda a, s: F.struct(
        F.greatest(a["end"], s["begin"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["begin"]))).alias("n"),
    ), lambda a: a["n"])


def find(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """What each document holds of the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Words are runs of letters, digits and non-ASCII characters, A-Z
    in lower case.  An item shorter than ``window`` words, but not empty, counts
    as one window.  Returns doc_id, n_words, n_hit (words inside found
    windows), items (sorted ids of items found, as text) and contaminated.
    Equal rows of ``docs`` give one row; items without an id mark words but
    aren't listed.
    """
    windows = written(_windows(items, window), "benchmark-windows")
    prefixes = written(_prefixes(docs, windows), "benchmark-prefixes")
    near = _near_rare_words(docs, _inline(prefixes.select("rare").distinct()), window)
    wanted = broadcast_if_small(prefixes.select("item_id", F.col("words").alias("wanted"), F.col("rare").alias("_rare"), "offset"))
    length = F.size("wanted")
    begin = F.col("place") - F.col("offset")
    skipped = F.least("place", F.lit(window - 1)) - F.col("offset")
    same = (
        (F.col("rare") == F.col("_rare")) & (begin >= 0) & (begin + length <= F.col("n_words"))
        & (F.slice("around", F.greatest(F.lit(1), skipped + 1), length) == F.col("wanted"))
    )
    span = F.when(length > 0, F.struct(begin.alias("begin"), (begin + length).alias("end")))
    return (
        near.join(wanted, same, "left")
        .groupBy("doc_id", "text_key", "n_words")
        .agg(F.collect_set(span).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "items", (F.size("spans") > 0).alias("contaminated"))
    )


def without_leaks(docs: DataFrame, items: DataFrame, window: int = 10, stored: bool = False) -> DataFrame:
    """The rows of ``docs``, unchanged, that hold no window of any item; ids may be null or shared.

    ``stored`` saves a copy of ``docs`` if it was read straight from Parquet files.
    """
    rows = with_row_keys(docs, "leak-rows", stored)
    with passing_tables():
        found = find(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), items, window)
        leaking = written(found.where("contaminated").select(F.col("doc_id").alias(ROW_KEY)), "leaking-rows", lasting=True)
    return rows.join(broadcast_if_small(leaking), ROW_KEY, "left_anti").select(*docs.columns)
