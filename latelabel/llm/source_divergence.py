"""How far the sources of a corpus differ in the words they use.

Terms are counted by sorting pointers: in every slice of a shard, each word of
the Arrow text buffer gets a pointer to its start, the pointers are sorted by a
multikey sort (a few bytes of every word at a time, and then only within runs
that are still equal), and each run of equal words gives the term's occurrences
and documents per source.  The counts then give each source a share of every
term, and the shares a chi-square distance between sources and the terms that
tell a source from the rest of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelabel.llm.store import written
from latelabel.llm.words import buffers, pieces

#: Shares are whole numbers of parts of this whole.
WHOLE = 1_000_000_000
#: Cells of the table of terms by sources held at a time.
CELLS = 1 << 20
#: Bytes of text whose pointers are sorted together.
SLICE = 4 << 20

_LETTER = np.ones(256, bool)
_LETTER[:128] = [chr(c).isalpha() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def sorted_pointers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words that ``start`` and ``end`` bound in ``data``, and their runs.

    Equal words form a run, numbered from 0, and keep their order within it.
    Keys of 8 bytes, then of as many as were compared before, are sorted only
    within runs that are equal so far and have words that go on.
    """
    order, run = np.arange(len(start)), np.zeros(len(start), np.int64)
    open_, seen, width = order.copy(), 0, 8
    while len(open_):
        word = order[open_]
        at = start[word][:, None] + np.arange(seen, seen + width)
        inside = at < end[word][:, None]
        keys = np.where(inside, data[np.where(inside, at, 0)], 0).astype(np.uint8).view(">u8")
        inner = np.lexsort([*keys.T[::-1], run[open_]])
        order[open_], keys = word[inner], keys[inner]
        # Runs are numbered by their first place, so a split leaves later runs alone.
        before = run[open_]
        new = np.ones(len(open_), bool)
        new[1:] = (before[1:] != before[:-1]) | (keys[1:] != keys[:-1]).any(axis=1)
        first = np.flatnonzero(new)
        run[open_] = np.repeat(open_[first], np.diff([*first, len(open_)]))
        seen += width
        longest = np.maximum.reduceat(end[order[open_]] - start[order[open_]], first)
        size = np.diff([*first, len(open_)])
        open_ = open_[np.repeat((size > 1) & (longest > seen), size)]
        width = max(8, seen)
    return order, np.cumsum(np.concatenate([[0], run[1:] != run[:-1]])[: len(run)])


def _slice_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of every term per language and source of one slice."""
    lang, source = (pc.fill_null(batch.column(c), "").dictionary_encode() for c in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    by_group = np.argsort(group, kind="stable")  # documents of a group lie together, so its pointers do too
    group = group[by_group]
    data, offsets = buffers(batch.column("text").take(pa.array(by_group)))
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    doc = np.searchsorted(offsets, start, "right") - 1
    order, run = sorted_pointers(data, start, end)
    doc = doc[order]
    new_doc, new_row = np.ones(len(order), bool), np.ones(len(order), bool)
    new_doc[1:] = (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])
    new_row[1:] = (run[1:] != run[:-1]) | (group[doc[1:]] != group[doc[:-1]])
    first = np.flatnonzero(new_row)
    docs = np.add.reduceat(new_doc, first, dtype=np.int64) if len(first) else np.empty(0, np.int64)
    a, size = start[order[first]], (end - start)[order[first]]
    cuts = np.concatenate([[0], np.cumsum(size)])
    letters = data[np.repeat(a - cuts[:-1], size) + np.arange(cuts[-1])]
    term = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(letters)])
    own = group[doc[first]]
    return pa.RecordBatch.from_arrays(
        [
            lang.dictionary.take(pa.array(own // len(source.dictionary))).cast(pa.string()),
            source.dictionary.take(pa.array(own % len(source.dictionary))).cast(pa.string()),
            term.cast(pa.string()),
            pa.array(np.diff([*first, len(order)]).astype(np.int64)),
            pa.array(docs),
        ],
        names=["lang", "source", "term", "n", "docs"],
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold it).

    ``docs`` has ``text``, ``lang`` and ``source``, null counting as empty.  A
    term is a run of ASCII letters and non-ASCII characters, A-Z in lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SLICE):
            yield _slice_terms(batch)

    found = docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, of: Column) -> Column:
    """One more than the parts of WHOLE that ``n + 1`` is of ``of``, without overflow."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)"), of.cast("decimal(20,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shares(docs: DataFrame, least_docs: int = 3) -> tuple[DataFrame, DataFrame]:
    """Shares of the terms that at least ``least_docs`` documents of a language hold.

    Returns the languages (``lang``, ``sources`` in code point order and
    ``none``, each source's share of a term it lacks) and the terms (``lang``,
    ``term``, its share ``q`` in the language, and ``held``: place of each source
    that has it and its share ``p``).
    """
    sources = (
        docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
        .distinct().groupBy("lang").agg(F.array_sort(F.collect_list("source")).alias("sources"))
    )
    kept = written(
        term_counts(docs)
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= least_docs)
        .drop("docs"),
        "kept-terms",
    )
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("size"))
    own = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    own = own.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("own"))
    languages = written(
        sources.join(sizes, "lang", "left").join(own, "lang", "left")
        .withColumn("v", F.coalesce("v", F.lit(0)))
        .withColumn("of", F.transform("sources", lambda s: F.coalesce(F.try_element_at("own", s), F.lit(0)) + F.col("v")))
        .select("lang", "sources", "v", "size", "of",
                F.transform("of", lambda of: F.when(of > 0, _share(F.lit(0), of)).otherwise(1)).alias("none")),
        "languages",
    )
    place = lambda c: (F.array_position("sources", c["source"]) - 1).cast("int")
    terms = kept.join(languages, "lang").select(
        "lang", "term", _share(F.col("n"), F.col("size") + F.col("v")).alias("q"),
        F.transform("counts", lambda c: F.struct(place(c).alias("place"), _share(c["n"], F.get("of", place(c))).alias("p"))).alias("held"),
    )
    return languages, terms


def _pair_sums(terms: DataFrame, languages: DataFrame) -> DataFrame:
    """lang, pos (place of a source times their number, plus that of the other) and value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            for i, name in enumerate(lang.dictionary.to_pylist()):
                own = batch.filter(pc.equal(lang.indices, i))
                none = np.array(own.column("none")[0].as_py(), np.int64)
                total = sums.setdefault(name, np.zeros((len(none), len(none)), np.int64))
                step = max(1, CELLS // len(none))
                for a in range(0, own.num_rows, step):
                    held = own.column("held").slice(a, step)
                    share = np.tile(none, (len(held), 1))
                    row, entry = pc.list_parent_indices(held).to_numpy(), held.flatten()
                    share[row, entry.field("place").to_numpy()] = entry.field("p").to_numpy()
                    for g in range(len(none)):
                        gap = share[:, g : g + 1] - share
                        total[g] += (gap * gap // share).sum(axis=0)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([total.ravel()])], names=["lang", "sums"])

    rows = terms.select("lang", "held").join(languages.select("lang", "none"), "lang")
    return (
        rows.mapInArrow(run, "lang string, sums array<long>")
        .select("lang", F.posexplode("sums").alias("pos", "value"))
        .groupBy("lang", "pos").agg(F.sum("value").alias("value"))
    )


def audit(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Distances between sources and the terms each source overuses, per language.

    ``docs`` has ``text``, ``lang`` and ``source``, null counting as empty.  With
    ``p`` a source's smoothed share of a term and ``q`` the share it is compared
    with, in parts of a billion, a term counts ``(p - q)**2 / q``, rounded down.
    Returns lang, source, part, item, value and rank (from 1, by value and then
    item).  Part ``pair`` has every other source of the language, with the sum
    over all terms kept (0 if there are none); part ``term`` the ``most_terms``
    terms that the source uses most above the language as a whole.  A language
    whose documents hold no kept term has pairs only; no documents give no rows.
    """
    languages, terms = shares(docs, least_docs)
    terms = written(terms, "term-shares")
    n = F.size("sources")
    names = lambda pos, n: (F.get("sources", F.floor(pos / n).cast("int")), F.get("sources", (pos % n).cast("int")))
    every = languages.select("lang", "sources", F.explode(F.sequence(F.lit(0), n * n - 1)).alias("pos"))
    first, second = names(F.col("pos"), n)
    pairs = (
        every.join(_pair_sums(terms, languages), ["lang", "pos"], "left")
        .select("lang", first.alias("source"), F.lit("pair").alias("part"), second.alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
        .where("source <> item")
    )
    used = terms.select("lang", "term", "q", F.inline("held")).where("p > q").join(languages.select("lang", "sources"), "lang")
    used = used.select("lang", F.get("sources", F.col("place")).alias("source"), F.lit("term").alias("part"),
                       F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(used.withColumn("rank", rank).where(F.col("rank") <= most_terms))
