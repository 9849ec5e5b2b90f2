"""Remove passages that an earlier document already has.

A window of ``WIDTH`` words goes if the same words start anywhere in a document
with a smaller id.  Documents are not compared with each other but with
full-text indexes, and every window is looked up in one index only:

1. The least hash among a window's shorter runs of words names its route.
   Equal windows have equal routes; neighbouring windows mostly share one and
   form a passage.
2. Passages on routes that only one document takes are unique.  Of equal
   passages only the one of the smallest document is kept; the others repeat it.
3. What is left differs but may overlap.  Routes are spread over shards, each
   shard builds a compressed index of its passages, and the passages are
   streamed through it by backward search.
4. Routes with very many different passages don't fit a shard; there every
   window is looked up by its hash in a distributed table, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.llm.fm_index import FMIndex
from latelabel.llm.store import broadcast_if_small, written
from latelabel.llm.words import pieces, run_codes, window_codes, within_text, words_of

#: Words of the runs whose hashes route a window.
ROUTE_WORDS = 20
SHARD_WORDS = 500_000
#: Different passages of one route that a shard takes.
CROWD = 5_000


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _passages(docs: DataFrame, width: int) -> DataFrame:
    """Runs of windows with one route: doc_id, first word, number of windows, route, hash of all words."""
    route_words = min(ROUTE_WORDS, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = words_of(batch.column("text"))
            at = np.flatnonzero(within_text(words, width))
            route = _least_of(window_codes(words.code, route_words), width - route_words + 1)[at] if len(at) else np.empty(0, np.uint64)
            text = words.text_of_word[at]
            new = np.ones(len(at), bool)
            new[1:] = (route[1:] != route[:-1]) | (text[1:] != text[:-1])
            begin = np.flatnonzero(new)
            n = np.diff(np.append(begin, len(at)))
            first = at[begin]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text[begin])),
                    pa.array((first - words.first[text[begin]]).astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                    pa.array(route[begin].view(np.int64)),
                    pa.array(run_codes(words.code, first, first + n + width - 1).view(np.int64)),
                ],
                names=["doc_id", "first", "n", "route", "code"],
            )

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, first int, n int, route long, code long"
    )


def _with_words(docs: DataFrame, owners: DataFrame, width: int) -> DataFrame:
    """The word hashes of each owner's passage."""
    wanted = owners.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "route", "code")).alias("passages"))
    wanted = F.broadcast(wanted) if owners.count() <= 1_000_000 else wanted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = words_of(batch.column("text"))
            lists = batch.column("passages")
            text = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            first, n, route, code = lists.flatten().flatten()
            begin = words.first[text] + first.to_numpy()
            size = n.to_numpy().astype(np.int64) + width - 1
            cuts = np.concatenate([[0], np.cumsum(size)])
            place = np.arange(cuts[-1]) - np.repeat(cuts[:-1] - begin, size)
            yield pa.RecordBatch.from_arrays(
                [route, code, batch.column("doc_id").take(pa.array(text)),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(words.code[place].view(np.int64)))],
                names=["route", "code", "doc_id", "words"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id")
    return texts.mapInArrow(run, "route long, code long, doc_id long, words array<long>").dropDuplicates(["route", "code"])


def _spans_of(found: np.ndarray, sequence: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of found windows as (sequence, first word, end word); ``found`` is by place."""
    edge = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    owner = np.searchsorted(start, begin, "right") - 1
    return sequence[owner], begin - start[owner], end - start[owner] + width - 1


def _search_shard(width: int):
    """Index a shard's passages and find the windows that smaller documents have as well."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("route", "ascending"), ("code", "ascending")])
        lists = table.column("words").combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        index = FMIndex(lists.flatten().to_numpy().view(np.uint64), lengths)
        doc = table.column("doc_id").to_numpy()
        # Passages lie in the order of their documents: smaller documents are below a document's first one.
        before = index.start[np.searchsorted(doc, doc)]
        found = index.repeated_windows(index.start, index.start + lengths - width, before, width)
        at, begin, end = _spans_of(found, np.arange(len(doc)), index.start, width)
        return pa.table({
            "route": table.column("route").take(pa.array(at)), "code": table.column("code").take(pa.array(at)),
            "begin": begin.astype(np.int32), "end": end.astype(np.int32),
        })

    return run


def _look_up_windows(passages: DataFrame, width: int) -> DataFrame:
    """The same answer as a shard's, for any number of passages, window by window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            n = np.diff(lists.offsets.to_numpy()) - width + 1
            owner = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            begin = (lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py())[owner] + place
            code = window_codes(lists.flatten().to_numpy().view(np.uint64), width)[begin]
            taken = [batch.column(c).take(pa.array(owner)) for c in ("route", "code", "doc_id")]
            yield pa.RecordBatch.from_arrays([*taken, pa.array(place.astype(np.int32)), pa.array(code.view(np.int64))],
                                             names=["route", "code", "doc_id", "begin", "window"])

    windows = written(passages.mapInArrow(run, "route long, code long, doc_id long, begin int, window long"), "crowded-windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"))
    return windows.join(first, "window").where("first_doc < doc_id").select("route", "code", "begin", (F.col("begin") + width).alias("end"))


def _merged(spans: DataFrame) -> DataFrame:
    """``doc_id`` and its spans, joined where they touch, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            begin, end = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
            base = owner << 40
            order = np.argsort(base + begin, kind="stable")
            begin, end = (base + begin)[order], np.maximum.accumulate((base + end)[order])
            new = np.ones(len(begin), bool)
            new[1:] = begin[1:] > end[:-1]
            at = np.flatnonzero(new)
            last = np.append(at[1:], len(begin)) - 1
            cuts = pa.array(np.searchsorted(begin[at] >> 40, np.arange(batch.num_rows + 1)), pa.int32())
            low = (1 << 40) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(cuts, pa.array(begin[at] & low)),
                 pa.ListArray.from_arrays(cuts, pa.array(end[last] & low))],
                names=["doc_id", "begins", "ends"],
            )

    grouped = spans.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return grouped.mapInArrow(run, "doc_id long, begins array<long>, ends array<long>")


def find(docs: DataFrame, width: int = 50, crowd: int = CROWD) -> DataFrame:
    """Word spans of each document that earlier documents have: doc_id, begins, ends.

    ``docs`` has an integer ``doc_id`` and ``text``; words are split at ASCII
    white space and compared unchanged.  Rows that repeat a doc_id count as one
    document.  Documents without such spans get no row.
    """
    passages = written(_passages(docs, width), "passages")
    routes = passages.groupBy("route").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    shared = written(passages.join(routes.where("least < most"), "route").drop("least", "most"), "shared-passages")
    owners = written(
        shared.groupBy("route", "code").agg(F.min(F.struct("doc_id", "first", "n")).alias("own")).select("route", "code", "own.*"),
        "first-passages",
    )
    variants = owners.groupBy("route").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    contested = written(owners.join(variants, "route"), "contested-passages")
    texts = written(_with_words(docs, contested, width).join(contested.select("route", "code", "variants"), ["route", "code"]), "passage-words")
    n_words = texts.where(F.col("variants") <= crowd).agg(F.sum(F.size("words"))).first()[0] or 0
    shards = n_words // SHARD_WORDS + 1
    found = (
        texts.where(F.col("variants") <= crowd)
        .withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_search_shard(width), "route long, code long, begin int, end int")
    )
    if texts.where(F.col("variants") > crowd).limit(1).count():
        found = found.unionByName(_look_up_windows(texts.where(F.col("variants") > crowd), width))
    rows = shared.join(owners.select("route", "code", F.col("doc_id").alias("owner")), ["route", "code"])
    copies = rows.where("doc_id > owner").select("doc_id", F.col("first").alias("begin"), (F.col("first") + F.col("n") + width - 1).alias("end"))
    own = rows.where("doc_id = owner").join(found, ["route", "code"])
    parts = own.select("doc_id", (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))
    return _merged(copies.unionByName(parts))


def without_repeats(docs: DataFrame, width: int = 50, crowd: int = CROWD) -> DataFrame:
    """Every document less its repeated passages: doc_id, n_words, n_removed and text.

    ``text`` is the words left, joined by one space; null texts give empty ones.
    """
    spans = written(find(docs, width, crowd), "repeated-spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, begins, ends in zip(*(batch.column(c) for c in ("text", "begins", "ends"))):
                words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
                sizes.append(len(words))
                for begin, end in zip(reversed(begins.as_py() or ()), reversed(ends.as_py() or ())):
                    del words[begin:end]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(broadcast_if_small(spans), "doc_id", "left")
    return whole.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
