"""Near-duplicate groups: SuperMinHash, banding, verification and union.

1. Texts become sets of word shingles.  Equal sets are one node from then on,
   so thousands of exact copies cost as much as one.
2. Documents that share a band of their signatures are candidates.  In every
   crowd of documents with one band, each is compared with the crowd's hub, the
   document that meets the most others over all bands; for copies of one text
   that is the copy nearest to it, which most of them are linked with.
3. Documents not linked with the hub they were compared with are compared with
   the rest of its crowd, block by block, so that no link is lost and no task
   holds a crowd.
4. Every comparison is exact, on the full shingle sets; links are united into
   components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelabel.llm.components import components
from latelabel.llm.store import ROW_KEY, broadcast_if_small, passing_tables, with_row_keys, written
from latelabel.llm.superminhash import band_codes, signatures
from latelabel.llm.words import mix, pieces, window_codes, within_text, words_of

#: Rows of a band: as many as let a signature of SIGNATURE rows keep to MISSED.
BAND_ROWS, SIGNATURE = (4, 3, 2, 1), 256
#: Chance to miss a pair just at the threshold, over all bands.
MISSED = 1e-6
#: Documents of a crowd compared within one task, on either side.
BLOCK = 256


def _bands(percent: int) -> tuple[int, int]:
    """Bands, and rows of each, so that a pair at the threshold shares a band but for a chance of MISSED.

    Low thresholds need bands of fewer rows, which bring more candidates.
    """
    for rows in BAND_ROWS:
        shared = min((percent / 100) ** rows, 1 - 1e-12)
        bands = math.ceil(math.log(MISSED) / math.log1p(-shared))
        if bands * rows <= SIGNATURE:
            break
    return bands, rows


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of each text's distinct shingles, sorted.

    A-Z count as a-z.  A text with fewer than ``width`` words is one shingle,
    all of it; one without words has none.
    """
    words = words_of(texts, fold_case=True)
    whole = within_text(words, width)
    owner = [words.text_of_word[: len(whole)][whole]]
    code = [window_codes(words.code, width)[whole]]
    for n in range(1, width):
        short = np.flatnonzero(words.counts == n)
        first, total = words.first[short], np.full(len(short), n, np.uint64)
        for i in range(n):
            total = mix(total ^ words.code[first + i])
        owner.append(short)
        code.append(total)
    owner, code = np.concatenate(owner), np.concatenate(code)
    order = np.lexsort((code, owner))
    owner, code = owner[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], code[new]


def _described(docs: DataFrame, width: int, bands: int, band_rows: int) -> DataFrame:
    """Per document: set size, two hashes of the whole set, and band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            n = batch.num_rows
            owner, code = shingle_sets(batch.column("text"), width)
            cuts = np.searchsorted(owner, np.arange(n + 1))
            ends = np.concatenate([[np.uint64(0)], np.cumsum(mix(code))])
            other = np.concatenate([[np.uint64(0)], np.cumsum(mix(code ^ np.uint64(0x5851F42D4C957F2D)))])
            band = band_codes(signatures(owner, code, n, bands * band_rows), band_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(cuts), pa.int64()),
                    pa.array((ends[cuts[1:]] - ends[cuts[:-1]]).view(np.int64)),
                    pa.array((other[cuts[1:]] - other[cuts[:-1]]).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * bands, pa.int32()), pa.array(band.ravel().view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and its ``shingles`` for the documents named in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            owner, code = shingle_sets(batch.column("text"), width)
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(code.view(np.int64)))],
                names=["node", "shingles"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(broadcast_if_small(wanted), "node", "left_semi")
    return texts.mapInArrow(run, "node long, shingles array<long>")


def _alike(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def _spokes(heads: DataFrame) -> DataFrame:
    """Hub and node of every crowd, with the sizes of their sets; hubs aren't nodes of their own."""
    crowded = heads.select("node", "n_shingles", F.posexplode("bands").alias("place", "code")).select(
        "node", "n_shingles", F.xxhash64("place", "code").alias("band")
    )
    sizes = crowded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = written(crowded.join(sizes, "band"), "crowds")
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = (
        shared.join(met, "node")
        .groupBy("band")
        .agg(F.max(F.struct("met", (-F.col("node")).alias("order"), "node", "n_shingles")).alias("hub"))
        .select("band", F.col("hub.node").alias("hub"), F.col("hub.n_shingles").alias("n_hub"))
    )
    return shared.join(hubs, "band").where("node <> hub").select("hub", "n_hub", "node", "n_shingles").distinct()


def _linked(spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``spokes`` with ``linked``; sets are only read where their sizes allow a link."""
    least, most = F.least("n_hub", "n_shingles"), F.greatest("n_hub", "n_shingles")
    near = spokes.where(100 * least >= percent * most)
    checked = (
        near.join(sets, "node")
        .withColumnRenamed("shingles", "own")
        .join(sets.select(F.col("node").alias("hub"), "shingles"), "hub")
        .withColumn("common", F.size(F.array_intersect("own", "shingles")))
        .where(_alike(F.col("common"), F.col("n_hub"), F.col("n_shingles"), percent))
        .select("hub", "node", F.lit(True).alias("linked"))
        .distinct()
    )
    return spokes.join(checked, ["hub", "node"], "left").withColumn("linked", F.coalesce("linked", F.lit(False)))


def _compare_block(percent: int):
    """Links between the loose documents of a block and its others."""

    def run(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        loose = table.column("loose").to_numpy(zero_copy_only=False)
        lists = table.column("shingles").combine_chunks()
        cuts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        _, code = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        size, mark, found = np.diff(cuts), np.zeros(len(code) + 1, bool), []
        others = np.flatnonzero(~loose)
        if len(others):
            width = size[others]
            starts = np.concatenate([[0], np.cumsum(width)[:-1]])
            theirs = np.concatenate([code[cuts[i] : cuts[i + 1]] for i in others])
            for i in np.flatnonzero(loose):
                own = code[cuts[i] : cuts[i + 1]]
                mark[own] = True
                common = np.add.reduceat(mark[theirs], starts, dtype=np.int64)
                mark[own] = False
                same = others[(100 * common >= percent * (width + size[i] - common)) & (node[others] != node[i])]
                found += [(node[i], node[j]) for j in same]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"hub": pairs[:, 0], "node": pairs[:, 1]})

    return run


def _links_among_loose(spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents not linked with their hub to others of its crowd."""
    crowds = spokes.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("n_loose"))
    crowds = crowds.where("n > 1 and n_loose > 0").select(
        "hub", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), F.ceil(F.col("n_loose") / BLOCK).cast("int").alias("loose_blocks")
    )
    member = spokes.join(crowds, "hub").withColumn("hash", F.xxhash64("node"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    loose = member.where(~F.col("linked")).select(
        "hub", "node", F.lit(True).alias("loose"), F.pmod("hash", "loose_blocks").cast("int").alias("row"), every("blocks").alias("column")
    )
    others = member.select(
        "hub", "node", F.lit(False).alias("loose"), every("loose_blocks").alias("row"), F.pmod("hash", "blocks").cast("int").alias("column")
    )
    return (
        loose.unionByName(others)
        .join(sets, "node")
        .groupBy("hub", "row", "column")
        .applyInArrow(_compare_block(percent), "hub long, node long")
    )


def find(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has an integer ``doc_id`` and ``text``.  Two documents are linked
    if the shingles they share are at least ``percent`` per cent of those either
    has, shingles being ``width`` consecutive words.  Returns doc_id,
    n_shingles, component_id (least doc_id reachable over links) and kept (true
    for that one document).  Documents without words are linked with nothing.
    Rows that repeat a doc_id count as one document and get a row each.
    """
    described = written(_described(docs, width, *_bands(percent)), "shingle-sets")
    same_set = ["n_shingles", "set_a", "set_b"]
    heads = written(
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min(F.struct("doc_id", "bands")).alias("head"))
        .select(*same_set, F.col("head.doc_id").alias("node"), F.col("head.bands").alias("bands")),
        "distinct-sets",
    )
    spokes = written(_spokes(heads), "spokes")
    wanted = written(spokes.select("node").unionByName(spokes.select(F.col("hub").alias("node"))).distinct(), "candidates")
    sets = written(_sets(docs, wanted, width), "candidate-sets")
    spokes = written(_linked(spokes, sets, percent), "compared-spokes")
    links = spokes.where("linked").select("hub", "node").unionByName(_links_among_loose(spokes, sets, percent))
    roots = heads.join(components(links), "node", "left").select(*same_set, F.coalesce("root", "node").alias("component_id"))
    return described.join(roots, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_copies(docs: DataFrame, width: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """``docs`` with one row, one of least doc_id, of each near-duplicate group.

    Rows are told apart whatever their ids: those that repeat a row are copies of
    it, and those that only share its doc_id are not.  Null ids come last.
    ``stored`` saves a copy of ``docs`` if it was read straight from Parquet files.
    """
    rows = with_row_keys(docs, "near-copy-rows", stored)
    with passing_tables():
        found = find(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), width, percent)
        groups = written(found.select(F.col("doc_id").alias(ROW_KEY), "component_id"), "near-copy-groups")
        order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
        first = groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(F.min(order).alias("first"))
        copies = written(groups.join(first.select(f"first.{ROW_KEY}"), ROW_KEY, "left_anti").select(ROW_KEY), "near-copies", lasting=True)
    return rows.join(broadcast_if_small(copies), ROW_KEY, "left_anti").select(*docs.columns)
