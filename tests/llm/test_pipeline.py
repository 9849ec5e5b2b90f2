"""The whole pipeline over odd rows.  The toxic sentences and all other texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from latelabel.llm import near_duplicates

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rnd, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    text = lambda n: " ".join(word() for _ in range(n))
    clean = [text(80) for _ in range(160)]
    toxic = [f"{text(20)}. You vile grublin snark. {text(20)}" for _ in range(60)]
    leak = text(30)
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate([*clean, *toxic])]
    rows += [(1_000, clean[0], "en", "a", 1), (1_001, clean[1] + " end", "en", "b", 1), (0, clean[0], "en", "a", len(clean[0]))]
    rows += [(1_002, f"{text(9)} {leak} {text(9)}", None, "a", 1), (1_003, None, None, None, None), (1_004, "", "en", None, 0)]
    rows += [(None, text(50), "en", "b", 1), (None, text(50), None, "b", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i >= len(clean))) for i in range(len(clean) + len(toxic))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, len(clean), len(toxic)


def test_stages_drop_what_they_should_and_nothing_else(spark, tables):
    folder, clean, toxic = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), name)
        assert docs.columns == columns
        kept[name] = docs.count()
    assert kept["toxicity"] == clean + 8
    # Two near copies and one repeated row; null and empty texts have no copies.
    assert kept["near_duplicates"] == kept["toxicity"] - 3
    assert kept["decontamination"] == kept["near_duplicates"] - 1
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert set(range(clean)) <= ids and None in ids and not ids & {1_000, 1_001, 1_002}
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*columns, "shard"] and {r.doc_id for r in found.collect()} <= ids


def test_stored_rows_are_told_apart_without_a_copy(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    rows = lambda found: sorted(map(str, found.collect()))
    assert rows(near_duplicates.without_copies(docs, stored=True)) == rows(near_duplicates.without_copies(docs))


def test_empty_tables_pass_through(spark, tables, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
