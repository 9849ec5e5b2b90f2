"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from latelabel.llm import decontamination, near_duplicates, substring_dedup
from latelabel.llm.superminhash import signatures
from latelabel.llm.words import mix
from tests.llm.corpus import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def _components(rows, width, percent):
    sets = {}
    for row in rows:
        w = WORD.findall((row.text or "").translate(FOLD))
        sets[row.doc_id] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups_equal_brute_force(spark, width, percent):
    docs = documents(spark)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find(docs, width, percent).collect()}
    assert found == _components(docs.collect(), width, percent)
    kept = near_duplicates.without_copies(docs, width, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in found.items() if v[2]}


def test_rows_are_dropped_by_text_whatever_their_ids(spark):
    one, two, three, leak = (" ".join(f"{name}{i}" for i in range(30)) for name in ("a", "b", "c", "leak"))
    rows = [(None, one), (7, one), (7, two), (5, two), (5, three), (5, three), (None, leak), (None, leak), (7, leak), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.without_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([(7, one), (5, two), (5, three), (7, leak), (None, None)], key=str)
    items = spark.createDataFrame([("x", leak)], "item_id string, text string")
    clean = [tuple(r) for r in decontamination.without_leaks(docs, items).collect()]
    assert sorted(clean, key=str) == sorted([r for r in rows if r[1] != leak], key=str)


def test_signature_agreement_estimates_similarity():
    code = mix(np.arange(1, 1_501, dtype=np.uint64))
    owner = np.repeat([0, 1], 1_000)
    one, two = signatures(owner, np.concatenate([code[:1_000], code[500:]]), 2, 256)
    assert abs((one == two).mean() - 1 / 3) < 0.12
    small = signatures(np.array([0, 0, 1, 1]), code[[0, 1, 1, 0]], 2, 64)
    assert (small[0] == small[1]).all() and small.max() < np.iinfo(np.uint64).max


def _without_repeats(rows, width):
    first, out = {}, {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        w = WORD.findall(row.text or "")
        windows = [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        gone = {j for i, x in enumerate(windows) if first.get(x, row.doc_id) < row.doc_id for j in range(i, i + width)}
        for x in windows:
            first.setdefault(x, row.doc_id)
        out[row.doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


@pytest.mark.parametrize("width, crowd", [(50, 5_000), (12, 5_000), (12, 1)])
def test_repeated_passages_equal_brute_force(spark, width, crowd):
    docs = documents(spark)
    found = substring_dedup.without_repeats(docs, width, crowd).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == _without_repeats(docs.collect(), width)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, []).limit(0)
    assert near_duplicates.find(none).count() == 0
    assert substring_dedup.without_repeats(none).count() == 0


def test_low_thresholds_find_all_pairs(spark):
    rows = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(80)]
    rows += [" ".join(r.split()[:38]) for r in rows] + [" ".join(r.split()[32:]) for r in rows]  # about 60% and 43% of the original
    docs = documents(spark, rows)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find(docs, 5, 40).collect()}
    assert found == _components(docs.collect(), 5, 40)
