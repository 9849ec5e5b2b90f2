"""Mixing, sharding and benchmark leaks: their laws on odd rows, and brute force where it applies."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from latelabel.llm import decontamination, mixing, sharding
from tests.llm.corpus import documents, texts

LEAK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def test_mix_meets_its_targets(spark):
    docs = documents(spark)
    rows = mixing.plan(docs).collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(list)
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        by_source[row.source].append(row)
    total = sum(r.size for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * total) <= len(by_source)
    for source, own in by_source.items():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 2 * own[0].source_size
    free = {s: own[0].target for s, own in by_source.items() if own[0].target < 2 * own[0].source_size - 1}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    levels = [t / weights[s] for s, t in free.items()]
    assert max(levels) - min(levels) < 1e-6 * max(levels)

    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies, longest = Counter(r.doc_id for r in mixed.collect()), max(r.size for r in rows)
    for own in by_source.values():
        assert abs(sum(copies[r.doc_id] * r.size for r in own) - own[0].target) <= longest / 2 + 1


def test_shards_are_even_gapless_and_repeatable(spark):
    docs = documents(spark, [t for t in texts(n=300) if t is None or len(t) < 4_000])
    docs = docs.unionByName(docs.where("doc_id < 9"))  # repeated rows
    rows = sharding.plan(docs, 8).collect()
    size, slots = Counter(), defaultdict(list)
    for row in rows:
        size[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert len(rows) == docs.count() and set(size) == set(range(8))
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    placed = sharding.with_shards(docs, 8)
    assert placed.columns == docs.columns
    assert Counter((r.doc_id, r.shard) for r in placed.collect()) == Counter((r.doc_id, r.shard) for r in rows)


def test_leaks_equal_brute_force(spark):
    rows = texts()
    held = [" ".join(rows[1].split()[20:55]), rows[2].upper(), "one", "", None, "É two three", " ".join(rows[4].split()[:10])]
    items = spark.createDataFrame([*((i, t) for i, t in enumerate(held)), (1, held[1]), (None, held[0])], "item_id int, text string")
    docs = documents(spark, [*rows, "é two three", "x É TWO, three!"])
    windows = defaultdict(set)
    for item in items.collect():
        w = LEAK_WORD.findall((item.text or "").translate(FOLD))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item.item_id)
    found = {r.doc_id: r for r in decontamination.find(docs, items).collect()}
    for doc in docs.collect():
        w = LEAK_WORD.findall((doc.text or "").translate(FOLD))
        hit, ids = set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids |= windows[tuple(w[i : i + size])]
        row = found[doc.doc_id]
        assert (row.n_words, row.n_hit, row.items) == (len(w), len(hit), sorted(str(i) for i in ids if i is not None))
    clean = decontamination.without_leaks(docs, items)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in found.values())


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, []).limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    assert mixing.plan(none).count() == mixing.mix(none).count() == 0
    assert sharding.plan(none, 4).count() == sharding.with_shards(none, 4).count() == 0
    assert decontamination.find(none, items).count() == 0
    assert not decontamination.find(documents(spark), items).where("contaminated").count()


def test_equal_texts_share_a_shard_if_they_fit(spark):
    rows = [t for t in texts(n=200) if t is None or len(t) < 4_000]
    docs = documents(spark, [*rows, *rows[:60], *rows[:20]])
    shards = defaultdict(set)
    for row in sharding.with_shards(docs, 12).collect():
        shards[row.text].add(row.shard)
    assert max(map(len, shards.values())) == 1
    crowd = documents(spark, [*rows, *["the same text"] * 3_000])
    found = [r.shard for r in sharding.plan(crowd, 12).where(f"size = {len('the same text') + 16}").collect()]
    assert len(set(found)) > 1  # more than a shard holds


def test_sources_with_shared_or_missing_ids_meet_their_targets(spark):
    long = [" ".join(f"w{i}x{j}" for j in range(24)) for i in range(300)]
    rows = [(i, t, "a") for i, t in enumerate(long[:100])] + [(7, t, "b") for t in long[100:200]] + [(None, t, "c") for t in long[200:]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mixing.plan(docs).select("source", "target").distinct().collect()}
    words = Counter()
    for row in mixing.mix(docs).collect():
        words[row.source] += 24
    assert all(abs(words[source] - target) <= 12 for source, target in targets.items())
