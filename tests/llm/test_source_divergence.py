"""The divergence audit against plain counting, and the pointer sort against Python's."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from latelabel.llm import source_divergence
from tests.llm.corpus import texts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}
SCHEMA = "text string, lang string, source string, term string, value string, n string"


def _plain(rows, least, most):
    count, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(FOLD))
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        count[lang, source].update(terms)
        held[lang].update(set(terms))
    out = []
    by = lambda r: (-r[1], r[0].encode())
    for lang, sources in groups.items():
        kept = [t for t, d in held[lang].items() if d >= least]
        whole = Counter()
        for s in sources:
            whole.update(count[lang, s])
        def share(counts):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 1) // (n + len(kept)) for t in kept}
        p = {s: share(count[lang, s]) for s in sources}
        q = share(whole)
        gap = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(o, sum(gap(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, gap(p[s][t], q[t])) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            out += [(lang, s, "pair", *r, i + 1) for i, r in enumerate(sorted(pairs, key=by))]
            out += [(lang, s, "term", *r, i + 1) for i, r in enumerate(sorted(terms, key=by)[:most])]
    return sorted(out)


def test_audit_equals_plain_counting(spark):
    rnd = random.Random(2)
    rows = [(t, rnd.choice(["a", "b", None]), rnd.choice(["x", "y", "é", "", None]), "c", "d", "e") for t in texts()]
    rows += [("Word wORD x1y", "a", "x", "c", "d", "e")] * 3 + [("w" * 70_000 + " w" + "w" * 69_999, "a", "y", "c", "d", "e")] * 3
    rows += [("1 2 3", "none", "x", "c", "d", "e"), (None, "none", "y", "c", "d", "e")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for most in (5, 200):
        found = source_divergence.audit(docs, most_terms=most)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(tuple(r) for r in found.collect()) == _plain(rows, 3, most)
    assert source_divergence.audit(docs.limit(0)).count() == 0


def test_pointers_are_sorted_like_words():
    rnd = random.Random(7)
    words = ["".join(rnd.choice("ab") for _ in range(rnd.choice([1, 3, 8, 9, 16, 17, 40]))) for _ in range(500)] + ["a" * 33, "a" * 32] * 3
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = end - [len(w) for w in words]
    order, run = source_divergence.sorted_pointers(data, start, end)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: (words[i], i))
    assert run.tolist() == [sorted(set(words)).index(words[i]) for i in order]
