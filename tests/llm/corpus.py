"""A small made-up corpus with copies, odd rows and columns whose names clash with results."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, score string, size string, shard string"
SOURCES = ["a", "b", "c", None]


def texts(seed: int = 5, n: int = 60) -> list[str | None]:
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdefgé") for _ in range(rnd.randrange(2, 7))) for _ in range(4_000)]
    make = lambda k: " ".join(rnd.choice(words) for _ in range(k))
    found: list[str | None] = [make(rnd.randrange(60, 400)) for _ in range(n)]
    passage = make(70)
    for i in range(0, 20, 2):  # near copies: a few words replaced
        near = found[i].split()
        for _ in range(1 + i // 4):
            near[rnd.randrange(len(near))] = rnd.choice(words)
        found.append(" ".join(near))
    found += [found[3], found[3], found[3].upper(), found[5] + "\n" + passage, passage + "\t" + found[7], passage]
    found += [None, "", " \n\t", "one", "one two", "one two", "ONE Two", "\x1c odd\x1fspace here", make(20_000)]
    found += ["same line here\n" * 30, "a b c d e " * 40]
    return found


def documents(spark, rows=None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i * 3, t, SOURCES[i % 4], "x", "y", "z") for i, t in enumerate(rows)], SCHEMA)
