"""Chats are read back as they were, whatever their texts hold.  All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from latelabel.llm import chat_format
from latelabel.llm.chat_format import PART

MARKS = ["<|end|>", "<|turn|>", "<|says|>", "<|image|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<", "[", "\\", "|>", "é", "\n", " ", "$0", "𝄞", "s>"]


def _chats(seed=4, n=40):
    rnd = random.Random(seed)
    text = lambda: rnd.choice([None, "", "plain", "".join(rnd.choice(MARKS) for _ in range(rnd.randrange(1, 30)))])
    rows = [(c, t, rnd.choice(["user", "assistant", "a<|says|>b", None]), text(), "x", "y") for c in range(n) for t in range(rnd.randrange(1, 9))]
    return [*rows, (n, 0, "assistant", "long " * 50_000, "x", "y"), (n + 1, None, None, None, "x", "y")]


def test_texts_and_loss_are_read_back(spark):
    rows = _chats()
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string, segments string").repartition(3)
    made = chat_format.render(chats).cache()
    found = {r.conv_id: r for r in chat_format.digests(made).collect()}
    assert set(found) == {r[0] for r in rows}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, row in found.items():
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    for row in made.collect():
        n = sum(r[0] == row.conv_id for r in rows)
        assert all(row.formatted.count(mark) == n for mark in ("<|turn|>", "<|says|>", "<|end|>"))
        assert not any(mark in row.formatted for mark in ("</s>", "[INST]", "<s>", "<|image|>"))
    assert chat_format.digests(chat_format.render(chats.limit(0))).count() == 0


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None: (kind, text, ref, width, height, seconds, pages)
    rows = [
        (1, 1, "assistant", [part("text", "It is <|image|>.")]),
        (1, 0, "user", [part("text", "See "), part("image", ref="a.png", width=56, height=29), part("audio", ref="b.wav", seconds=2.0),
                        part("text", " and "), part("text", "this"), part("document", ref="c.pdf", pages=3), part("image")]),
        (2, 0, "user", None),
        (2, 1, None, [part(None, "odd"), part("video", "kind")]),
    ]
    made = chat_format.render(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{PART}>"))
    one, two = made.withColumn("turns", chat_format.read_back(F.col("formatted"))).orderBy("conv_id").collect()
    assert one.formatted == (
        "<|turn|>user<|says|>See <|image|><|audio|> and this<|document|><|image|><|end|>"
        "<|turn|>assistant<|says|>It is <\\|image|>.<|end|>"
    )
    assert [tuple(a) for a in one.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 25), ("document", "c.pdf", 2_400), ("image", None, 1)]
    assert one.attachment_tokens == 2_430
    kinds = [[(p.kind, p.text) for p in t.parts if p.text != ""] for t in one.turns]
    assert kinds == [[("text", "See "), ("image", None), ("audio", None), ("text", " and this"), ("document", None), ("image", None)],
                     [("text", "It is <|image|>.")]]
    assert [(t.role, [p.text for p in t.parts]) for t in two.turns] == [("user", [""]), ("", ["oddkind"])]
    assert two.attachments == [] and two.attachment_tokens == 0
