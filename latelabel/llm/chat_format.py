"""Chats as one training string each, with a loss mask and their attachments.

A message is plain text or a list of typed parts.  A visitor turns every part
into text: text is escaped, and an image, a piece of audio or a document leaves
a placeholder where it stood and a record of what belongs there and how many
tokens it will take.  Control marks inside texts are escaped by one backslash
after their first character (``<|end|>`` becomes ``<\\|end|>``, which becomes
``<\\\\|end|>``), so everything can be read back as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Marks that take a part's place in the text.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: What follows ``<`` or ``[`` in control marks, ours and those that other chat templates use.
ANGLE = r"\|\w+\|>|/?s>|unk>|pad>|/?SYS>>"
SQUARE = r"/?INST\]"

#: A message's content part; sizes are read for the kinds that have them.
PART = "struct<kind:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>"


def escape(text: Column) -> Column:
    """``text`` without control marks; see ``unescape``."""
    return F.regexp_replace(text, rf"<(?=\\*(?:{ANGLE}))|\[(?=\\*(?:{SQUARE}))", r"$0\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"(?<=<)\\(?=\\*(?:{ANGLE}))|(?<=\[)\\(?=\\*(?:{SQUARE}))", "")


@dataclass(frozen=True)
class PartVisitor:
    """Columns for one content part: its text in the chat and its attachment, null for text.

    Every kind has a method that gives its token count; at least one token is
    counted.  A part of another kind, or of none, counts as text.
    """

    patch_pixels: int = 28
    audio_tokens_a_second: float = 12.5
    tokens_a_page: int = 800

    def image(self, part: Column) -> Column:
        side = lambda pixels: F.ceil(F.greatest(pixels, F.lit(1)) / self.patch_pixels)
        return side(part["width"]) * side(part["height"])

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.audio_tokens_a_second)

    def document(self, part: Column) -> Column:
        return part["pages"].cast("long") * self.tokens_a_page

    def visit(self, part: Column) -> Column:
        text, tokens = escape(F.coalesce(part["text"], F.lit(""))), F.lit(None).cast("long")
        for kind, mark in PLACEHOLDERS.items():
            here = part["kind"] == kind
            text = F.when(here, F.lit(mark)).otherwise(text)
            count = F.coalesce(getattr(self, kind)(part).cast("long"), F.lit(1))
            tokens = F.when(here, F.greatest(count, F.lit(1))).otherwise(tokens)
        attachment = F.when(tokens.isNotNull(), F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens")))
        return F.struct(text.alias("text"), attachment.alias("attachment"))


def as_parts(text: Column) -> Column:
    """A plain text as a list of one text part."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"),
    ))


def render(messages: DataFrame, learned_role: str = "assistant", visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """One row per ``conv_id``: the chat as text, what to learn of it, and what belongs in it.

    ``messages`` has conv_id, turn, role and either ``parts`` (an array of PART)
    or ``text``.  Messages lie in the order of ``turn``; equal turns, repeated
    rows included, are all kept, ordered by role and content, and those without a
    turn come first.  A null role, text or list is empty.  Returns conv_id,
    segments (``text`` and whether it is under the loss mask: the content of
    every message of ``learned_role``), formatted (the segments' texts joined),
    attachments (kind, ref and tokens, in the order of their placeholders) and
    attachment_tokens.  A conversation is one example and so one row.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>")) if "parts" in messages.columns else as_parts(F.col("text"))
    seen = F.transform(parts, visitor.visit)
    turns = messages.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.array_join(F.transform(seen, lambda p: p["text"]), "").alias("text"),
            F.filter(F.transform(seen, lambda p: p["attachment"]), lambda a: a.isNotNull()).alias("attachments"),
        ).alias("message"),
    )
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    segments = F.flatten(F.transform("messages", lambda m: F.array(
        segment(F.concat(F.lit(TURN), escape(m["role"]), F.lit(SAYS)), F.lit(False)),
        segment(m["text"], m["role"] == learned_role),
        segment(F.lit(END), F.lit(False)),
    )))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .select("conv_id", segments.alias("segments"), F.flatten(F.transform("messages", lambda m: m["attachments"])).alias("attachments"))
        .select(
            "conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "attachments",
            F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
        )
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted chat: ``role`` and ``parts``, each a ``kind`` and its ``text``.

    Neighbouring text parts come back as one; the n-th placeholder of a chat is
    its n-th attachment.
    """
    marks = "|".join(rf"<\|{kind}\|>" for kind in PLACEHOLDERS)
    kinds = F.create_map(*(F.lit(x) for kind, mark in PLACEHOLDERS.items() for x in (mark, kind)))

    def part(piece: Column) -> Column:
        kind = F.try_element_at(kinds, piece)
        return F.struct(F.coalesce(kind, F.lit("text")).alias("kind"), F.when(kind.isNull(), unescape(piece)).alias("text"))

    def turn(said: Column) -> Column:
        halves = F.split(said, F.lit(r"<\|says\|>"))
        pieces = F.split(F.regexp_replace(F.get(halves, F.lit(1)), r"<\|end\|>\z", ""), F.lit(f"(?={marks})|(?<={marks})"))
        return F.struct(unescape(F.get(halves, F.lit(0))).alias("role"), F.transform(pieces, part).alias("parts"))

    said = F.split(formatted, F.lit(r"<\|turn\|>"))
    return F.transform(F.slice(said, F.lit(2), F.size(said)), turn)


def digests(chats: DataFrame) -> DataFrame:
    """Digests of rendered chats, all of them read back from the output.

    conv_id, n_turns, turns_sha256 (role and text of every turn, each ended by a
    line feed), loss_chars and loss_sha256 (text under the loss mask, unescaped)
    and formatted_chars; lengths are in code points.
    """
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    text = lambda turn: F.array_join(F.transform(turn["parts"], lambda p: F.coalesce(p["text"], F.lit(""))), "")
    learned = F.filter("segments", lambda s: s["learned"])
    return chats.select(
        "conv_id", "formatted", read_back(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "").alias("loss"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), text(t), F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
