"""Exact token totals for every context limit, from one histogram of lengths."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.llm.prefix import sums_before
from latelabel.llm.store import written

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: White space by Unicode, in runs too long for the look-ahead of SPLIT.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def encoders(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """A function that counts a text's tokens.

    SPLIT takes a run of white space up to its last character if text follows,
    and whole at the end.  Long runs are cut there beforehand and merged as one
    piece each, which gives the same tokens without the look-ahead, whose depth
    grows with the run.
    """
    import tiktoken

    coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("blank", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def count(text: str) -> int:
        n, done = 0, 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            n += len(coder.encode_ordinary(text[done : run.start()])) + len(whole.encode_ordinary(text[run.start() : end]))
            done = end
        return n + len(coder.encode_ordinary(text[done:]))

    return count


def lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``length`` in tokens of every whole text; null has 0 tokens.

    ``vocabulary`` is a file of base64 tokens and ranks; the tasks get its
    content, not its path.
    """
    with open(vocabulary, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.read().splitlines()) if token}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoders(ranks)
        for batch in batches:
            n = [count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64())], names=["doc_id", "length"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, length long")


def histogram(counted: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context of that length holds.

    Returns length, n_docs, docs_at_least and tokens_at_least (documents of this
    length or more, and their tokens), truncated_total (tokens left if every
    document is cut to this length) and share_up_to (documents not longer, of
    all: a length is the q-quantile where this first reaches q).
    """
    rows = written(counted.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs")), "token-lengths")
    tokens = F.col("length") * F.col("n_docs")
    total = rows.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum(tokens), F.lit(0))).first()
    # Suffix sums are totals less the sums before; 1,024 neighbouring lengths to a cell.
    cells = rows.withColumn("cell", F.shiftright("length", 10))
    before = sums_before(cells, [], ["cell"], ["length"], {"docs_before": F.col("n_docs"), "tokens_before": tokens})
    at_least = F.lit(total[0]) - F.col("docs_before")
    return before.select(
        "length", "n_docs", at_least.alias("docs_at_least"), (F.lit(total[1]) - F.col("tokens_before")).alias("tokens_at_least"),
        (F.col("tokens_before") + F.col("length") * at_least).alias("truncated_total"),
        ((F.col("docs_before") + F.col("n_docs")) / max(total[0], 1)).alias("share_up_to"),
    )


def truncated_totals(lengths_histogram: DataFrame, limits: Sequence[int]) -> dict[int, int]:
    """Tokens left under each context limit, occurring as a length or not."""
    sums = [F.coalesce(F.sum(F.least("length", F.lit(limit)) * F.col("n_docs")), F.lit(0)) for limit in limits]
    return dict(zip(limits, lengths_histogram.agg(*sums).first())) if limits else {}
