"""Quality rules as a short-circuit cascade.

Each rule looks at whole texts and rejects some.  On a sample, every rule's
time and rejections are measured; rules then run in the order of rejections per
second, each only on the texts that all earlier ones passed.  The order changes
the time taken and the rule that is named for a rejection, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.llm import text_statistics as stats
from latelabel.llm.words import Words, pieces, words_of


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a column of texts and their words; true where a text fails."""

    name: str
    rejects: Callable[[pa.Array, Words], np.ndarray]


def _symbols(texts: pa.Array, words: Words) -> np.ndarray:
    return stats.symbols(words) > 0.1 * words.counts


def _shouting(texts: pa.Array, words: Words) -> np.ndarray:
    return stats.upper_share(words) > 0.5


def _wordless(texts: pa.Array, words: Words) -> np.ndarray:
    return stats.words_with_letters(words) < 0.7 * words.counts


def _same_lines(texts: pa.Array, words: Words) -> np.ndarray:
    n, repeated = stats.lines(texts, words)
    return repeated > 0.3 * n


def _long_words(texts: pa.Array, words: Words) -> np.ndarray:
    return stats.word_characters(words) > 40 * words.counts


RULES = (
    Rule("symbols instead of text", _symbols),
    Rule("mostly capitals", _shouting),
    Rule("words without letters", _wordless),
    Rule("repeated lines", _same_lines),
    Rule("words too long", _long_words),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000) -> list[Rule]:
    """Rules by measured rejections per second on about ``sample_rows`` documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in pieces(batches, "text"):
            texts = batch.column("text")
            words = words_of(texts)
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[i] += np.count_nonzero(rule.rejects(texts, words))
                seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(rules))), pa.array(seconds), pa.array(rejected)], names=["rule", "seconds", "rejected"]
        )

    share = min(1.0, sample_rows / max(docs.count(), 1))
    measured = docs.select("text").sample(share, seed=7).mapInArrow(measure, "rule long, seconds double, rejected long")
    gain = {r.rule: r.rejected / max(r.seconds, 1e-9)
            for r in measured.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i))]


def _first_failed(texts: pa.Array, words: Words, rules: Sequence[Rule], open_: np.ndarray) -> np.ndarray:
    """Index of the first rule that rejects each text, -1 if none does or it isn't ``open_``."""
    failed, left = np.full(len(texts), -1), np.flatnonzero(open_)
    for i, rule in enumerate(rules):
        if not len(left):
            break
        if len(left) < len(texts):
            texts = texts.take(pa.array(left if i == 0 else np.flatnonzero(passed)))
            words = words_of(texts)
        passed = ~rule.rejects(texts, words)
        failed[left[~passed]] = i
        left = left[passed]
    return failed


def judge(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Base statistics and the cascade's verdict on every document.

    ``docs`` has ``doc_id`` and ``text``.  Returns doc_id, n_words, word_chars
    (code points in words), n_symbols, n_dup_lines (lines equal to an earlier
    one), n_repeat_words (words in runs of five that occur twice), base_failed
    (fewer than ten words, or over a fifth of them repeated), failed_rule (null
    if none) and kept.  Null texts hold no words and fail.
    """
    ordered = order_rules(docs) if rules is None else list(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([rule.name for rule in ordered], pa.string())
        for batch in pieces(batches, "text"):
            texts = batch.column("text")
            words = words_of(texts)
            repeated = stats.repeated_words(words)
            base_failed = (words.counts < 10) | (100 * repeated > 20 * words.counts)
            failed = _first_failed(texts, words, ordered, ~base_failed)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(words.counts), pa.array(stats.word_characters(words)),
                    pa.array(stats.symbols(words)), pa.array(stats.lines(texts, words)[1]), pa.array(repeated),
                    pa.array(base_failed), names.take(pa.array(failed, mask=failed < 0)),
                    pa.array(~base_failed & (failed < 0)),
                ],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "failed_rule", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, failed_rule string, kept boolean",
    )
