"""Toxicity from document labels alone, by multiple-instance learning.

A document is a bag of sentences, and it is toxic if at least one of them is.
Labels exist for documents only, so the sentence model is trained through a
noisy-or: ``1 - P(doc) = (1 - leak) * product(1 - P(sentence))``.  A sentence's
probability is a logistic function of the telling words in it; a sentence with
none of them is harmless.  The trained model then also points out which
sentences made a document toxic.

The model is fitted on at most ``max_documents`` labelled documents, those with
the smallest hashes of their ids; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelabel.llm.store import written
from latelabel.llm.words import Words, pieces, words_of

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
SENTENCE_ENDS = b".!?\n"


@dataclass(frozen=True)
class SentenceModel:
    """Weights of the telling words (by word hash), the bias and the leak."""

    word: np.ndarray
    weight: np.ndarray
    bias: float
    leak: float


@dataclass
class Evidence:
    """Sentences with telling words: owning text, logit, first and last byte."""

    text: np.ndarray
    logit: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def _sentence_of_word(words: Words) -> np.ndarray:
    """A number that changes where a sentence or a text ends."""
    ends = np.isin(words.data, np.frombuffer(SENTENCE_ENDS, np.uint8))
    before = np.concatenate([[0], np.cumsum(ends)])
    return before[words.start] + words.text_of_word


def _evidence(words: Words, model: SentenceModel) -> Evidence:
    sentence = _sentence_of_word(words)
    place = np.searchsorted(model.word, words.code)
    place[place == len(model.word)] = 0
    telling = np.flatnonzero(model.word[place] == words.code) if len(model.word) else np.empty(0, int)
    number, first, inverse = np.unique(sentence[telling], return_index=True, return_inverse=True)
    logit = model.bias + np.bincount(inverse, model.weight[place[telling]], len(number))
    begin = words.start[np.searchsorted(sentence, number)]
    end = words.end[np.searchsorted(sentence, number, "right") - 1]
    return Evidence(words.text_of_word[telling[first]], logit, begin, end)


def _scores(words: Words, model: SentenceModel) -> np.ndarray:
    found = _evidence(words, model)
    harm = np.bincount(found.text, np.logaddexp(0, found.logit), len(words.counts))
    return -np.expm1(-model.leak - harm)


def _read(batch: pa.RecordBatch) -> Words:
    return words_of(batch.column("text"), SEPARATORS, fold_case=True)


def _telling_words(sample: DataFrame, most: int, least_documents: int) -> np.ndarray:
    """Words whose odds of a toxic document are over twice the sample's, by the likelihood ratio."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = _read(batch)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[words.text_of_word]
            order = np.lexsort((words.code, words.text_of_word))
            code, text, toxic = words.code[order], words.text_of_word[order], toxic[order]
            new = np.ones(len(code), bool)
            new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
            # One row per word of the piece, not one per document, goes to the shuffle.
            code, inverse = np.unique(code[new], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(code.view(np.int64)),
                    pa.array(np.bincount(inverse, toxic[new], len(code)).astype(np.int64)),
                    pa.array(np.bincount(inverse, minlength=len(code)).astype(np.int64)),
                ],
                names=["word", "n_toxic", "n"],
            )

    total = sample.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    rate = (total[0] or 0) / max(total[1], 1)
    if not 0 < rate < 1:
        return np.empty(0, np.uint64)
    a, n = F.col("n_toxic"), F.col("n")
    surprise = a * F.log(a / (n * rate)) + F.when(n > a, (n - a) * F.log((n - a) / (n * (1 - rate)))).otherwise(0.0)
    counted = (
        sample.mapInArrow(distinct, "word long, n_toxic long, n long")
        .groupBy("word")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
        .where((a >= least_documents) & (a * (1 - rate) > 2 * rate * (n - a)))
        .orderBy(surprise.desc(), "word")
        .limit(most)
    )
    return np.sort(np.array([r.word for r in counted.select("word").collect()], np.int64).view(np.uint64))


def _fit(label: np.ndarray, bag: np.ndarray, bags: np.ndarray, row: np.ndarray, column: np.ndarray,
         n_words: int, steps: int = 400, ridge: float = 1e-3) -> tuple[np.ndarray, float, float]:
    """Maximum likelihood of the leaky noisy-or by Adam.

    ``bag`` is the document of each sentence, (``row``, ``column``) the telling
    words of each sentence, ``bags`` the sentences in all.
    """
    rate = float(np.clip(label.mean(), 1e-4, 0.5))
    theta = np.zeros(n_words + 2)
    theta[-2], theta[-1] = -1.0, np.log(rate * 0.1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logit = theta[-2] + np.bincount(row, theta[column], len(bags))
        leak = np.exp(theta[-1])
        harm = leak + np.bincount(bag, np.logaddexp(0, logit), len(label))
        # d(-log likelihood) / d(harm): 1 for clean documents, -1 / (e^harm - 1) for toxic ones.
        slope = np.where(label > 0, -1 / np.expm1(np.clip(harm, 1e-9, 500)), 1.0) / len(label)
        by_sentence = slope[bag] * np.exp(-np.logaddexp(0, -logit))
        gradient = np.concatenate([
            np.bincount(column, by_sentence[row], n_words) + ridge * theta[:-2] / len(label),
            [by_sentence.sum(), slope.sum() * leak],
        ])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-10)
    return theta[:-2], float(theta[-2]), float(np.exp(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, max_documents: int = 40_000,
          max_words: int = 4_096, least_documents: int = 3) -> SentenceModel:
    """Fit the sentence model on the labelled documents that ``learn_from`` admits.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0/1; null labels are ignored).  ``learn_from`` is a condition on
    the labels.  Without labels of both kinds every document scores near 0.
    """
    chosen = (
        labels.where(learn_from & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample")
    telling = _telling_words(sample, max_words, least_documents)
    plain = SentenceModel(telling, np.zeros(len(telling)), 0.0, 0.0)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = _read(batch)
            place = np.searchsorted(plain.word, words.code)
            place[place == len(plain.word)] = 0
            at = np.flatnonzero(plain.word[place] == words.code) if len(plain.word) else np.empty(0, int)
            cuts = np.searchsorted(at, words.first)
            sentence = _sentence_of_word(words)[at]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic"),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(sentence, pa.int64())),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(place[at], pa.int64())),
                ],
                names=["toxic", "sentence", "word"],
            )

    if not len(telling):
        return plain
    # Bounded by max_documents; only telling words travel.
    rows = sample.mapInArrow(bags, "toxic long, sentence array<long>, word array<long>").toPandas()
    sizes = rows["word"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), sizes)
    sentence = np.concatenate([*rows["sentence"], []]).astype(np.int64)
    column = np.concatenate([*rows["word"], []]).astype(np.int64)
    pair, row = np.unique(np.stack([owner, sentence], axis=1), axis=0, return_inverse=True)
    weight, bias, leak = _fit(rows["toxic"].to_numpy(float), pair[:, 0], pair, row.ravel(), column, len(telling))
    return SentenceModel(telling, weight, bias, leak)


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts hold no evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_scores(_read(batch), model))], names=["doc_id", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield batch.filter(pa.array(_scores(_read(batch), model) < threshold))

    return docs.mapInArrow(run, docs.schema)


def offending_sentences(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``sentence`` and its ``probability`` for sentences at or above ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = _read(batch)
            found = _evidence(words, model)
            chance = np.exp(-np.logaddexp(0, -found.logit))
            at = np.flatnonzero(chance >= threshold)
            text = [words.data[found.begin[i] : found.end[i]].tobytes().decode("utf-8", "replace") for i in at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found.text[at])), pa.array(text, pa.string()), pa.array(chance[at])],
                names=["doc_id", "sentence", "probability"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, sentence string, probability double")
