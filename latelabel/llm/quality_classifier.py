"""Document quality from text statistics: a kernel ridge model, calibrated.

Random Fourier features turn a Gaussian kernel over standardized statistics
into a linear model.  Its normal equations are summed within partitions, then
over them, so all labelled documents take part whatever their number.  Isotonic
regression then maps the model's output to the share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelabel.llm import text_statistics as stats
from latelabel.llm.store import written
from latelabel.llm.words import pieces, words_of

#: Raw outputs are counted in this many bins between -1 and 2 before calibration.
BINS = 3_000


@dataclass(frozen=True)
class QualityModel:
    """Standardization, random waves, ridge weights and the calibration curve."""

    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: np.ndarray


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics per text; texts without words get zeros and ones like any other."""
    words = words_of(texts)
    n = np.maximum(words.counts, 1)
    size = np.maximum(np.diff(words.offsets), 1)
    n_lines, repeated_lines = stats.lines(texts, words)
    marks = lambda chars: stats.per_text(words.offsets, np.isin(words.data, np.frombuffer(chars, np.uint8)))
    columns = [
        np.log1p(words.counts),
        np.log1p(stats.word_characters(words) / n),
        np.log1p(n / np.maximum(n_lines, 1)),
        np.minimum(stats.symbols(words) / n, 3),
        stats.upper_share(words),
        1 - stats.words_with_letters(words) / n,
        np.minimum(marks(b"!?") / n, 3),
        np.minimum(marks(b".,;:") / n, 3),
        marks(b"0123456789") / size,
        repeated_lines / np.maximum(n_lines, 1),
        stats.repeated_words(words) / n,
    ]
    return np.stack(columns, axis=1)


def _waves(rows: np.ndarray, model: QualityModel) -> np.ndarray:
    standard = np.clip((rows - model.center) / model.scale, -8, 8)
    cosines = np.cos(standard @ model.waves + model.phases) * np.sqrt(2 / len(model.phases))
    return np.hstack([cosines, np.ones((len(rows), 1))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("statistics").flatten().to_numpy()
    return values.reshape(batch.num_rows, -1)


def described(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = statistics(batch.column("text"))
            cuts = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(cuts, pa.array(found.ravel()))], names=["doc_id", "statistics"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, statistics array<double>")


def _summed_equations(known: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """``Z'Z`` and ``Z'y`` over all labelled rows; rows of the matrix are added up in parallel."""
    size = len(model.phases) + 1

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            waves = _waves(_matrix(batch), model)
            total += waves.T @ np.column_stack([waves, batch.column("label").to_numpy()])
        cuts = pa.array(np.arange(size + 1) * (size + 1), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), pa.ListArray.from_arrays(cuts, pa.array(total.ravel()))], names=["row", "sums"]
        )

    def over(table: pa.Table) -> pa.Table:
        sums = table.column("sums").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(axis=0)
        return pa.table({"row": table.column("row")[:1], "sums": pa.array([sums])})

    schema = "row long, sums array<double>"
    rows = known.mapInArrow(within, schema).groupBy("row").applyInArrow(over, schema).orderBy("row").collect()
    total = np.array([r.sums for r in rows]) if rows else np.zeros((size, size + 1))
    return total[:, :-1], total[:, -1]


def _bin(raw: np.ndarray) -> np.ndarray:
    return np.clip(((raw + 1) / 3 * BINS).astype(np.int64), 0, BINS - 1)


def isotonic(good: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The closest non-decreasing shares to ``good / n``, weighted by ``n``, by pooling neighbours."""
    pools: list[list[float]] = []
    for g, m in zip(good, n):
        pools.append([g, m, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([g / m for g, m, _ in pools], [int(k) for _, _, k in pools])


def _calibrated(known: DataFrame, model: QualityModel) -> np.ndarray:
    """Share of good documents for each bin of raw outputs, between known bins by interpolation."""

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _bin(_waves(_matrix(batch), model) @ model.weights)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column("label")], names=["bin", "label"])

    counted = (
        known.mapInArrow(binned, "bin long, label double")
        .groupBy("bin").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    )
    at = np.array([r.bin for r in counted])
    share = isotonic(np.array([r.good for r in counted]), np.array([float(r.n) for r in counted]))
    return np.interp(np.arange(BINS), at, share)


def train(features: DataFrame, labels: DataFrame, learn_from: Column, n_waves: int = 192, width: float = 3.0,
          ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit on all labelled documents that ``learn_from``, a condition on labels, admits.

    ``features`` comes from :func:`described`, ``labels`` has doc_id and
    quality (0/1, null ignored).  Without labels every score is 0.5.
    """
    known = written(
        labels.where(learn_from & F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .join(features, "doc_id"),
        "quality-known",
    )
    n = len(statistics(pa.array([""]))[0])
    moments = known.agg(
        F.count(F.lit(1)),
        *(f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(n)),
    ).first()
    random = np.random.default_rng(seed)
    waves, phases = random.normal(size=(n, n_waves)) / width, random.uniform(0, 2 * np.pi, n_waves)
    if not moments[0]:
        return QualityModel(np.zeros(n), np.ones(n), waves, phases, np.zeros(n_waves + 1), np.full(BINS, 0.5))
    center, scale = np.array(moments[1 : n + 1], float), np.array(moments[n + 1 :], float)
    model = QualityModel(center, np.maximum(scale, 1e-3), waves, phases, np.zeros(n_waves + 1), np.zeros(BINS))
    left, right = _summed_equations(known, model)
    weights = np.linalg.solve(left + ridge * moments[0] / n_waves * np.eye(len(left)), right)
    model = QualityModel(center, model.scale, waves, phases, weights, model.curve)
    return QualityModel(center, model.scale, waves, phases, weights, _calibrated(known, model))


def score(features: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``: the expected share of good documents among those alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _waves(_matrix(batch), model) @ model.weights if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.curve[_bin(raw)])], names=["doc_id", "score"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(run, f"doc_id {kind}, score double")
