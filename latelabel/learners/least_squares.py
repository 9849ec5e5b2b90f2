"""Linear regression solved anew every hour from all samples learned so far.

The squared error of all samples is fixed by two sums, G = sum(u u^T) and
b = sum(u * y).  Executors compute both per hour in one aggregation; the driver
adds them up along the hours and solves for the weights, so the data is scanned
once however many hours there are.  Unlike a gradient step, the solution
depends neither on a rate nor on the order of the samples.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelabel.functions.time import hour_end

#: A longer trip, in degrees, has a coordinate of 0 at one end: its distance is unknown.
FAR = 1.0
#: Speeds in degrees per second count up to this one, about 100 metres a second.
FAST = 0.001
#: Passenger counts count up to this one.
FULL = 10.0
#: Added to the scaled diagonal, so that features constant so far get no weight.
RIDGE = 1e-6


def terms() -> list[Column]:
    """The regression's inputs from ``x0`` .. ``x5``: bounded, and 0 where unknown."""
    x = [F.coalesce(F.nanvl(F.col(f"x{i}"), F.lit(None)), F.lit(0.0)) for i in range(6)]
    far = x[2] > FAR
    return [
        F.lit(1.0),
        F.greatest(F.least(x[0], F.lit(FULL)), F.lit(0.0)),
        x[1],
        F.when(far, 0.0).otherwise(x[2]),
        far.cast("double"),
        F.greatest(F.least(x[3], F.lit(FAST)), F.lit(-FAST)),
        x[4],
        x[5],
    ]


def solve(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Weights with the least squared error, each term scaled to the same size first."""
    size = np.sqrt(np.diag(gram))
    size[size == 0] = 1.0
    scaled = gram / np.outer(size, size) + RIDGE * np.eye(len(size))
    return np.linalg.solve(scaled, moments / size) / size


def least_squares_steps(samples: DataFrame) -> DataFrame:
    """Weights after each hour with samples: step_end, weights (in the order of ``terms``)."""
    u = terms()
    pairs = [(i, j) for i in range(len(u)) for j in range(i, len(u))]
    rows = (
        samples.select(F.unix_micros(hour_end(F.col("end_at"))).alias("step_end"), "label",
                       *[t.alias(f"u{i}") for i, t in enumerate(u)])
        .groupBy("step_end")
        .agg(
            F.array(*[F.sum(F.col(f"u{i}") * F.col(f"u{j}")) for i, j in pairs]).alias("gram"),
            F.array(*[F.sum(F.col(f"u{i}") * F.col("label")) for i in range(len(u))]).alias("moments"),
        )
        .orderBy("step_end")
        .collect()  # one small row per hour with samples
    )
    gram, moments, out = np.zeros((len(u), len(u))), np.zeros(len(u)), []
    for row in rows:
        for (i, j), value in zip(pairs, row["gram"]):
            gram[i, j] += value
            gram[j, i] = gram[i, j]
        moments += row["moments"]
        out.append((row["step_end"], solve(gram, moments).tolist()))
    steps = samples.sparkSession.createDataFrame(out, "step_end bigint, weights array<double>")
    return steps.withColumn("step_end", F.timestamp_micros("step_end"))
