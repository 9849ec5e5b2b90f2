"""The numeric sample layout shared by all learners.

Columns: ``sample_id`` (string), ``x0`` .. ``x5`` (the six features as doubles,
NULL when unknown, in ``FEATURE_NAMES`` order), ``label`` (double), ``start_at``
(when the sample's trip began, i.e. when it is scored) and ``end_at`` (when its
label became known, i.e. when it may be learned).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelabel.functions.features import FEATURE_NAMES

X_COLS = [f"x{i}" for i in range(len(FEATURE_NAMES))]


def feature_vector(features: Column | None = None) -> list[Column]:
    """The six features of a feature struct, or of the row itself, as doubles ``x0`` .. ``x5``."""
    found = [F.col(name) if features is None else features[name] for name in FEATURE_NAMES]
    return [value.cast("double").alias(x) for value, x in zip(found, X_COLS)]


def from_training_samples(samples: DataFrame, model: str | None = None) -> DataFrame:
    """Logged-feature samples of one model (or all, keeping ``model``)."""
    rows = samples if model is None else samples.where(F.col("model") == model)
    keep = [] if model is not None else ["model"]
    return rows.select(
        *keep,
        F.col("trip_id").alias("sample_id"),
        *feature_vector(F.col("features")),
        F.col("duration").cast("double").alias("label"),
        F.col("pick_up_at").alias("start_at"),
        F.col("drop_off_at").alias("end_at"),
    )


def long_features(samples: DataFrame, keys: list[str]) -> DataFrame:
    """One row per sample and feature: ``keys``, ``feature``, ``feature_index``, ``x``."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), F.lit(i).alias("feature_index"), F.col(x).alias("x"))
            for i, (name, x) in enumerate(zip(FEATURE_NAMES, X_COLS))
        ]
    )
    return samples.select(*keys, F.inline(pairs))
