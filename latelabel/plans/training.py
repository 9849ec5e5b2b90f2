"""Training jobs: scaler statistics, linear steps, nearest neighbours, trees.

Samples come from the log-and-wait join (``training_samples``): each trains
only the model named in its row, with the features that were logged for it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.functions.time import hour_start
from latelabel.learners import knn, linear, scaler, tree_history
from latelabel.learners.samples import X_COLS, from_training_samples
from latelabel.session import materialize
from latelabel.sources.tables import Tables

LINEAR = "linear-regression"
TREE = "decision-tree"
KNN = "nearest-neighbors"


def model_params(t: Tables) -> dict[str, dict]:
    """Registry settings by model name; the registry is a handful of rows."""
    return {r["model"]: json.loads(r["params"]) for r in t.model_specs.collect()}


def samples_of(t: Tables, model: str | None = None) -> DataFrame:
    from latelabel.plans.reports import training_samples_of

    return from_training_samples(training_samples_of(t), model)


def scaler_state(t: Tables) -> DataFrame:
    out = scaler.scaler_state(samples_of(t))
    return out.select("model", "feature", "n", "mean", "variance")


def scaler_states_by_step(t: Tables) -> DataFrame:
    out = scaler.scaler_states_by_step(samples_of(t))
    return out.select("model", "feature", "step_end", "n", "mean", "variance")


def linear_model_steps(t: Tables) -> DataFrame:
    lr = float(model_params(t).get(LINEAR, {}).get("lr", 0.05))
    return linear.linear_model_steps(samples_of(t, LINEAR), lr)


def knn_predictions(t: Tables) -> DataFrame:
    params = model_params(t).get(KNN, {})
    # Queries and candidates are the same samples: build them once.
    samples = materialize(samples_of(t, KNN))
    queries = samples.select(
        F.col("sample_id").alias("query_id"), *X_COLS, F.col("start_at").alias("cutoff")
    )
    out = knn.knn_predict(
        queries, samples, k=int(params.get("k", 5)), window=int(params.get("window", 1000))
    )
    return out.select(F.col("query_id").alias("trip_id"), "prediction", "neighbors")


def tree_params(t: Tables) -> dict:
    p = model_params(t).get(TREE, {})
    return {
        "max_depth": int(p.get("max_depth", 20)),
        "grace_period": int(p.get("grace_period", 200)),
        "delta": float(p.get("delta", 1e-7)),
    }


def adaptive_tree(t: Tables) -> DataFrame:
    """Tree prediction of each labelled trip before it is learned, with tree depth."""
    samples = materialize(samples_of(t, TREE))
    history = tree_history.learn(samples, **tree_params(t))
    queries = samples.select(
        F.col("sample_id").alias("query_id"), *X_COLS, hour_start(F.col("start_at")).alias("cutoff")
    )
    return tree_history.predict(history, queries).select(
        F.col("query_id").alias("trip_id"), "prediction", "tree_depth"
    )
