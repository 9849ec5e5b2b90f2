"""Replay the inference loop over the topics in order of arrival.

Every trip is scored when its first pick-up record arrives, with the features
that could be computed then, by each model as it stood at the start of that
hour.  A model has then learned the trips whose pick-up and outcome had both
been received.  Hours need no separate run: who had learned what, and when, is
computed for the whole history at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.functions.features import FEATURE_NAMES
from latelabel.functions.time import hour_start, seconds_between
from latelabel.learners.samples import feature_vector
from latelabel.operators import events
from latelabel.plans import models
from latelabel.session import materialize
from latelabel.sources.models import append_versions
from latelabel.sources.topics import FEATURES_TYPE
from latelabel.streaming.features import stream_feature_rows


def served_trips(pick_ups: DataFrame, drop_offs: DataFrame) -> DataFrame:
    """Each trip with its features on arrival, its duration and when that was known, written once.

    The outcome is the drop-off time that was received first; without one, or
    without a pick-up time, ``duration`` and ``known_at`` are NULL.
    """
    first = materialize(events.first_seen(pick_ups))
    features = stream_feature_rows(first, first, drop_offs)
    ended = events.earliest_per_key(
        drop_offs.where(F.col("drop_off_at").isNotNull()), ["trip_id"], ["trip_id", "drop_off_at", "received_at"]
    ).withColumnRenamed("received_at", "outcome_at")
    rows = features.join(first.select("trip_id", "received_at"), "trip_id").join(ended, "trip_id", "left")
    duration = seconds_between(F.col("pick_up_at"), F.col("drop_off_at"))
    known = F.when(duration.isNotNull(), F.greatest("received_at", "outcome_at"))
    return materialize(rows.select(*features.columns, "received_at", duration.alias("duration"), known.alias("known_at")))


def serve_replay(
    pick_ups: DataFrame,
    drop_offs: DataFrame,
    model_specs: DataFrame,
    families: dict | None = None,
    model_table: str | None = None,
) -> DataFrame:
    """The prediction log: trip_id, model, step_start, n_seen, features, prediction.

    ``families`` adds model classes of the user's own to the known ones, by the
    family name that ``model_specs`` gives.  With ``model_table``, the versions
    that served are appended to the table at that path.
    """
    trips = served_trips(pick_ups, drop_offs)
    outcomes = materialize(
        trips.where(F.col("known_at").isNotNull()).select(
            F.col("trip_id").alias("sample_id"),
            *feature_vector(),
            F.col("duration").alias("label"),
            F.col("received_at").alias("start_at"),
            F.col("known_at").alias("end_at"),
        )
    )
    fitted = models.fit_all(
        {spec["model"]: (spec["family"], outcomes, spec["params"]) for spec in models.registry(model_specs)},
        models.REPLAY_FAMILIES | (families or {}),
    )
    if model_table:
        append_versions(models.all_versions(model_specs, fitted), model_table)
    step = hour_start(F.col("received_at"))
    scored = models.score(fitted, trips.select(F.col("trip_id").alias("query_id"), *feature_vector(), step.alias("cutoff")))
    # All models learn the same trips, so their versions have seen the same number.
    seen = next(iter(fitted.values())).versions.select("version", "n_seen")
    served = trips.select(
        F.col("trip_id").alias("query_id"),
        step.alias("step_start"),
        F.struct(*FEATURE_NAMES).cast(FEATURES_TYPE).alias("features"),
    )
    return scored.join(served, "query_id").join(seen, "version", "left").select(
        F.col("query_id").alias("trip_id"),
        "model",
        "step_start",
        F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
        "features",
        "prediction",
    )
