"""Replay a labelled trip history through the whole loop.

Every trip row is predicted when it starts, with the features known then, by
every registered model as it stood at the start of the trip's hour; a row's
label is learned only once the row has ended.  The result is the prediction log
a live deployment would have written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.functions.time import hour_start
from latelabel.learners.samples import feature_vector
from latelabel.operators.features import row_features, with_prior_hour_speed
from latelabel.plans import models
from latelabel.session import materialize

LOG_COLUMNS = ["trip_no", "model", "step_start", "prediction", "duration"]


def _trip_rows(trips: DataFrame) -> DataFrame:
    """Trip rows with a start, each with its own id (repeated rows stay distinct)."""
    started = trips.where(F.col("pickup_datetime").isNotNull())
    with_id = started.withColumn(
        "row_id", F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0")
    )
    # The id is assigned once and kept: later stages read the written rows.
    return materialize(with_id)


def trip_features(trips: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Each started trip row with its point-in-time features and its end, written once."""
    rows = _trip_rows(trips).select(
        "row_id",
        "trip_no",
        F.col("pickup_datetime").alias("pick_up_at"),
        "passenger_count",
        F.col("pickup_longitude").alias("pick_up_longitude"),
        F.col("pickup_latitude").alias("pick_up_latitude"),
        F.col("dropoff_longitude").alias("drop_off_longitude"),
        F.col("dropoff_latitude").alias("drop_off_latitude"),
        "duration",
    )
    feats = row_features(rows).withColumn(
        "drop_off_at",
        F.when(
            F.col("duration").isNotNull() & (F.col("duration") >= 0),
            F.timestamp_add("SECOND", F.col("duration"), F.col("pick_up_at")),
        ),
    )
    history = feats.where(
        F.col("drop_off_at").isNotNull()
        & F.col("l1_distance").isNotNull()
        & (F.col("duration") != 0)
    ).select(
        "pick_up_hour",
        "drop_off_at",
        F.try_divide(F.col("l1_distance"), F.col("duration").cast("double")).alias("speed"),
    )
    return materialize(with_prior_hour_speed(feats, history, bucket_seconds=bucket_seconds))


def replay(featured: DataFrame, specs: list[dict], families: dict | None = None) -> tuple[DataFrame, dict]:
    """Predictions of every model of ``specs`` for the rows of ``trip_features``, and the fitted models.

    Each spec has ``model``, ``family`` and ``params``; no model's predictions
    depend on which others take part.
    """
    learned = materialize(
        featured.where(F.col("drop_off_at").isNotNull()).select(
            F.col("row_id").alias("sample_id"),
            *feature_vector(),
            F.col("duration").cast("double").alias("label"),
            F.col("pick_up_at").alias("start_at"),
            F.col("drop_off_at").alias("end_at"),
        )
    )
    fitted = models.fit_all(
        {spec["model"]: (spec["family"], learned, spec["params"]) for spec in specs},
        families or models.REPLAY_FAMILIES,
    )
    step = hour_start(F.col("pick_up_at"))
    queries = featured.select(F.col("row_id").alias("query_id"), *feature_vector(), step.alias("cutoff"))
    rows = featured.select(F.col("row_id").alias("query_id"), "trip_no", "pick_up_at", step.alias("step_start"), "duration")
    return models.score(fitted, queries).join(rows, "query_id").select(*LOG_COLUMNS, "pick_up_at"), fitted


def backtest(trips: DataFrame, model_specs: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The prediction log: trip_no, model, step_start, prediction, duration."""
    log, _ = replay(trip_features(trips, bucket_seconds), models.registry(model_specs))
    return log.select(*LOG_COLUMNS)


def backtest_errors(log: DataFrame) -> DataFrame:
    """Mean absolute error per model and step of a prediction log."""
    known = log.where(F.col("duration").isNotNull())
    return known.groupBy("model", "step_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("prediction") - F.col("duration"))).alias("mae"),
    )
