"""Labels: completed trips and the log-and-wait join of predictions to outcomes.

A prediction is logged with the exact features it was made from; when the trip
ends, those logged features are joined to the observed duration.  Training on
logged rather than recomputed features keeps training and serving consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.functions.features import FEATURE_NAMES, l1_distance, pick_up_hour
from latelabel.functions.time import seconds_between
from latelabel.operators.events import earliest_drop_offs, earliest_per_key

COMPLETED_COLUMNS = [
    "trip_id",
    "received_at",
    "drop_off_at",
    "pick_up_at",
    "pick_up_hour",
    "l1_distance",
    "duration",
]


def completed_trips(
    drop_offs: DataFrame, pick_ups: DataFrame, keep_orphans: bool = True
) -> DataFrame:
    """Every drop-off row joined to every pick-up row of its trip.

    Repeats multiply, as in a plain join.  With ``keep_orphans`` a drop-off
    without a pick-up stays, with NULL pick-up columns and duration.
    """
    starts = pick_ups.select(
        "trip_id",
        "pick_up_at",
        pick_up_hour(F.col("pick_up_at")).alias("pick_up_hour"),
        l1_distance(
            F.col("pick_up_longitude"),
            F.col("pick_up_latitude"),
            F.col("drop_off_longitude"),
            F.col("drop_off_latitude"),
        ).alias("l1_distance"),
    )
    ends = drop_offs.select("trip_id", "received_at", "drop_off_at")
    joined = ends.join(starts, "trip_id", "left" if keep_orphans else "inner")
    return joined.select(
        *COMPLETED_COLUMNS[:-1],
        seconds_between(F.col("pick_up_at"), F.col("drop_off_at")).alias("duration"),
    )


def learning_queue(predictions: DataFrame, completed: DataFrame) -> DataFrame:
    """Logged predictions joined to their trip's outcome (inner, repeats multiply)."""
    return predictions.select("trip_id", "model", "features").join(
        completed.select("trip_id", "duration"), "trip_id", "inner"
    )


def prediction_errors(predictions: DataFrame, completed: DataFrame) -> DataFrame:
    """Absolute error of every logged prediction against the observed duration."""
    joined = predictions.select("trip_id", "model", "prediction").join(
        completed.select("trip_id", "duration", "drop_off_at", "pick_up_hour"), "trip_id", "inner"
    )
    return joined.select(
        "trip_id",
        "model",
        "prediction",
        "duration",
        "drop_off_at",
        "pick_up_hour",
        F.abs(F.col("prediction") - F.col("duration")).alias("abs_error"),
    )


SAMPLE_COLUMNS = [
    "trip_id",
    "model",
    "features",
    "prediction",
    "predicted_at",
    "pick_up_at",
    "drop_off_at",
    "duration",
]


def training_samples(
    first_seen_pick_ups: DataFrame,
    drop_offs: DataFrame,
    predictions: DataFrame,
    with_drop_off_received_at: bool = False,
) -> DataFrame:
    """One labelled sample per trip and model, duplicates and unknown labels removed.

    The features and prediction are the pair's earliest logged ones; the label
    comes from the first-seen pick-up and the earliest timed drop-off.
    """
    first_logged = earliest_per_key(
        predictions,
        ["trip_id", "model"],
        ["trip_id", "model", "features", "prediction", "received_at"],
    ).withColumnRenamed("received_at", "predicted_at")
    ends = earliest_drop_offs(drop_offs)
    starts = first_seen_pick_ups.select("trip_id", "pick_up_at")
    outcome = starts.join(ends, "trip_id", "inner").withColumn(
        "duration", seconds_between(F.col("pick_up_at"), F.col("drop_off_at"))
    ).where(F.col("duration").isNotNull())
    samples = first_logged.join(outcome, "trip_id", "inner")
    extra = ["drop_off_received_at"] if with_drop_off_received_at else []
    return samples.select(*SAMPLE_COLUMNS, *extra)


def label_wait(samples_with_receipt: DataFrame) -> DataFrame:
    """Per model: how long logged predictions waited for the drop-off record."""
    wait = seconds_between(F.col("predicted_at"), F.col("drop_off_received_at"))
    return (
        samples_with_receipt.withColumn("_wait", wait)
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("_wait").alias("mean_wait"),
            F.max("_wait").alias("max_wait"),
            F.count(F.when(F.col("_wait") < 0, 1)).alias("after_outcome"),
        )
    )


def logged_vs_point_in_time(samples: DataFrame, point_in_time: DataFrame) -> DataFrame:
    """Per model and feature: how often the logged value differs from the recomputed one."""
    def numeric(col):
        return col.cast("double")

    pit = point_in_time.select(
        "trip_id", *[F.col(n).alias(f"_pit_{n}") for n in FEATURE_NAMES]
    )
    joined = samples.select("trip_id", "model", "features").join(pit, "trip_id", "inner")
    pairs = F.array(
        *[
            F.struct(
                F.lit(n).alias("feature"),
                numeric(F.col(f"features.{n}")).alias("a"),
                numeric(F.col(f"_pit_{n}")).alias("b"),
            )
            for n in FEATURE_NAMES
        ]
    )
    long = joined.select("model", F.inline(pairs))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    one_null = F.col("a").isNull() != F.col("b").isNull()
    tolerance = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(F.col("b")))
    differs = one_null | (both & (F.abs(F.col("a") - F.col("b")) > tolerance))
    return long.groupBy("model", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(differs, 1)).alias("differing"),
        F.avg(F.when(both, F.abs(F.col("a") - F.col("b")))).alias("mean_abs_diff"),
    )

