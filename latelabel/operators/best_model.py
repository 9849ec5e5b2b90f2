"""Choosing between models by how well each had done when a trip arrived.

The choice uses only outcomes received before the trip's pick-up record, so a
replay serves what a live deployment would have served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.operators.asof import prior_sum_count
from latelabel.operators.events import earliest_per_key

#: Errors this close to the lowest, relative to it, count as equal to it.
TIE = 1e-9


def best_model(first_seen_pick_ups: DataFrame, predictions: DataFrame, samples: DataFrame) -> DataFrame:
    """Per trip, the prediction of the model with the lowest mean absolute error so far.

    ``samples`` are training samples with ``drop_off_received_at``.  An outcome
    counts once its pick-up, prediction and drop-off have all been received.
    Models without outcomes (NULL ``error_to_date``) come last; ties go to the
    first name.  Trips that no model gave a prediction for are left out.
    """
    arrivals = first_seen_pick_ups.select("trip_id", F.col("received_at").alias("arrived_at"))
    logged = earliest_per_key(predictions, ["trip_id", "model"], ["trip_id", "model", "prediction"])
    candidates = logged.where(F.col("prediction").isNotNull()).join(arrivals, "trip_id")
    outcomes = samples.join(arrivals, "trip_id").select(
        "model",
        F.greatest("arrived_at", "predicted_at", "drop_off_received_at").alias("known_at"),
        F.abs(F.col("prediction") - F.col("duration")).alias("error"),
    )
    judged = prior_sum_count(candidates, outcomes, "model", "arrived_at", "known_at", "error").select(
        "trip_id", "model", "prediction", F.try_divide("prior_sum", "prior_count").alias("error_to_date")
    )
    # At most one entry per model and trip.
    per_trip = judged.groupBy("trip_id").agg(
        F.min("error_to_date").alias("_lowest"),
        F.collect_list(F.struct("model", "prediction", "error_to_date")).alias("_models"),
    )
    best = F.filter(
        "_models", lambda m: F.col("_lowest").isNull() | (m["error_to_date"] <= F.col("_lowest") * (1 + TIE))
    )
    return per_trip.select("trip_id", F.array_min(best).alias("_best")).select("trip_id", "_best.*")
