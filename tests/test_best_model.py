"""The served model follows the outcomes known when a trip arrives."""

from __future__ import annotations

from datetime import datetime, timedelta

from latelabel.operators.best_model import best_model

START = datetime(2026, 3, 2, 8)


def _at(minute):
    return START + timedelta(minutes=minute)


def test_only_outcomes_received_before_the_trip_count(spark):
    trips = [("a", 0), ("b", 10), ("c", 11), ("d", 12)]
    pick_ups = spark.createDataFrame([(t, _at(m)) for t, m in trips], "trip_id string, received_at timestamp")
    # Model x is 100 s off and y is 10 s off on trip a, whose drop-off arrives at minute 10.
    logged = [(t, model, value, _at(m), 0, i)
              for i, (t, m) in enumerate(trips) for model, value in (("x", 700.0), ("y", 610.0))
              if (t, model) != ("d", "y")]
    predictions = spark.createDataFrame(
        [*logged, ("d", "y", None, _at(12), 0, 9)],
        "trip_id string, model string, prediction double, received_at timestamp, partition int, offset long",
    )
    samples = spark.createDataFrame(
        [("a", m, p, _at(0), _at(10), 600.0) for m, p in (("x", 700.0), ("y", 610.0))],
        "trip_id string, model string, prediction double, predicted_at timestamp, "
        "drop_off_received_at timestamp, duration double",
    )
    got = {r.trip_id: tuple(r)[1:] for r in best_model(pick_ups, predictions, samples).collect()}
    assert got == {
        "a": ("x", 700.0, None),
        "b": ("x", 700.0, None),
        "c": ("y", 610.0, 10.0),
        "d": ("x", 700.0, 100.0),
    }
