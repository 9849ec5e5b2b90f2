"""A six-trip case whose answers are worked out by hand.

Every trip starts at (-74.0, 40.75) and ends ``l1`` degrees east; a pick-up is
received when it happens.  2016-01-01 is a Friday.  Drop-off X has no pick-up.
All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tests.conftest import records, ts

TRIPS = {
    # trip: (pick-up time, l1 distance, duration or None)
    "A": ("2016-01-01T08:00:00", 0.5, 500),
    "B": ("2016-01-01T08:05:00", 0.25, 1000),
    "C": ("2016-01-01T08:08:20", 0.125, 250),
    "D": ("2016-01-02T08:30:00", 0.25, 0),
    "E": ("2016-01-03T08:00:00", 0.0, None),
    "F": ("2016-01-03T23:59:00", 0.5, 120),
}
# (trip, model, prediction, seconds after the pick-up it was logged)
PREDICTIONS = [
    ("A", "m1", 400.0, 0.5),
    ("A", "m2", 0.0, 1.5),
    ("B", "m1", 1100.0, 0.25),
    ("B", "m2", 500.0, 0.5),
    ("C", "m1", 250.0, 1.0),
    ("E", "m1", 300.0, 2.0),
    ("E", "m2", 300.0, 3.0),
]


def pick_up_events(spark):
    rows = []
    for i, (trip, (start, l1, _)) in enumerate(sorted(TRIPS.items())):
        value = {
            "pickup_datetime": start,
            "passenger_count": 1,
            "pickup_longitude": -74.0,
            "pickup_latitude": 40.75,
            "dropoff_longitude": -74.0 + l1,
            "dropoff_latitude": 40.75,
        }
        rows.append((trip, value, 0, i, ts(start)))
    return records(spark, rows)


def drop_off_events(spark):
    rows = []
    for i, (trip, (start, _, duration)) in enumerate(sorted(TRIPS.items())):
        if duration is None:
            continue
        end = ts(start) + dt.timedelta(seconds=duration)
        rows.append((trip, {"drop_off_datetime": end.strftime("%Y-%m-%dT%H:%M:%S")}, 0, i, end))
    rows.append(("X", {"drop_off_datetime": "2016-01-01T09:00:00"}, 0, 99, ts("2016-01-01T09:00:00")))
    return records(spark, rows)


def prediction_events(spark):
    rows = []
    for i, (trip, model, prediction, lag) in enumerate(PREDICTIONS):
        at = ts(TRIPS[trip][0]) + dt.timedelta(seconds=lag)
        value = {"features": {"passenger_count": 1}, "prediction": prediction}
        rows.append((f"{trip}#{model}", value, 0, i, at))
    return records(spark, rows)
