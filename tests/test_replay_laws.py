"""Laws of the replay: no prediction depends on a label that ended at or after its step."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from latelabel.plans.backtest import backtest

BASE = dt.datetime(2026, 1, 5)
SCHEMA = (
    "trip_no bigint, vendor_id int, pickup_datetime timestamp, passenger_count int, "
    "pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
    "dropoff_latitude double, store_and_fwd_flag string, duration bigint"
)


def _trips(spark, late_duration):
    # A made-up trip history over three days; one trip ending late has a changeable label.
    rnd = random.Random(4)
    rows = []
    for i in range(500):
        start = BASE + dt.timedelta(seconds=rnd.randrange(3 * 86400))
        dist = rnd.random() * 0.05
        rows.append((i, 1, start, rnd.randrange(1, 4), -73.98, 40.75, -73.98 + dist, 40.75, "N",
                     int(200 + 20000 * dist + rnd.randrange(60))))
    rows.append((999, 1, BASE + dt.timedelta(days=2, hours=20), 1, -73.98, 40.75, -73.9, 40.75, "N", late_duration))
    return spark.createDataFrame(rows, SCHEMA)


def test_changing_a_late_label_changes_no_earlier_prediction(spark):
    specs = spark.createDataFrame(
        [
            ("lin", "linear", json.dumps({"lr": 0.05}), BASE),
            ("tree", "tree", json.dumps({"grace_period": 50}), BASE),
            ("nn", "knn", json.dumps({"k": 3, "window": 50}), BASE),
        ],
        "model string, family string, params string, registered_at timestamp",
    )
    late_end = BASE + dt.timedelta(days=2, hours=20, seconds=900)
    cut = late_end.replace(minute=0, second=0) + dt.timedelta(hours=1)

    starts = {r["trip_no"]: r["pickup_datetime"] for r in _trips(spark, 900).collect()}

    def log(duration):
        rows = backtest(_trips(spark, duration), specs).collect()
        # Rows that began before the changed trip ended: neither their model
        # versions nor their point-in-time features may see its label.
        return {
            (r["trip_no"], r["model"]): r["prediction"]
            for r in rows
            if r["step_start"] < cut and starts[r["trip_no"]] < late_end
        }

    first, second = log(900), log(90000)
    assert first.keys() == second.keys() and len(first) > 1000
    for key, value in first.items():
        assert second[key] == pytest.approx(value, rel=1e-9, abs=1e-9), key
