"""Features, labels and metrics on the hand-worked six-trip case."""

from __future__ import annotations

import math

import pytest

from latelabel.operators import events, features, labels, metrics
from latelabel.sources import topics
from tests import worked_case


@pytest.fixture(scope="module")
def tables(spark):
    pu = topics.decode_pick_ups(worked_case.pick_up_events(spark))
    do = topics.decode_drop_offs(worked_case.drop_off_events(spark))
    pr = topics.decode_predictions(worked_case.prediction_events(spark))
    return pu, do, pr


def test_cyclic_and_weekend(spark, tables):
    pu, _, _ = tables
    cyc = {r["trip_id"]: r for r in features.cyclic_features(pu).collect()}
    assert cyc["A"]["hour_cos"] == pytest.approx(-0.4999465, abs=1e-7)
    assert cyc["A"]["hour_sin"] == pytest.approx(0.8660563, abs=1e-7)
    assert cyc["F"]["hour_cos"] == pytest.approx(0.9658798, abs=1e-7)
    assert cyc["F"]["hour_sin"] == pytest.approx(-0.2589906, abs=1e-7)
    weekend = {r["trip_id"]: r["is_weekend"] for r in features.trip_features(pu).collect()}
    assert {t for t, w in weekend.items() if w} == {"D", "E", "F"}


def test_pending_and_completed(spark, tables):
    pu, do, pr = tables
    assert sorted(r["trip_id"] for r in events.pending_pick_ups(pu, pr).collect()) == ["D", "F"]
    completed = labels.completed_trips(do, pu).collect()
    assert len(completed) == 6
    assert [r["duration"] for r in completed if r["trip_id"] == "X"] == [None]


def test_hourly_speed(spark, tables):
    pu, do, _ = tables
    got = {r["pick_up_hour"]: r["avg_speed_by_hour"] for r in features.hourly_speed(labels.completed_trips(do, pu)).collect()}
    assert got[8] == pytest.approx(0.00175 / 3)
    assert got[23] == pytest.approx(0.5 / 120)
    assert got[None] is None


def test_point_in_time_and_snapshot(spark, tables):
    pu, do, pr = tables
    first = events.first_seen(pu)
    pit = {r["trip_id"]: r["avg_speed_by_hour"] for r in features.features_point_in_time(first, do).collect()}
    assert pit["A"] == pit["B"] == pit["C"] == pit["F"] == 0.0
    assert pit["D"] == pytest.approx(0.00175 / 3)
    assert pit["E"] == pytest.approx(0.00175 / 3)
    snap = {r["trip_id"]: r["avg_speed_by_hour"] for r in features.features_snapshot(first, do, pr).collect()}
    assert snap == {"D": 0.0, "F": pytest.approx(0.5 / 120)}


def test_learning_queue_and_model_perf(spark, tables):
    pu, do, pr = tables
    completed = labels.completed_trips(do, pu)
    queue = labels.learning_queue(pr, completed).collect()
    assert sorted(r["trip_id"] for r in queue) == ["A", "A", "B", "B", "C"]
    perf = {r["model"]: r["mean_absolute_error"] for r in metrics.model_perf(labels.prediction_errors(pr, completed)).collect()}
    assert perf == {"m1": pytest.approx(200 / 3), "m2": pytest.approx(500.0)}


def test_ops_perf_and_its_trend(spark, tables):
    pu, do, pr = tables
    row = metrics.ops_perf(metrics.trip_status(pu, do, pr)).first()
    assert (row["prediction_lag"], row["trips_completed"], row["trips_in_progress"]) == (1.5, 5, 1)
    trend = metrics.ops_perf_trend(pu, do, pr).orderBy("step_end").collect()
    last = trend[-1]
    assert last["prediction_lag"] == pytest.approx(1.5)
    assert (last["trips_completed"], last["trips_in_progress"]) == (5, 1)
    # One hour boundary after the start: only A, B, C picked up, all three answered.
    first = trend[0]
    assert str(first["step_end"]) == "2016-01-01 09:00:00"
    assert first["prediction_lag"] == pytest.approx((1.5 + 0.5 + 1.0) / 3)
    assert (first["trips_completed"], first["trips_in_progress"]) == (3, 0)


def test_empty_ops_perf(spark, tables):
    pu, do, pr = tables
    empty = metrics.ops_perf(metrics.trip_status(pu.limit(0), do, pr)).first()
    assert empty["prediction_lag"] is None
    assert (empty["trips_completed"], empty["trips_in_progress"]) == (0, 0)


def test_trip_state(spark, tables):
    pu, do, pr = tables
    state = {r["trip_id"]: r for r in events.trip_state(events.first_seen(pu), do, pr).collect()}
    assert state["X"]["status"] == "orphan"
    assert state["E"]["status"] == "open"
    assert state["A"]["status"] == "completed" and state["A"]["models_scored"] == 2
    assert state["F"]["models_scored"] == 0 and state["F"]["duration"] == 120.0
    assert math.isclose(state["C"]["duration"], 250.0)


def test_event_timeline(spark, tables):
    pu, do, _ = tables
    rows = events.event_timeline(pu, do).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    # C starts exactly when A ends: the pick-up comes first.
    kinds = [(r["trip_id"], r["kind"]) for r in rows[:4]]
    assert kinds == [("A", "pick_up"), ("B", "pick_up"), ("C", "pick_up"), ("A", "drop_off")]
