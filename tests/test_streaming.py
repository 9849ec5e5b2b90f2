"""Streaming services equal the batch reports, across batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from latelabel.operators import events, labels, metrics
from latelabel.sources import topics
from latelabel.streaming.services import TopicPaths, TripService
from tests import worked_case
from tests.conftest import rows_of


def _write_in_pieces(df, folder, pieces):
    """Write a capture as several files, so a stream sees several batches."""
    ordered = df.orderBy("timestamp").collect()
    size = max(1, -(-len(ordered) // pieces))
    for i in range(0, len(ordered), size):
        part = df.sparkSession.createDataFrame(ordered[i : i + size], df.schema)
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:05d}"))


@pytest.fixture(scope="module")
def captures(spark):
    root = tempfile.mkdtemp(prefix="latelabel-stream-")
    frames = {
        "pick_ups": worked_case.pick_up_events(spark),
        "drop_offs": worked_case.drop_off_events(spark),
        "predictions": worked_case.prediction_events(spark),
    }
    paths = {}
    for name, df in frames.items():
        folder = os.path.join(root, name)
        # Drop-offs land first, so they arrive before some of their pick-ups.
        _write_in_pieces(df, folder, 1 if name == "drop_offs" else 3)
        paths[name] = os.path.join(folder, "*")
    return root, frames, TopicPaths(paths["pick_ups"], paths["drop_offs"], paths["predictions"])


def test_stream_equals_batch_and_survives_restart(spark, captures):
    root, frames, paths = captures
    work = tempfile.mkdtemp(prefix="latelabel-service-", dir=root)
    service = TripService(spark, work).run(paths, max_files_per_trigger=1)
    pu = topics.decode_pick_ups(frames["pick_ups"])
    do = topics.decode_drop_offs(frames["drop_offs"])
    pr = topics.decode_predictions(frames["predictions"])
    completed = labels.completed_trips(do, pu)
    cols = ["trip_id", "drop_off_at", "pick_up_at", "duration"]
    assert rows_of(service.completed.current(), *cols) == rows_of(completed, *cols)
    assert rows_of(service.first_seen.current(), "trip_id", "offset") == rows_of(events.first_seen(pu), "trip_id", "offset")
    perf = {r["model"]: r["mean_absolute_error"] for r in service.model_perf().collect()}
    assert perf == {"m1": pytest.approx(200 / 3), "m2": pytest.approx(500.0)}
    ops = service.ops_perf().first()
    assert (ops["prediction_lag"], ops["trips_completed"], ops["trips_in_progress"]) == (1.5, 5, 1)
    state_cols = ["trip_id", "status", "models_scored", "duration"]
    expected_state = events.trip_state(events.first_seen(pu), do, pr)
    assert rows_of(service.trip_state.current(), *state_cols) == rows_of(expected_state, *state_cols)
    batches = service.metrics.read().select("batch_id").distinct().count()
    assert batches > 1

    # A restart from the same checkpoint finds nothing new and changes nothing.
    again = TripService(spark, work).run(paths, max_files_per_trigger=1)
    assert rows_of(again.completed.current(), *cols) == rows_of(completed, *cols)
    assert again.metrics.read().select("batch_id").distinct().count() == batches
    expected_status = metrics.ops_perf(metrics.trip_status(pu, do, pr)).first()
    assert again.ops_perf().first()["trips_completed"] == expected_status["trips_completed"]
