"""Feature, learning and inference services over captures split into several files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile


import pytest
from pyspark.sql import functions as F

from latelabel.operators import events, features
from latelabel.sources import topics
from latelabel.streaming.serving import FeatureService, LoopService
from latelabel.streaming.services import TopicPaths
from tests import worked_case
from tests.test_streaming import _write_in_pieces


@pytest.fixture(scope="module")
def split_captures(spark):
    root = tempfile.mkdtemp(prefix="latelabel-services-")
    frames = {
        "pick_ups": worked_case.pick_up_events(spark),
        "drop_offs": worked_case.drop_off_events(spark),
        "predictions": worked_case.prediction_events(spark),
    }
    paths = {}
    for name, df in frames.items():
        folder = os.path.join(root, name)
        _write_in_pieces(df, folder, 3)
        paths[name] = os.path.join(folder, "*")
    return root, frames, paths


@pytest.fixture(scope="module")
def specs(spark):
    # A made-up registry naming the two models of the worked case.
    rows = [
        ("m1", "linear", json.dumps({"lr": 0.05}), dt.datetime(2016, 1, 1)),
        ("m2", "knn", json.dumps({"k": 2, "window": 3}), dt.datetime(2016, 1, 1)),
    ]
    return spark.createDataFrame(rows, "model string, family string, params string, registered_at timestamp")


def test_stream_features_follow_arrival(spark, split_captures):
    root, frames, paths = split_captures
    service = FeatureService(spark, tempfile.mkdtemp(dir=root)).run(
        TopicPaths(paths["pick_ups"], paths["drop_offs"], None), max_files_per_trigger=1
    )
    got = {r["trip_id"]: r["avg_speed_by_hour"] for r in service.features.read().collect()}
    assert sorted(got) == ["A", "B", "C", "D", "E", "F"]
    # Brute force of the definition: same hour, ended before the start, both
    # records received before the trip's first pick-up record.
    pu = topics.decode_pick_ups(frames["pick_ups"]).toPandas()
    do = topics.decode_drop_offs(frames["drop_offs"]).toPandas()
    h = do.merge(pu, on="trip_id", suffixes=("_d", "_p"))
    h["l1"] = (h.pick_up_longitude - h.drop_off_longitude).abs() + (h.pick_up_latitude - h.drop_off_latitude).abs()
    h["dur"] = (h.drop_off_at - h.pick_up_at).dt.total_seconds()
    h = h[h.l1.notna() & (h.dur != 0)]
    h["arr"] = h[["received_at_d", "received_at_p"]].max(axis=1)
    for r in pu.itertuples():
        m = h[(h.pick_up_at.dt.hour == r.pick_up_at.hour) & (h.drop_off_at < r.pick_up_at) & (h.arr < r.received_at)]
        expected = float((m.l1 / m.dur).mean()) if len(m) else 0.0
        assert got[r.trip_id] == pytest.approx(expected)
    assert got["D"] == pytest.approx(0.00175 / 3)
    # Records here arrive in event-time order, so the stream equals the batch features.
    batch = features.features_point_in_time(events.first_seen(topics.decode_pick_ups(frames["pick_ups"])),
                                            topics.decode_drop_offs(frames["drop_offs"]))
    for r in batch.collect():
        assert got[r["trip_id"]] == pytest.approx(r["avg_speed_by_hour"])


def test_loop_logs_each_pair_once(spark, split_captures, specs):
    root, _, paths = split_captures
    service = LoopService(spark, tempfile.mkdtemp(dir=root), specs).run(
        TopicPaths(paths["pick_ups"], paths["drop_offs"], None), max_files_per_trigger=1
    )
    records = service.prediction_records()
    assert records.count() == records.select("trip_id", "model").distinct().count() == 12
    assert records.where(F.col("prediction") < 0).count() == 0
    raw = records.select("key", "value", F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"), "timestamp")
    decoded = topics.decode_predictions(raw)
    assert decoded.count() == 12
    back = decoded.join(records.select("trip_id", "model", F.col("prediction").alias("p")), ["trip_id", "model"])
    assert back.where(F.col("p") != F.col("prediction")).count() == 0
    versions = service.model_table().groupBy("model").agg(F.max("version")).collect()
    assert all(r[1] >= 1 for r in versions)

