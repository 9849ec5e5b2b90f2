"""Checks over the smallest shared table folder (from TEST_DATA_DIR)."""

from __future__ import annotations

import json
import os
import shutil

import pyarrow.parquet as pq
import pytest

from latelabel.plans import reports


def _python_accepts(key, value, predictions):
    if key is None:
        return False
    try:
        k = key.decode("utf-8")
        v = value.decode("utf-8")
    except UnicodeDecodeError:
        return False

    def no_constants(token):
        raise ValueError(token)

    try:
        doc = json.loads(v, parse_constant=no_constants)
    except ValueError:
        return False
    if not isinstance(doc, dict):
        return False
    if predictions:
        parts = k.split("#")
        return len(parts) == 2 and all(parts)
    return True


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ingest_counts_follow_the_quality_law(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{name} is not in TEST_DATA_DIR")
    report = {r["topic"]: r for r in reports.topic_quality_report(spark, folder).collect()}
    for topic, table in (("pick-ups", "pick_up_events"), ("drop-offs", "drop_off_events"),
                         ("predictions", "prediction_events")):
        rows = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
        distinct = {(r["partition"], r["offset"]): r for r in rows}
        accepted = sum(_python_accepts(r["key"], r["value"], topic == "predictions") for r in distinct.values())
        r = report[topic]
        assert r["records"] == len(rows)
        assert r["captured_twice"] == len(rows) - len(distinct)
        assert r["accepted"] == accepted
        assert r["accepted"] + r["rejected"] == r["records"] - r["captured_twice"]


def test_timeline_is_numbered_consecutively(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    seqs = [r["seq"] for r in reports.event_timeline(spark, folder).select("seq").collect()]
    assert sorted(seqs) == list(range(1, len(seqs) + 1))


def test_reports_read_typed_tables(spark, data_dir, tmp_path):
    from latelabel.plans.ingest import write_typed_tables

    source = os.path.join(data_dir, "sf0.001")
    folder = tmp_path / "typed"
    folder.mkdir()
    for name in ("trips", "model_specs"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder / f"{name}.parquet")
    write_typed_tables(spark, source, str(folder))
    from_captures = sorted(tuple(r) for r in reports.model_perf(spark, source).collect())
    from_typed = sorted(tuple(r) for r in reports.model_perf(spark, str(folder)).collect())
    assert [m for m, _ in from_typed] == [m for m, _ in from_captures]
    assert [v for _, v in from_typed] == pytest.approx([v for _, v in from_captures], rel=1e-12)
    assert reports.ingest_pick_ups(spark, str(folder)).count() == reports.ingest_pick_ups(spark, source).count()


def test_captures_are_read_where_a_typed_table_lies_beside_them(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    shutil.copy(os.path.join(source, "pick_up_events.parquet"), tmp_path / "pick_up_events.parquet")
    behind = reports.ingest_pick_ups(spark, source).limit(1)
    behind.write.parquet(str(tmp_path / "pick_ups"))
    assert reports.ingest_pick_ups(spark, str(tmp_path)).count() == reports.ingest_pick_ups(spark, source).count()


def test_encoded_trip_events_decode_back(spark, data_dir):
    from pyspark.sql import functions as F

    from latelabel.sources import topics
    from latelabel.sources.tables import Tables
    from latelabel.sources.trips import encode_trip_events, split_trip_events

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    events = split_trip_events(t.trips).where(F.col("event_at").isNotNull())
    raw = encode_trip_events(events).select(
        "topic", "key", "value", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), "timestamp",
    )
    pu = topics.decode_pick_ups(raw.where(F.col("topic") == "pick-ups").drop("topic"))
    do = topics.decode_drop_offs(raw.where(F.col("topic") == "drop-offs").drop("topic"))
    cols = ["trip_id", "pick_up_at", "passenger_count", "pick_up_longitude", "pick_up_latitude",
            "drop_off_longitude", "drop_off_latitude"]
    back = pu.select(*cols)
    sent = events.where(F.col("kind") == "pick_up").withColumnRenamed("event_at", "pick_up_at").select(*cols)
    assert back.exceptAll(sent).count() == 0 and sent.exceptAll(back).count() == 0
    ends = events.where(F.col("kind") == "drop_off").select("trip_id", F.col("event_at").alias("drop_off_at"))
    assert do.select("trip_id", "drop_off_at").exceptAll(ends).count() == 0
    assert ends.exceptAll(do.select("trip_id", "drop_off_at")).count() == 0


def test_score_models_laws(spark, data_dir):
    from pyspark.sql import functions as F

    scores = reports.score_models(spark, os.path.join(data_dir, "sf0.001"))
    rows = scores.collect()
    assert rows and all(r["prediction"] >= 0 and r["prediction"] == r["prediction"] for r in rows)
    assert all(r["prediction"] == 0.0 for r in rows if r["version"] == 0)
    per_trip = scores.groupBy("trip_id").agg(F.count("*").alias("n")).select(F.max("n"), F.min("n")).first()
    assert per_trip[0] == per_trip[1] == 3
