"""Results that are sums grow by what each batch brings, not by trips, and equal the batch reports."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from latelabel.operators import features, labels, metrics
from latelabel.sources import topics
from latelabel.streaming.services import TopicPaths, TripService
from tests.conftest import records

START = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
SUMS = ["hourly_speed", "model_perf", "model_perf_trend", "ops_perf"]


def _topics(spark):
    """Made-up records of 40 trips in any order; some come twice, in one file or in two."""
    rnd, rows = random.Random(3), {topic: [] for topic in topics.TOPIC_TABLES}
    for i in range(240):
        topic, trip = rnd.choice(list(rows)), rnd.randrange(40)
        at = START + dt.timedelta(seconds=30 * i)
        if topic == topics.PICK_UPS:
            value = {"pickup_datetime": f"2026-03-02T{8 + trip % 3:02d}:00:00", "pickup_longitude": trip, "pickup_latitude": 1,
                     "dropoff_longitude": 0, "dropoff_latitude": 1}
        elif topic == topics.DROP_OFFS:
            value = {"drop_off_datetime": rnd.choice([f"2026-03-02T{11 + trip % 4}:{i % 60:02d}:00", None])}
        else:
            value = {"prediction": float(i)}
        key = f"{trip:09d}#m{i % 3}" if topic == topics.PREDICTIONS else f"{trip:09d}"
        rows[topic].append((key, value, 0, i, at))
        if i % 15 == 4:
            rows[topic].append(rows[topic][-1])
    return rows


def test_sums_follow_the_topics_without_rows_for_trips(spark, tmp_path):
    rows = _topics(spark)
    for topic, some in rows.items():
        third = len(some) // 3
        # Each file begins with the last records of the one before.
        for i in range(3):
            part = some[max(0, i * third - 5) : (i + 1) * third if i < 2 else None]
            records(spark, part).coalesce(1).write.parquet(f"{tmp_path}/{topic}/part-{i}")
    service = TripService(spark, f"{tmp_path}/work", SUMS).run(
        TopicPaths(*(f"{tmp_path}/{topic}/*" for topic in rows)), max_files_per_trigger=1
    )
    pu, do, pr = (topics.DECODERS[topic](records(spark, some)) for topic, some in rows.items())
    completed = labels.completed_trips(do, pu)
    errors = labels.prediction_errors(pr, completed)
    for got, want, key in (
        (service.hourly_speed(), features.hourly_speed(completed), ["pick_up_hour"]),
        (service.model_perf(), metrics.model_perf(errors), ["model"]),
        (service.model_perf_trend(), metrics.model_perf_trend(errors), ["model", "step_start"]),
        (service.ops_perf(), metrics.ops_perf(metrics.trip_status(pu, do, pr)), []),
    ):
        got, want = (df.orderBy(*key).collect() if key else df.collect() for df in (got, want))
        assert len(got) == len(want) > 0
        for g, w in zip(got, want):
            for column, value in w.asDict().items():
                assert g[column] == (pytest.approx(value) if isinstance(value, float) else value), column
    # At most a row for each model or summary and batch, however many trips there are.
    assert service.perf_parts.read().count() <= 3 * 3
    assert service.ops_parts.read().count() <= 2 * 3
    assert service.trend_parts.read().select(F.countDistinct("batch_id")).first()[0] == 3
