"""Streaming services run over the topic captures of a folder, read back as tables.

Each function runs the services on every record available now (one
``availableNow`` trigger, resumable from its checkpoint) in a fresh folder
under the session's checkpoint root and returns the maintained table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelabel.session import scratch_path
from latelabel.sources import topics
from latelabel.sources.tables import Tables
from latelabel.streaming.loop import Services, replay
from latelabel.streaming.operations import OperationsSummary
from latelabel.streaming.services import run_service


def stream_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_service(spark, tables_dir, "stream-first-seen", ["first_seen"]).first_seen.current()


def stream_completed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_service(spark, tables_dir, "stream-completed", ["completed"]).completed.current()


def stream_learning_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_service(spark, tables_dir, "stream-queue", ["queue"]).queue.current()


def stream_prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_service(spark, tables_dir, "stream-errors", ["errors"]).errors.current()


def stream_hourly_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_service(spark, tables_dir, "stream-hourly-speed", ["hourly_speed"]).hourly_speed()


def stream_model_perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_service(spark, tables_dir, "stream-model-perf", ["model_perf"]).model_perf()


def stream_model_perf_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_service(spark, tables_dir, "stream-model-perf-trend", ["model_perf_trend"]).model_perf_trend()


def stream_ops_perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operations summary after a stream over the three topics, from the state kept for each trip."""
    summary = OperationsSummary(spark, scratch_path(spark, "stream-ops-perf"))
    paths = (topics.topic_path(tables_dir, topic) for topic in (topics.PICK_UPS, topics.DROP_OFFS, topics.PREDICTIONS))
    summary.start(*(topics.read_topic(spark, path, streaming=True) for path in paths), availableNow=True).awaitTermination()
    return summary.current()


def monitor_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitoring table after the last refresh: metric, model, value."""
    return run_service(spark, tables_dir, "monitor", ["metrics"]).latest_metrics().select("metric", "model", "value")


def stream_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's features as emitted when its first pick-up record arrived."""
    from latelabel.streaming.serving import run_features

    service = run_features(spark, tables_dir, scratch_path(spark, "stream-features"))
    return service.features.read().drop("batch_id")


def learn_from_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model table kept by the learning service over the three topics."""
    from latelabel.streaming.learning import run_learning

    specs = Tables(spark, tables_dir).model_specs
    service = run_learning(spark, tables_dir, specs, scratch_path(spark, "learn"))
    return service.model_table()


def serve_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction records written by the inference service as pick-ups arrive,
    with the models that the learning service had published by then."""
    log = _replayed(spark, tables_dir).predictions.read().drop("part")
    decoded = topics.decode_predictions(log, dedupe=False).drop("received_at")
    return decoded.join(log, ["partition", "offset"]).select("trip_id", "model", "features", "prediction", "key", "value", "timestamp")


def stream_trip_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table upserted by trip as records arrive: one row per trip."""
    return run_service(spark, tables_dir, "stream-trip-state", ["trip_state"]).trip_state.current()


def arrival_times(pick_ups: DataFrame, parts: int) -> list[dt.datetime]:
    """Times that cut the span in which pick-up records arrived into equal parts; none if there are no records."""
    first, last = pick_ups.agg(F.min("timestamp"), F.max("timestamp")).select(*(F.unix_seconds(F.col(c)) for c in ("min(timestamp)", "max(timestamp)"))).first()
    if first is None:
        return []
    return [dt.datetime.fromtimestamp(first + (last - first) * i // parts, dt.timezone.utc) for i in range(1, parts)]


def _replayed(spark: SparkSession, tables_dir: str, parts: int = 4) -> Services:
    """The services after they worked through both topics.

    The captured records come in ``parts`` portions by time of arrival, each once
    the one before has been scored, learned and measured.  Records come faster
    than they once did, so models are reloaded for every batch.
    """
    tables = Tables(spark, tables_dir)
    services = Services(spark, scratch_path(spark, "services"), refresh_seconds=0)
    services.register(tables.model_specs)
    pick_ups = tables.raw(topics.PICK_UPS)
    for _ in replay(services, pick_ups, tables.raw(topics.DROP_OFFS), arrival_times(pick_ups, parts)):
        pass
    return services


def run_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions, learned samples and error of each model after the services worked through both topics."""
    return _replayed(spark, tables_dir).report()
