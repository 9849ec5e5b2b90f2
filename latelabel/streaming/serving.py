"""The inference service and the whole loop it closes.

``FeatureService`` emits each new trip's point-in-time features once, as its
first pick-up record arrives.  ``LoopService`` adds scoring: every micro-batch
scores its new trips with every stored model (a cached copy of the latest
versions, reloaded when older than 30 seconds), writes one prediction record
per trip and model to the predictions log (key ``trip#model``, JSON value with
the features and the prediction), reads those records back as the prediction
log, and then learns from the trips whose outcome is known, publishing new
model versions.  The predictions are therefore made strictly before any label
of the same batch is learned.
"""

from __future__ import annotations

import json
import time

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelabel.functions.features import FEATURE_NAMES
from latelabel.operators import events
from latelabel.sources import topics
from latelabel.sources.models import MODEL_COLUMNS, latest_models
from latelabel.streaming.features import FEATURE_ROW_SCHEMA, stream_feature_rows
from latelabel.streaming.learning import LearningService, predict_from_state
from latelabel.streaming.services import PREDICTION_SCHEMA, TopicPaths, TripService
from latelabel.streaming.state import BatchLog, once

RECORD_LOG_SCHEMA = (
    f"trip_id string, model string, features {topics.FEATURES_TYPE}, prediction double, "
    "key binary, value binary, timestamp timestamp"
)
REFRESH_SECONDS = 30


def _new_first_seen(service: TripService, emitted: BatchLog, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """First-seen pick-ups of trips touched now and not emitted before, and all so far."""
    first = events.first_seen(service.pick_ups.read_trips(service._touched(batch_id), batch_id))
    done = emitted.read(before=batch_id).select("trip_id")
    return first.join(done, "trip_id", "left_anti"), events.first_seen(service.pick_ups.read(upto=batch_id))


class FeatureService(TripService):
    """Keeps the emitted feature rows of every trip, one row per trip."""

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        self.features = BatchLog(spark, f"{self.work_dir}/features", FEATURE_ROW_SCHEMA)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._ingest(batch, batch_id)
        self._emit_features(batch_id)

    def _emit_features(self, batch_id: int) -> DataFrame:
        new, so_far = _new_first_seen(self, self.features, batch_id)
        new = new.persist()
        if new.isEmpty():
            rows = self.spark.createDataFrame([], FEATURE_ROW_SCHEMA)
        else:
            drops = once(self.drop_offs.read(upto=batch_id)).drop("batch_id")
            rows = stream_feature_rows(new, so_far, drops)
        self.features.write(rows, batch_id)
        new.unpersist()
        return self.features.read(upto=batch_id).where(F.col("batch_id") == batch_id).drop("batch_id")


class LoopService(LearningService, FeatureService):
    """Serve new trips with the stored models, then learn from known outcomes."""

    def __init__(self, spark: SparkSession, work_dir: str, model_specs: DataFrame, model_table: str | None = None):
        LearningService.__init__(self, spark, work_dir, model_specs, model_table)
        self.features = BatchLog(spark, f"{self.work_dir}/features", FEATURE_ROW_SCHEMA)
        self.records_log = BatchLog(spark, f"{self.work_dir}/prediction_records", RECORD_LOG_SCHEMA)
        # The predictions of this service itself, not of a topic that it reads.
        self.predictions = BatchLog(spark, f"{self.work_dir}/predictions", PREDICTION_SCHEMA, bucketed=True)
        self._cache = None
        self._cache_at = 0.0
        self._specs_df = model_specs

    def _models(self, batch_id: int) -> dict:
        """Latest stored state per model, reloaded when the copy is over 30 s old."""
        if self._cache is None or time.monotonic() - self._cache_at > REFRESH_SECONDS:
            table = self.models.read(before=batch_id).drop("batch_id").select(*MODEL_COLUMNS)
            latest = latest_models(table, self._specs_df).collect()  # one row per model
            self._cache = {r["model"]: json.loads(r["state"]) for r in latest}
            self._cache_at = time.monotonic()
        return self._cache

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._ingest(batch, batch_id)
        feats = self._emit_features(batch_id)
        self._serve(feats, batch_id)
        self._learn(batch_id)

    def _serve(self, feats: DataFrame, batch_id: int) -> None:
        models = self._models(batch_id)
        for name in models:
            if topics.KEY_SEPARATOR in name:
                raise ValueError(f"model name {name!r} contains {topics.KEY_SEPARATOR!r}")
        allowed = feats.where(~F.col("trip_id").contains(topics.KEY_SEPARATOR))
        states = self.spark.sparkContext.broadcast(models)
        names = sorted(models)

        def score(batches):
            table = states.value
            for pdf in batches:
                x = np.column_stack([pdf[n].astype(float).to_numpy() for n in FEATURE_NAMES])
                parts = []
                for model in names:
                    part = pdf.copy()
                    part["model"] = model
                    part["prediction"] = predict_from_state(table[model], x)
                    parts.append(part)
                if parts:
                    yield pd.concat(parts, ignore_index=True)

        schema = f"{FEATURE_ROW_SCHEMA}, model string, prediction double"
        scored = allowed.mapInPandas(score, schema)
        records = topics.prediction_records(scored)
        self.records_log.write(records, batch_id)
        states.unpersist()
        # The records just written are read back as the prediction log, as the
        # predictions topic would deliver them.
        written = self.records_log.read(upto=batch_id).where(F.col("batch_id") == batch_id)
        raw = written.select(
            "key",
            "value",
            F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            "timestamp",
        )
        self.predictions.write(topics.decode_predictions(raw, dedupe=False), batch_id)

    def prediction_records(self) -> DataFrame:
        return self.records_log.read().drop("batch_id")


def run_features(spark: SparkSession, tables_dir: str, work_dir: str) -> FeatureService:
    paths = TopicPaths.in_folder(tables_dir)
    service = FeatureService(spark, work_dir)
    return service.run(TopicPaths(paths.pick_ups, paths.drop_offs, None))


def run_loop(spark: SparkSession, tables_dir: str, model_specs: DataFrame, work_dir: str) -> LoopService:
    paths = TopicPaths.in_folder(tables_dir)
    service = LoopService(spark, work_dir, model_specs)
    return service.run(TopicPaths(paths.pick_ups, paths.drop_offs, None))

