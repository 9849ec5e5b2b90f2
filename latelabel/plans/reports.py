"""Batch jobs over a folder of tables, one function per report.

Each function takes a session and the folder holding the topic captures
(``pick_up_events``, ``drop_off_events``, ``prediction_events``), the trip
history (``trips``) and the model registry (``model_specs``), and returns a
DataFrame.  Jobs that keep a table write it where their last argument says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelabel.operators import best_model, events, features, labels, metrics, quality
from latelabel.session import scratch_path, stored
from latelabel.sources import topics
from latelabel.sources.tables import Tables


# Ingest ---------------------------------------------------------------------


def ingest_pick_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pick-ups decoded from the pick-ups topic."""
    return Tables(spark, tables_dir).pick_ups


def ingest_drop_offs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed drop-offs decoded from the drop-offs topic."""
    return Tables(spark, tables_dir).drop_offs


def ingest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log: trip, model, logged features and prediction."""
    return Tables(spark, tables_dir).predictions


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected record of the three topics with its first reason."""
    t = Tables(spark, tables_dir)
    return topics.quarantine({name: t.raw(name) for name in topics.TOPIC_TABLES}).select(
        *topics.QUARANTINE_COLUMNS
    )


def topic_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, repeats, rejections and distinct trips per topic."""
    t = Tables(spark, tables_dir)
    return quality.topic_quality_report(spark, {name: t.raw(name) for name in topics.TOPIC_TABLES})


# Events ---------------------------------------------------------------------


def first_seen_pick_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.first_seen(Tables(spark, tables_dir).pick_ups)


def duplicate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.duplicate_predictions(Tables(spark, tables_dir).predictions)


def pending_pick_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.pending_pick_ups(t.pick_ups, t.predictions)


def orphan_drop_offs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.orphan_drop_offs(t.drop_offs, t.pick_ups)


def open_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.open_trips(events.first_seen(t.pick_ups), t.drop_offs)


def event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.event_timeline(t.pick_ups, t.drop_offs)


def merge_trip_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table after merging every record: one row per trip."""
    t = Tables(spark, tables_dir)
    return events.trip_state(events.first_seen(t.pick_ups), t.drop_offs, t.predictions)


# Features -------------------------------------------------------------------


def distance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.distance_features(Tables(spark, tables_dir).pick_ups)


def cyclic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.cyclic_features(Tables(spark, tables_dir).pick_ups)


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.trip_features(Tables(spark, tables_dir).pick_ups)


def completed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.completed_trips(t.drop_offs, t.pick_ups)


def hourly_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.hourly_speed(labels.completed_trips(t.drop_offs, t.pick_ups))


def features_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.features_snapshot(events.first_seen(t.pick_ups), t.drop_offs, t.predictions)


def features_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.features_point_in_time(events.first_seen(t.pick_ups), t.drop_offs)


# Labels ---------------------------------------------------------------------


def learning_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.learning_queue(t.predictions, labels.completed_trips(t.drop_offs, t.pick_ups))


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.prediction_errors(t.predictions, labels.completed_trips(t.drop_offs, t.pick_ups))


def training_samples_of(t: Tables, with_drop_off_received_at: bool = False) -> DataFrame:
    return labels.training_samples(
        events.first_seen(t.pick_ups),
        t.drop_offs,
        t.predictions,
        with_drop_off_received_at=with_drop_off_received_at,
    )


def training_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_samples_of(Tables(spark, tables_dir))


def label_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.label_wait(training_samples_of(t, with_drop_off_received_at=True))


def logged_vs_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    pit = features.features_point_in_time(events.first_seen(t.pick_ups), t.drop_offs)
    return labels.logged_vs_point_in_time(training_samples_of(t), pit)


# Metrics --------------------------------------------------------------------


def _errors(t: Tables) -> DataFrame:
    return labels.prediction_errors(t.predictions, labels.completed_trips(t.drop_offs, t.pick_ups))


def _status(t: Tables) -> DataFrame:
    return metrics.trip_status(t.pick_ups, t.drop_offs, t.predictions)


def prediction_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.prediction_times(Tables(spark, tables_dir).predictions)


def trip_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _status(Tables(spark, tables_dir))


def ops_perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.ops_perf(_status(Tables(spark, tables_dir)))


def model_perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.model_perf(_errors(Tables(spark, tables_dir)))


def model_perf_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.model_perf_trend(_errors(Tables(spark, tables_dir)))


def model_perf_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.model_perf_by_day(_errors(Tables(spark, tables_dir)))


def model_perf_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.model_perf_by_hour(_errors(Tables(spark, tables_dir)))


def model_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.model_lag(t.predictions, events.first_seen(t.pick_ups))


def serve_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's prediction by the model that had done best when the trip arrived."""
    t = Tables(spark, tables_dir)
    samples = training_samples_of(t, with_drop_off_received_at=True)
    return best_model.best_model(events.first_seen(t.pick_ups), t.predictions, samples)


def ops_perf_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.ops_perf_trend(t.pick_ups, t.drop_offs, t.predictions)


def lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.lag_quantiles(_status(Tables(spark, tables_dir)))


def error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.error_quantiles(_errors(Tables(spark, tables_dir)))


# Learners -------------------------------------------------------------------


def knn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-neighbour estimate of each labelled trip before it is learned."""
    from latelabel.plans import training

    return training.knn_predictions(Tables(spark, tables_dir))


def scaler_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's standardization statistics after all its samples."""
    from latelabel.plans import training

    return training.scaler_state(Tables(spark, tables_dir))


def scaler_states_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's standardization statistics at the end of every hour."""
    from latelabel.plans import training

    return training.scaler_states_by_step(Tables(spark, tables_dir))


def linear_model_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-regression weights after each hourly gradient step."""
    from latelabel.plans import training

    return training.linear_model_steps(Tables(spark, tables_dir))


def adaptive_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision-tree prediction of each labelled trip before it is learned."""
    from latelabel.plans import training

    return training.adaptive_tree(Tables(spark, tables_dir))


# Model table ----------------------------------------------------------------


def publish_initial_models(spark: SparkSession, tables_dir: str, model_table: str | None = None) -> DataFrame:
    """Version 0 of every registered model: untrained, predicting 0.

    The versions are added to ``model_table`` (a new table by default); running
    it again on the same table adds nothing.
    """
    from latelabel.sources.models import append_versions, initial_versions

    versions = initial_versions(Tables(spark, tables_dir).model_specs)
    append_versions(versions, model_table or scratch_path(spark, "models"))
    return versions


def _trained(t: Tables):
    from latelabel.learners.samples import from_training_samples
    from latelabel.plans import models

    samples = from_training_samples(training_samples_of(t))
    return models.train_models(t.model_specs, samples)


def train_models(spark: SparkSession, tables_dir: str, model_table: str | None = None) -> DataFrame:
    """Every version of every model, trained hour by hour on its own samples.

    Versions that ``model_table`` (a new table by default) does not hold yet are
    appended to it; published ones stay as they are.  Returns the table.
    """
    from latelabel.sources.models import append_versions, read_model_table

    model_table = model_table or scratch_path(spark, "models")
    versions, _ = _trained(Tables(spark, tables_dir))
    append_versions(versions, model_table)
    return read_model_table(spark, model_table)


def latest_models(spark: SparkSession, tables_dir: str, as_of=None, model_table: str | None = None) -> DataFrame:
    """The newest stored version of every model as of ``as_of`` (default: latest).

    Reads ``model_table``, or trains a new one when none is given.
    """
    from latelabel.sources.models import latest_models as latest, read_model_table

    t = Tables(spark, tables_dir)
    table = read_model_table(spark, model_table) if model_table else train_models(spark, tables_dir)
    return latest(table, t.model_specs, as_of)


def score_models(spark: SparkSession, tables_dir: str, model_table: str | None = None) -> DataFrame:
    """Every trip's point-in-time features scored by the version in force at its start.

    Reads the versions in ``model_table`` and trains nothing; a new table is
    trained first when none is given.
    """
    from pyspark.sql import functions as F

    from latelabel.learners.samples import feature_vector, from_training_samples
    from latelabel.plans import scoring
    from latelabel.sources.models import read_model_table

    t = Tables(spark, tables_dir)
    table = read_model_table(spark, model_table) if model_table else train_models(spark, tables_dir)
    pit = features.features_point_in_time(events.first_seen(t.pick_ups), t.drop_offs)
    queries = pit.select(F.col("trip_id").alias("query_id"), *feature_vector(), F.col("pick_up_at").alias("cutoff"))
    return scoring.score(table, queries, from_training_samples(training_samples_of(t))).withColumnRenamed("query_id", "trip_id")


def backtest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The trip history replayed through the loop: the prediction log.

    Writes the log and its mean absolute errors per model and step as the new
    tables ``log`` and ``errors`` in ``output`` (a new folder by default).
    """
    from latelabel.plans.backtest import backtest as run, backtest_errors as errors

    t = Tables(spark, tables_dir)
    output = output or scratch_path(spark, "backtest")
    log = stored(run(t.trips, t.model_specs), f"{output}/log")
    stored(errors(log), f"{output}/errors")
    return log


def backtest_errors(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Mean absolute error per model and hourly step of the replayed trip history.

    Reads what ``backtest`` wrote to ``output``, or replays the history when
    none is given.
    """
    if output is None:
        output = scratch_path(spark, "backtest")
        backtest(spark, tables_dir, output)
    return spark.read.parquet(f"{output}/errors")


def tune_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error other settings of the registered models would have had, the best one marked."""
    from latelabel.plans import trials

    t = Tables(spark, tables_dir)
    return trials.tune_models(t.trips, t.model_specs)


def tree_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by hour, how the decision tree copes with a change of traffic."""
    from latelabel.plans import trials

    t = Tables(spark, tables_dir)
    return trials.tree_drift_report(t.roadworks_trips, t.model_specs)


def serve_predictions_replay(spark: SparkSession, tables_dir: str, model_table: str | None = None) -> DataFrame:
    """The inference loop replayed in order of arrival: the prediction log with its features.

    The versions that served are appended to ``model_table`` (a new one by default).
    """
    from latelabel.plans.arrivals import serve_replay

    t = Tables(spark, tables_dir)
    log = serve_replay(
        t.pick_ups, t.drop_offs, t.model_specs, model_table=model_table or scratch_path(spark, "models")
    )
    return stored(log, scratch_path(spark, "served"))


def scaled_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered model as a scaler chained to its regressor: per model its
    family and its own final scaler statistics, from its own samples only."""
    from latelabel.plans import training

    t = Tables(spark, tables_dir)
    return (
        t.model_specs.select("model", "family")
        .join(training.scaler_state(t), "model", "left")
        .select("model", "family", "feature", "n", "mean", "variance")
    )


# Trip history as events -----------------------------------------------------


def split_trip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from latelabel.sources.trips import split_trip_events as split

    return split(Tables(spark, tables_dir).trips)


def encode_trip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from latelabel.sources.trips import encode_trip_events as encode, split_trip_events as split

    return encode(split(Tables(spark, tables_dir).trips))
