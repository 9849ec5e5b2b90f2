"""Streaming services over the three topics, kept equal to the batch reports.

One Structured Streaming query reads the topics that the wanted results need as
a single stream of typed records.  Each micro-batch then, in ``foreachBatch``:

1. writes its records, typed or rejected, to a folder of its own in one pass;
2. finds the trips its records touch and reads those trips' earlier records (the
   first batch has none to look for);
3. recomputes, for those trips only and with the batch operators, the results
   that have rows for single trips, and upserts them by trip;
4. adds what is new to the results that are sums: only pairs of records of which
   one came with this batch.

Because every result row belongs to one trip, recomputing a touched trip from
all of its records so far gives exactly the batch result for that trip,
whatever order the records arrived in: a drop-off received before its pick-up
first yields an unmatched row, then the matched one replaces it.  Copies of a
record (same topic, partition and offset) belong to one trip too, so they are
dropped where its records are read, and no memory of all offsets is kept.  Batch
folders are overwritten on replay, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latelabel.functions.time import hour_start
from latelabel.operators import events, features, labels, metrics
from latelabel.session import prepare, scratch_path
from latelabel.sources import topics
from latelabel.streaming.state import BATCH_COL, BatchLog, KeyedLog, TopicLogs, once

PICK_UP_SCHEMA = (
    "received_at timestamp, trip_id string, pick_up_at timestamp, passenger_count int, "
    "pick_up_longitude double, pick_up_latitude double, drop_off_longitude double, "
    "drop_off_latitude double, partition int, offset bigint"
)
DROP_OFF_SCHEMA = "received_at timestamp, trip_id string, drop_off_at timestamp, partition int, offset bigint"
PREDICTION_SCHEMA = (
    f"received_at timestamp, trip_id string, model string, features {topics.FEATURES_TYPE}, "
    "prediction double, partition int, offset bigint"
)
COMPLETED_SCHEMA = (
    "trip_id string, received_at timestamp, drop_off_at timestamp, pick_up_at timestamp, "
    "pick_up_hour int, l1_distance double, duration double"
)
QUEUE_SCHEMA = f"trip_id string, model string, features {topics.FEATURES_TYPE}, duration double"
ERRORS_SCHEMA = (
    "trip_id string, model string, prediction double, duration double, drop_off_at timestamp, "
    "pick_up_hour int, abs_error double"
)
# What each batch adds to the sums; counts of rows and lags (in microseconds) can be negative.
HOURLY_PARTS_SCHEMA = "pick_up_hour int, n_rows bigint, n_ok bigint, speed_sum double"
PERF_PARTS_SCHEMA = "model string, err_sum double, err_n bigint"
TREND_PARTS_SCHEMA = "model string, step_start timestamp, err_sum double, err_n bigint"
OPS_PARTS_SCHEMA = "rows bigint, completed bigint, lag_sum decimal(38,0), lag_n bigint"
METRICS_SCHEMA = "metric string, model string, value double, change double"
TRIP_STATE_SCHEMA = (
    "trip_id string, pick_up_received_at timestamp, pick_up_at timestamp, drop_off_at timestamp, "
    "duration double, models_scored bigint, last_prediction_at timestamp, status string"
)


@dataclass
class TopicPaths:
    """Where the three topic captures land as files."""

    pick_ups: str | None
    drop_offs: str | None
    predictions: str | None

    @classmethod
    def in_folder(cls, tables_dir: str) -> "TopicPaths":
        return cls(
            topics.topic_path(tables_dir, topics.PICK_UPS),
            topics.topic_path(tables_dir, topics.DROP_OFFS),
            topics.topic_path(tables_dir, topics.PREDICTIONS),
        )


_TRIPS = (topics.PICK_UPS, topics.DROP_OFFS)
_ALL = (*_TRIPS, topics.PREDICTIONS)
# The maintained results and the topics each needs.
RESULTS = {
    "first_seen": (topics.PICK_UPS,),
    "trip_state": _ALL,
    "completed": _TRIPS,
    "queue": _ALL,
    "errors": _ALL,
    "hourly_speed": _TRIPS,
    "model_perf": _ALL,
    "model_perf_trend": _ALL,
    "ops_perf": _ALL,
    "metrics": _ALL,
}


def _now(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.where(F.col(BATCH_COL) == batch_id)


def _before(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.where(F.col(BATCH_COL) < batch_id)


class TripService:
    """The maintained tables of one service run, under ``work_dir``.

    ``results`` names the tables to keep current (all of ``RESULTS`` by
    default); the records of the topics these need, rejected ones included, are
    always kept.
    """

    def __init__(self, spark: SparkSession, work_dir: str, results=RESULTS):
        unknown = set(results) - set(RESULTS)
        if unknown:
            raise ValueError(f"unknown results: {sorted(unknown)}")
        self.results = set(results)
        if "metrics" in self.results:
            self.results |= {"model_perf", "ops_perf"}
        self.spark = prepare(spark)
        w = work_dir.rstrip("/")
        self.work_dir = w
        # Records are laid out by trip bucket: a batch reads only its trips' buckets.
        self.topics = {topic for result in self.results for topic in RESULTS[result]}
        self.records_read = TopicLogs(spark, f"{w}/records", {
            topics.PICK_UPS: PICK_UP_SCHEMA, topics.DROP_OFFS: DROP_OFF_SCHEMA, topics.PREDICTIONS: PREDICTION_SCHEMA,
        })
        self.pick_ups, self.drop_offs, self.predictions = (self.records_read.log(topic) for topic in _ALL)
        key = ["trip_id"]
        self.first_seen = KeyedLog(spark, f"{w}/first_seen", PICK_UP_SCHEMA, key)
        self.completed = KeyedLog(spark, f"{w}/completed_trips", COMPLETED_SCHEMA, key)
        self.queue = KeyedLog(spark, f"{w}/learning_queue", QUEUE_SCHEMA, key)
        self.errors = KeyedLog(spark, f"{w}/prediction_errors", ERRORS_SCHEMA, key)
        self.hourly_parts = BatchLog(spark, f"{w}/hourly_parts", HOURLY_PARTS_SCHEMA)
        self.perf_parts = BatchLog(spark, f"{w}/perf_parts", PERF_PARTS_SCHEMA)
        self.trend_parts = BatchLog(spark, f"{w}/trend_parts", TREND_PARTS_SCHEMA)
        self.ops_parts = BatchLog(spark, f"{w}/ops_parts", OPS_PARTS_SCHEMA)
        self.trip_state = KeyedLog(spark, f"{w}/trip_state", TRIP_STATE_SCHEMA, key)
        self.metrics = BatchLog(spark, f"{w}/metrics", METRICS_SCHEMA)

    # -- the stream ---------------------------------------------------------
    def records(self, paths: TopicPaths, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topics that are needed as one stream of typed and rejected records."""
        stream = None
        for topic, path in zip(_ALL, (paths.pick_ups, paths.drop_offs, paths.predictions)):
            if path is None or topic not in self.topics:
                continue
            raw = topics.read_topic(self.spark, path, streaming=True, max_files_per_trigger=max_files_per_trigger)
            part = topics.typed_records(raw, topic).withColumn("topic", F.lit(topic))
            if "queue" not in self.results:
                part = part.drop("features")  # decoded only for the result that has them
            stream = part if stream is None else stream.unionByName(part, allowMissingColumns=True)
        return stream

    def run(self, paths: TopicPaths, max_files_per_trigger: int | None = None, checkpoint: str | None = None):
        """Process every record available now, then stop; resumes from ``checkpoint``."""
        query = (
            self.records(paths, max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint or f"{self.work_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self

    # -- one micro-batch ----------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._ingest(batch, batch_id)
        self._refresh(batch_id)

    def _ingest(self, batch: DataFrame, batch_id: int) -> None:
        self.records_read.write(batch, batch_id)

    def quarantine(self) -> DataFrame:
        """Every rejected record read so far, with the first reason that applies."""
        pick_ups, drop_offs, predictions = (self.records_read.log(topic).rejected() for topic in _ALL)
        return pick_ups.unionByName(drop_offs).unionByName(predictions)

    def _touched(self, batch_id: int) -> DataFrame | None:
        """Trips whose results this batch can change; None for the first batch, which can change all.

        A trip touched only by predictions matters only once it has a pick-up
        or a drop-off; skipping the others keeps a trip that is scored all the
        time but never travels (a health probe) from being recomputed in every
        batch.
        """
        if batch_id == 0:
            return None

        def ids(log: BatchLog) -> DataFrame:
            return _now(log.read(upto=batch_id), batch_id).select("trip_id")

        scored = ids(self.predictions).distinct()
        travelled = self.pick_ups.read_trips(scored, batch_id).select("trip_id").unionByName(
            self.drop_offs.read_trips(scored, batch_id).select("trip_id")
        )
        return ids(self.pick_ups).unionByName(ids(self.drop_offs)).unionByName(travelled).distinct()

    def _refresh(self, batch_id: int) -> None:
        touched = self._touched(batch_id)
        if touched is not None:
            touched = touched.persist()
        want = self.results
        # Copies of a record change no first record, last answer or count of models, so these are read as they are.
        pick_ups, drop_offs, answers = (
            log.read_trips(touched, batch_id) for log in (self.pick_ups, self.drop_offs, self.predictions)
        )
        pu, do = once(pick_ups), once(drop_offs)
        pr = once(answers if "queue" in want else answers.drop("features"))
        completed = labels.completed_trips(do, pu)
        if want & {"first_seen", "trip_state"}:
            first = events.first_seen(pick_ups)
            if "first_seen" in want:
                self.first_seen.upsert(first, touched, batch_id)
            if "trip_state" in want:
                self.trip_state.upsert(events.trip_state(first, drop_offs, answers), touched, batch_id)
        if "completed" in want:
            self.completed.upsert(completed, touched, batch_id)
        if "queue" in want:
            self.queue.upsert(labels.learning_queue(pr, completed), touched, batch_id)
        if "errors" in want:
            self.errors.upsert(labels.prediction_errors(pr, completed), touched, batch_id)
        if want & {"hourly_speed", "model_perf", "model_perf_trend", "ops_perf"}:
            self._add(pu, do, pr, answers, batch_id)
        if "metrics" in want:
            self._publish_metrics(batch_id)
        if touched is not None:
            touched.unpersist()

    def _add(self, pu: DataFrame, do: DataFrame, pr: DataFrame, answers: DataFrame, batch_id: int) -> None:
        """Add to the sums what the batch's records bring, alone or paired with earlier ones."""
        want, later = self.results, batch_id > 0
        completed = new_completed = labels.completed_trips(do, pu)
        if later:
            new_completed = labels.completed_trips(_now(do, batch_id), pu).unionByName(
                labels.completed_trips(_before(do, batch_id), _now(pu, batch_id), keep_orphans=False)
            )
        if "hourly_speed" in want:
            speed = features.trip_speed(new_completed)
            parts = new_completed.groupBy("pick_up_hour").agg(
                F.count(F.lit(1)).alias("n_rows"), F.count(speed).alias("n_ok"), F.sum(speed).alias("speed_sum")
            )
            if later:
                # Drop-offs that were without a pick-up until now leave the NULL hour.
                found = events.orphan_drop_offs(_before(do, batch_id), _before(pu, batch_id)).join(
                    _now(pu, batch_id), "trip_id", "left_semi"
                )
                parts = parts.unionByName(found.agg((-F.count(F.lit(1))).alias("n_rows")), allowMissingColumns=True)
            self.hourly_parts.write(parts, batch_id)
        if want & {"model_perf", "model_perf_trend"}:
            errors = labels.prediction_errors(_now(pr, batch_id) if later else pr, completed)
            if later:
                errors = errors.unionByName(labels.prediction_errors(_before(pr, batch_id), new_completed))
            # Both results sum the same errors, so these are reduced once, to hours.
            by_hour = errors.groupBy(
                "model", F.when(F.col("abs_error").isNotNull(), hour_start(F.col("drop_off_at"))).alias("step_start")
            ).agg(F.sum("abs_error").alias("err_sum"), F.count("abs_error").alias("err_n"))
            self.trend_parts.write(by_hour, batch_id)
            if "model_perf" in want:
                parts = _now(self.trend_parts.read(), batch_id).groupBy("model")
                self.perf_parts.write(parts.agg(F.sum("err_sum").alias("err_sum"), F.sum("err_n").alias("err_n")), batch_id)
        if "ops_perf" in want:
            def summary(some, sign: int) -> DataFrame:
                status = metrics.trip_status(some(pu), some(do), some(answers))
                lag = F.unix_micros("last_prediction_at") - F.unix_micros("pick_up_received_at")
                return status.agg(
                    (sign * F.count(F.lit(1))).alias("rows"),
                    (sign * F.count("drop_off_at")).alias("completed"),
                    (sign * F.coalesce(F.sum(lag.cast("decimal(28,0)")), F.lit(0))).cast("decimal(38,0)").alias("lag_sum"),
                    (sign * F.count(lag)).alias("lag_n"),
                )

            parts = summary(lambda rows: rows, 1)
            if later:
                parts = parts.unionByName(summary(lambda rows: _before(rows, batch_id), -1))
            self.ops_parts.write(parts, batch_id)

    def _publish_metrics(self, batch_id: int) -> None:
        """The monitoring table after this batch, with each model's change."""
        perf = self.model_perf(upto=batch_id)
        ops = self.ops_perf(upto=batch_id)
        previous = self.metrics.read(before=batch_id)
        last_id = previous.agg(F.max("batch_id")).scalar()
        before = previous.where(F.col("batch_id") == last_id).select(
            "metric", "model", F.col("value").alias("_prev")
        )
        now = perf.select(
            F.lit("mean_absolute_error").alias("metric"), "model", F.col("mean_absolute_error").alias("value")
        ).unionByName(
            ops.select(
                F.inline(
                    F.array(
                        F.struct(F.lit("prediction_lag").alias("metric"), F.col("prediction_lag").alias("value")),
                        F.struct(F.lit("trips_completed").alias("metric"), F.col("trips_completed").cast("double").alias("value")),
                        F.struct(F.lit("trips_in_progress").alias("metric"), F.col("trips_in_progress").cast("double").alias("value")),
                    )
                )
            ).select("metric", F.lit(None).cast("string").alias("model"), "value")
        )
        same = (now["metric"] == before["metric"]) & now["model"].eqNullSafe(before["model"])
        joined = now.join(before, same, "left").select(now["metric"], now["model"], "value", "_prev")
        change = F.when(F.col("metric") == "mean_absolute_error", F.col("value") - F.col("_prev"))
        self.metrics.write(joined.select("metric", "model", "value", change.alias("change")), batch_id)

    # -- readers ------------------------------------------------------------
    def hourly_speed(self, upto: int | None = None) -> DataFrame:
        agg = self.hourly_parts.read(upto=upto).groupBy("pick_up_hour").agg(
            F.sum("n_rows").alias("_rows"), F.sum("n_ok").alias("_n"), F.sum("speed_sum").alias("_s")
        )
        return agg.where(F.col("_rows") > 0).select(
            "pick_up_hour", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_speed_by_hour")
        )

    def model_perf(self, upto: int | None = None) -> DataFrame:
        agg = self.perf_parts.read(upto=upto).groupBy("model").agg(
            F.sum("err_sum").alias("_s"), F.sum("err_n").alias("_n")
        )
        return agg.select(
            "model", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("mean_absolute_error")
        )

    def model_perf_trend(self, upto: int | None = None) -> DataFrame:
        per_step = self.trend_parts.read(upto=upto).where("err_n > 0").groupBy("model", "step_start").agg(
            F.sum("err_sum").alias("_s"), F.sum("err_n").alias("_n")
        )
        running = Window.partitionBy("model").orderBy("step_start").rowsBetween(Window.unboundedPreceding, 0)
        out = per_step.select(
            "model",
            "step_start",
            F.sum("_n").over(running).cast("long").alias("n_to_date"),
            (F.sum("_s").over(running) / F.sum("_n").over(running)).alias("mae_to_date"),
        )
        prev = Window.partitionBy("model").orderBy("step_start")
        return out.withColumn("mae_change", F.col("mae_to_date") - F.lag("mae_to_date").over(prev))

    def ops_perf(self, upto: int | None = None) -> DataFrame:
        agg = self.ops_parts.read(upto=upto).agg(
            F.sum("rows").alias("_rows"),
            F.sum("completed").alias("_done"),
            F.sum("lag_sum").alias("_ls"),
            F.sum("lag_n").alias("_ln"),
        )
        return agg.select(
            F.when(F.col("_ln") > 0, F.col("_ls").cast("double") / F.col("_ln") / 1e6).alias("prediction_lag"),
            F.coalesce(F.col("_done"), F.lit(0)).cast("long").alias("trips_completed"),
            (F.coalesce(F.col("_rows"), F.lit(0)) - F.coalesce(F.col("_done"), F.lit(0))).cast("long").alias(
                "trips_in_progress"
            ),
        )

    def latest_metrics(self) -> DataFrame:
        log = self.metrics.read()
        last = log.agg(F.max("batch_id")).scalar()
        return log.where(F.col("batch_id") == last).drop("batch_id")


def run_service(spark: SparkSession, tables_dir: str, name: str, results=RESULTS) -> TripService:
    """Run the services over the topic captures of ``tables_dir`` in a fresh folder."""
    service = TripService(spark, scratch_path(spark, name), results)
    return service.run(TopicPaths.in_folder(tables_dir))


class IngestService(TripService):
    """Only decoding: typed pick-ups, drop-offs and predictions plus quarantine,
    appended per micro-batch and resumable from the checkpoint."""

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._ingest(batch, batch_id)
