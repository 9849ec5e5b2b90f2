"""Operators over the typed event tables: first records, repeats and gaps.

Per-key "first row" selections use ``min_by`` in a hash aggregate rather than a
``row_number`` window: the aggregate combines map-side, so a trip with millions
of repeated records is reduced before the shuffle instead of being sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelabel.functions.time import seconds_between
from latelabel.operators.sequence import number_rows
from latelabel.sources.topics import PICK_UP_COLUMNS

ARRIVAL_ORDER = ("received_at", "partition", "offset")


def arrival_key() -> Column:
    """Order of arrival: record time, then partition, then offset."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def earliest_per_key(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each key, the columns of its earliest row in arrival order."""
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(row, arrival_key()).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns if c not in keys])


def first_seen(pick_ups: DataFrame) -> DataFrame:
    """One pick-up per trip: its earliest record, whatever later re-sends hold."""
    out = earliest_per_key(pick_ups, ["trip_id"], PICK_UP_COLUMNS)
    return out.select(*PICK_UP_COLUMNS)


def duplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Trip-model pairs scored more than once, with their spread."""
    return (
        predictions.groupBy("trip_id", "model")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("prediction").alias("distinct_predictions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min_by("prediction", arrival_key()).alias("first_prediction"),
        )
        .where(F.col("records") >= 2)
    )


def pending_pick_ups(pick_ups: DataFrame, predictions: DataFrame) -> DataFrame:
    """Pick-up rows of trips that no model has scored.

    A ``left_anti`` join rather than ``NOT IN``: it ignores NULL keys and can
    run as a shuffled hash join instead of a forced broadcast.
    """
    scored = predictions.select("trip_id")
    return pick_ups.join(scored, "trip_id", "left_anti").select(*pick_ups.columns)


def orphan_drop_offs(drop_offs: DataFrame, pick_ups: DataFrame) -> DataFrame:
    """Drop-off rows whose trip has no accepted pick-up record."""
    return drop_offs.join(pick_ups.select("trip_id"), "trip_id", "left_anti").select(
        *drop_offs.columns
    )


def earliest_drop_offs(drop_offs: DataFrame) -> DataFrame:
    """Per trip, the earliest drop-off row that carries a time.

    Columns: trip_id, drop_off_at, drop_off_received_at.
    """
    timed = drop_offs.where(F.col("drop_off_at").isNotNull())
    out = earliest_per_key(timed, ["trip_id"], ["trip_id", "drop_off_at", "received_at"])
    return out.withColumnRenamed("received_at", "drop_off_received_at")


def open_trips(first_seen_pick_ups: DataFrame, drop_offs: DataFrame) -> DataFrame:
    """First-seen pick-ups that no timed drop-off has closed yet."""
    closed = drop_offs.where(F.col("drop_off_at").isNotNull()).select("trip_id")
    return first_seen_pick_ups.join(closed, "trip_id", "left_anti").select(
        "trip_id", "received_at", "pick_up_at"
    )


PICK_UP_KIND = "pick_up"
DROP_OFF_KIND = "drop_off"


def event_timeline(pick_ups: DataFrame, drop_offs: DataFrame) -> DataFrame:
    """Pick-ups and drop-offs as one numbered sequence in event-time order.

    Events without a time, and events before the first pick-up, are left out.
    Order: event time, pick-ups before drop-offs, trip id.
    """
    events = pick_ups.select(
        F.col("pick_up_at").alias("event_at"),
        F.lit(PICK_UP_KIND).alias("kind"),
        F.lit(0).alias("kind_order"),
        "trip_id",
        "partition",
        "offset",
    ).unionByName(
        drop_offs.select(
            F.col("drop_off_at").alias("event_at"),
            F.lit(DROP_OFF_KIND).alias("kind"),
            F.lit(1).alias("kind_order"),
            "trip_id",
            "partition",
            "offset",
        )
    )
    start = pick_ups.agg(F.min("pick_up_at")).scalar()
    kept = events.where(F.col("event_at").isNotNull() & (F.col("event_at") >= start))
    numbered = number_rows(
        kept,
        [F.col("event_at"), F.col("kind_order"), F.col("trip_id")],
        tie_breaker=F.xxhash64("kind_order", "partition", "offset"),
    )
    return numbered.select("seq", "event_at", "kind", "trip_id")


def trip_state(
    first_seen_pick_ups: DataFrame, drop_offs: DataFrame, predictions: DataFrame
) -> DataFrame:
    """One row per trip seen in pick-ups or drop-offs, with its current status.

    Every input is first reduced to one row per trip, so the joins are
    one-to-one on ``trip_id`` and share its hash partitioning.
    """
    starts = first_seen_pick_ups.select(
        "trip_id",
        F.col("received_at").alias("pick_up_received_at"),
        "pick_up_at",
        F.lit(True).alias("_picked_up"),
    )
    drop_trips = drop_offs.groupBy("trip_id").agg(
        F.min_by(
            F.when(F.col("drop_off_at").isNotNull(), F.col("drop_off_at")),
            F.struct(F.col("drop_off_at").isNull(), *[F.col(c) for c in ARRIVAL_ORDER]),
        ).alias("drop_off_at")
    )
    scoring = predictions.groupBy("trip_id").agg(
        F.count_distinct("model").alias("models_scored"),
        F.max("received_at").alias("last_prediction_at"),
    )
    merged = starts.join(drop_trips, "trip_id", "full_outer").join(scoring, "trip_id", "left")
    status = (
        F.when(F.col("_picked_up").isNull(), F.lit("orphan"))
        .when(F.col("drop_off_at").isNotNull(), F.lit("completed"))
        .otherwise(F.lit("open"))
    )
    return merged.select(
        "trip_id",
        "pick_up_received_at",
        "pick_up_at",
        "drop_off_at",
        seconds_between(F.col("pick_up_at"), F.col("drop_off_at")).alias("duration"),
        F.coalesce(F.col("models_scored"), F.lit(0).cast("long")).alias("models_scored"),
        "last_prediction_at",
        status.alias("status"),
    )
