"""Trip features: distance, hour-of-day terms, weekend flag and hour speed.

``features_snapshot`` reproduces the served features view as it is written;
``features_point_in_time`` is the leak-free version models should learn from:
the hour speed of a trip uses only trips that had ended before it started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.functions.features import (
    hour_cos,
    hour_sin,
    is_weekend,
    l1_distance,
    pick_up_hour,
)
from latelabel.operators.asof import prior_sum_count
from latelabel.operators.events import pending_pick_ups
from latelabel.operators.labels import completed_trips

def _l1(df: DataFrame):
    return l1_distance(
        F.col("pick_up_longitude"),
        F.col("pick_up_latitude"),
        F.col("drop_off_longitude"),
        F.col("drop_off_latitude"),
    )


def distance_features(pick_ups: DataFrame) -> DataFrame:
    return pick_ups.select("trip_id", "partition", "offset", _l1(pick_ups).alias("l1_distance"))


def cyclic_features(pick_ups: DataFrame) -> DataFrame:
    hour = pick_up_hour(F.col("pick_up_at"))
    return pick_ups.select(
        "trip_id",
        "partition",
        "offset",
        hour.alias("pick_up_hour"),
        hour_cos(hour).alias("hour_cos"),
        hour_sin(hour).alias("hour_sin"),
    )


def trip_features(pick_ups: DataFrame) -> DataFrame:
    return pick_ups.select(
        "trip_id",
        "partition",
        "offset",
        "passenger_count",
        is_weekend(F.col("pick_up_at")).alias("is_weekend"),
    )


def row_features(pick_ups: DataFrame) -> DataFrame:
    """All row-level features in one projection, with ``pick_up_hour``.

    One ``select`` replaces the per-feature self-joins of a view layout.
    """
    hour = pick_up_hour(F.col("pick_up_at"))
    return pick_ups.select(
        "*",
        hour.alias("pick_up_hour"),
        is_weekend(F.col("pick_up_at")).alias("is_weekend"),
        _l1(pick_ups).alias("l1_distance"),
        hour_cos(hour).alias("hour_cos"),
        hour_sin(hour).alias("hour_sin"),
    )


def trip_speed(completed: DataFrame):
    """Per-trip speed in degrees per second; NULL for a zero or NULL duration."""
    return F.try_divide(F.col("l1_distance"), F.col("duration"))


def hourly_speed(completed: DataFrame) -> DataFrame:
    """Mean of per-trip speeds by pick-up hour, the NULL hour included."""
    return completed.groupBy("pick_up_hour").agg(
        F.avg(trip_speed(completed)).alias("avg_speed_by_hour")
    )


def features_snapshot(
    first_seen_pick_ups: DataFrame, drop_offs: DataFrame, predictions: DataFrame
) -> DataFrame:
    """The features view as written: unscored trips, hour speed over unscored trips.

    Drop-offs of scored trips find no pick-up and fall into the NULL hour, so
    the speed is usually 0 and may contain the trip's own label.
    """
    pending = pending_pick_ups(first_seen_pick_ups, predictions)
    hourly = hourly_speed(completed_trips(drop_offs, pending)).where(
        F.col("pick_up_hour").isNotNull()
    )
    feats = row_features(pending)
    # At most 24 rows, one per hour of the day: safe to broadcast at any scale.
    joined = feats.join(F.broadcast(hourly), "pick_up_hour", "left")
    return joined.select(
        "trip_id",
        "passenger_count",
        "is_weekend",
        "l1_distance",
        F.coalesce(F.col("avg_speed_by_hour"), F.lit(0.0)).alias("avg_speed_by_hour"),
        "hour_cos",
        "hour_sin",
    )


def speed_history(first_seen_pick_ups: DataFrame, drop_offs: DataFrame) -> DataFrame:
    """Completed trips usable for hour speed: distance and non-zero duration known.

    Every drop-off row counts, repeats included.
    """
    completed = completed_trips(drop_offs, first_seen_pick_ups, keep_orphans=False)
    return completed.where(
        F.col("l1_distance").isNotNull()
        & F.col("duration").isNotNull()
        & (F.col("duration") != 0)
    ).select("pick_up_hour", "drop_off_at", trip_speed(completed).alias("speed"))


def with_prior_hour_speed(
    trips: DataFrame,
    history: DataFrame,
    time_col: str = "pick_up_at",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``avg_speed_by_hour``: mean speed of same-hour trips ended before ``time_col``."""
    out = prior_sum_count(
        trips,
        history,
        key="pick_up_hour",
        query_time=time_col,
        history_time="drop_off_at",
        value="speed",
        bucket_seconds=bucket_seconds,
        sum_col="_speed_sum",
        count_col="_speed_n",
    )
    speed = F.when(F.col("_speed_n") > 0, F.col("_speed_sum") / F.col("_speed_n")).otherwise(0.0)
    return out.withColumn("avg_speed_by_hour", speed).drop("_speed_sum", "_speed_n")


def features_point_in_time(
    first_seen_pick_ups: DataFrame, drop_offs: DataFrame, bucket_seconds: int = 60
) -> DataFrame:
    """Each trip's features as known when it started (no label leakage)."""
    feats = row_features(first_seen_pick_ups)
    history = speed_history(first_seen_pick_ups, drop_offs)
    out = with_prior_hour_speed(feats, history, bucket_seconds=bucket_seconds)
    return out.select(
        "trip_id",
        "pick_up_at",
        "passenger_count",
        "is_weekend",
        "l1_distance",
        "avg_speed_by_hour",
        "hour_cos",
        "hour_sin",
    )
