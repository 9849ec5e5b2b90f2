"""A labelled trip table replayed as topic events.

Each trip becomes a pick-up event without its label and, when the duration is
known, a drop-off event at pick-up time plus duration, both under one
zero-padded trip id.  ``encode_trip_events`` writes them in the wire format the
ingest jobs read, so a trip history can drive the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.sources.topics import DROP_OFFS, PICK_UPS

SPLIT_COLUMNS = [
    "kind",
    "trip_id",
    "event_at",
    "passenger_count",
    "pick_up_longitude",
    "pick_up_latitude",
    "drop_off_longitude",
    "drop_off_latitude",
]
# Zoneless ISO-8601 text written for event times.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def trip_id(trip_no, width: int = 9):
    """Decimal trip number left-padded with zeros; never cut when longer."""
    return F.format_string(f"%0{int(width)}d", trip_no)


def split_trip_events(trips: DataFrame, id_width: int = 9) -> DataFrame:
    """One pick-up event per trip row and one drop-off event per known end."""
    tid = trip_id(F.col("trip_no"), id_width)
    pick_ups = trips.select(
        F.lit("pick_up").alias("kind"),
        tid.alias("trip_id"),
        F.col("pickup_datetime").alias("event_at"),
        "passenger_count",
        F.col("pickup_longitude").alias("pick_up_longitude"),
        F.col("pickup_latitude").alias("pick_up_latitude"),
        F.col("dropoff_longitude").alias("drop_off_longitude"),
        F.col("dropoff_latitude").alias("drop_off_latitude"),
    )
    ended = trips.where(F.col("pickup_datetime").isNotNull() & F.col("duration").isNotNull())
    drop_offs = ended.select(
        F.lit("drop_off").alias("kind"),
        tid.alias("trip_id"),
        F.timestamp_add("SECOND", F.col("duration"), F.col("pickup_datetime")).alias("event_at"),
        F.lit(None).cast("int").alias("passenger_count"),
        *[
            F.lit(None).cast("double").alias(c)
            for c in (
                "pick_up_longitude",
                "pick_up_latitude",
                "drop_off_longitude",
                "drop_off_latitude",
            )
        ],
    )
    return pick_ups.unionByName(drop_offs)


def _iso(ts):
    return F.date_format(ts, ISO_FORMAT)


def encode_trip_events(events: DataFrame) -> DataFrame:
    """Keyed JSON records for the pick-ups and drop-offs topics.

    NULL values are written as JSON null rather than left out.
    """
    timed = events.where(F.col("event_at").isNotNull())
    keep_nulls = {"ignoreNullFields": "false"}
    pick_up_value = F.to_json(
        F.struct(
            _iso(F.col("event_at")).alias("pickup_datetime"),
            F.col("passenger_count").alias("passenger_count"),
            F.col("pick_up_longitude").alias("pickup_longitude"),
            F.col("pick_up_latitude").alias("pickup_latitude"),
            F.col("drop_off_longitude").alias("dropoff_longitude"),
            F.col("drop_off_latitude").alias("dropoff_latitude"),
        ),
        keep_nulls,
    )
    drop_off_value = F.to_json(
        F.struct(_iso(F.col("event_at")).alias("drop_off_datetime")), keep_nulls
    )
    is_pick_up = F.col("kind") == "pick_up"
    return timed.select(
        F.when(is_pick_up, F.lit(PICK_UPS)).otherwise(F.lit(DROP_OFFS)).alias("topic"),
        F.encode(F.col("trip_id"), "UTF-8").alias("key"),
        F.encode(F.when(is_pick_up, pick_up_value).otherwise(drop_off_value), "UTF-8").alias("value"),
        F.col("event_at").alias("timestamp"),
    )


def write_trip_events(records: DataFrame, path: str, mode: str = "error") -> None:
    """Write encoded records as parquet files, one folder per topic."""
    records.write.mode(mode).partitionBy("topic").parquet(path)


def write_trip_events_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send encoded records to their topics; needs the Spark Kafka connector."""
    (
        records.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
