"""Per-topic data quality summary of the captured records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelabel.sources import topics

# The main event value of each topic: the field a row is useless without.
MAIN_VALUE = {
    topics.PICK_UPS: lambda doc: topics.iso_datetime(topics.json_string(doc, f"{topics.ROOT}.pickup_datetime")),
    topics.DROP_OFFS: lambda doc: topics.iso_datetime(topics.json_string(doc, f"{topics.ROOT}.drop_off_datetime")),
    topics.PREDICTIONS: lambda doc: topics.json_double(doc, f"{topics.ROOT}.prediction"),
}


def _trip_id(topic: str):
    key = F.col("key_text")
    if topic == topics.PREDICTIONS:
        return F.split_part(key, F.lit(topics.KEY_SEPARATOR), F.lit(1))
    return key


def topic_quality_report(spark: SparkSession, raws: dict[str, DataFrame]) -> DataFrame:
    """One row per topic: captured, repeated, rejected and accepted records.

    Each capture is classified once, reduced to one row per (partition, offset)
    with its copy count, and summarised; the ingest outputs are not rebuilt.
    """
    parts = []
    for topic, raw in raws.items():
        classified = topics.classify_records(raw, topic)
        parts.append(
            classified.select(
                F.lit(topic).alias("topic"),
                "partition",
                "offset",
                F.col("reason").isNull().alias("accepted"),
                F.when(F.col("reason").isNull(), _trip_id(topic)).alias("trip_id"),
                (F.col("reason").isNull() & MAIN_VALUE[topic](F.col("doc")).isNull()).alias("missing"),
            )
        )
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part)
    per_record = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("accepted").alias("accepted"),
        F.first("trip_id").alias("trip_id"),
        F.first("missing").alias("missing"),
    )
    summary = per_record.groupBy("topic").agg(
        F.sum("copies").alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("captured_twice"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count_distinct("trip_id").alias("distinct_trips"),
        F.count(F.when(F.col("missing"), 1)).alias("missing_value"),
    )
    # The fixed list of topics, so that an empty topic still reports zeros.
    names = spark.createDataFrame([(t,) for t in raws], "topic string")
    out = names.join(summary, "topic", "left")
    counts = ["records", "captured_twice", "rejected", "accepted", "distinct_trips", "missing_value"]
    return out.select(
        "topic", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
