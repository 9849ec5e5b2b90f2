"""Topics in the Kafka record layout: reading, validating and decoding them.

A topic is read either as files holding captured records or live from a broker,
always with the same fixed record schema ``(key, value, partition, offset,
timestamp)``.  Each record is classified once: accepted records are decoded
into typed rows, rejected ones keep their raw bytes and the first reason that
applies, so that nothing is silently lost.

A capture may hold the same (partition, offset) twice.  Such copies are equal
byte for byte, so one is kept; producer retries, which repeat a record at a new
offset, are genuine records and stay.  Deduplication runs on the narrow typed
rows, after decoding, so the shuffle never carries the raw payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelabel.functions.decode import (
    ROOT,
    iso_datetime,
    is_one_object,
    json_double,
    json_int,
    json_string,
    parsed_alone,
    usual_double,
    utf8_text,
    written_int,
)

# Fixed record schema of every topic, as the Kafka source exposes it.
RECORD_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
RECORD_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]

# Topic names and the capture tables that hold them.
PICK_UPS = "pick-ups"
DROP_OFFS = "drop-offs"
PREDICTIONS = "predictions"
TOPIC_TABLES = {
    PICK_UPS: "pick_up_events",
    DROP_OFFS: "drop_off_events",
    PREDICTIONS: "prediction_events",
}

# Rejection reasons, in the order they are tested.
NULL_KEY = "null_key"
KEY_NOT_UTF8 = "key_not_utf8"
VALUE_NOT_UTF8 = "value_not_utf8"
VALUE_NOT_JSON = "value_not_json"
KEY_FORMAT = "key_format"

# Composite key of the prediction log: trip id and model name joined by '#'.
KEY_SEPARATOR = "#"
PREDICTION_KEY_PATTERN = r"^[^#]+#[^#]+$"

FEATURES_TYPE = (
    "struct<passenger_count:int,is_weekend:boolean,l1_distance:double,"
    "avg_speed_by_hour:double,hour_cos:double,hour_sin:double>"
)
FEATURE_FIELDS = (
    ("passenger_count", "int"),
    ("is_weekend", "boolean"),
    ("l1_distance", "double"),
    ("avg_speed_by_hour", "double"),
    ("hour_cos", "double"),
    ("hour_sin", "double"),
)

# The fields of a pick-up's value, with the types they usually have in JSON.
PICK_UP_VALUE = (
    "pickup_datetime string, passenger_count int, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double"
)

PICK_UP_COLUMNS = [
    "received_at",
    "trip_id",
    "pick_up_at",
    "passenger_count",
    "pick_up_longitude",
    "pick_up_latitude",
    "drop_off_longitude",
    "drop_off_latitude",
    "partition",
    "offset",
]
DROP_OFF_COLUMNS = ["received_at", "trip_id", "drop_off_at", "partition", "offset"]
PREDICTION_COLUMNS = [
    "received_at",
    "trip_id",
    "model",
    "features",
    "prediction",
    "partition",
    "offset",
]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "received_at", "key", "value", "reason"]


def read_topic(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read captured records of one topic from parquet files.

    With ``streaming=True`` the files are read as a stream, so new capture
    files are picked up as they land.
    """
    if not streaming:
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "*" not in path and _is_file(spark, path):
        # A single capture file: stream its folder, restricted to that file name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file rather than a folder of part files; raises if it is missing."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isFile())


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Read a topic from a broker, projected to the same record schema.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select("key", "value", "partition", "offset", "timestamp")


def topic_path(tables_dir: str, topic: str) -> str:
    return f"{tables_dir.rstrip('/')}/{TOPIC_TABLES[topic]}.parquet"


def load_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return read_topic(spark, topic_path(tables_dir, topic))


def classify_records(raw: DataFrame, topic: str) -> DataFrame:
    """Add ``key_text``, ``value_text``, ``doc`` (the parsed value) and ``reason``.

    ``reason`` is NULL for accepted records, else the first rejection reason:
    NULL key, key not UTF-8, value not UTF-8, value not a JSON object and, for
    the prediction log only, a key that is not ``trip#model``.
    """
    key_text = utf8_text(F.col("key"))
    value_text = utf8_text(F.col("value"))
    staged = raw.select(
        "*",
        key_text.alias("key_text"),
        value_text.alias("value_text"),
    ).withColumn("doc", parsed_alone(F.col("value_text")))
    reason = (
        F.when(F.col("key").isNull(), F.lit(NULL_KEY))
        .when(F.col("key_text").isNull(), F.lit(KEY_NOT_UTF8))
        .when(F.col("value").isNotNull() & F.col("value_text").isNull(), F.lit(VALUE_NOT_UTF8))
        .when(~F.coalesce(is_one_object(F.col("value_text"), F.col("doc")), F.lit(False)),
              F.lit(VALUE_NOT_JSON))
    )
    if topic == PREDICTIONS:
        reason = reason.when(~F.col("key_text").rlike(PREDICTION_KEY_PATTERN), F.lit(KEY_FORMAT))
    return staged.withColumn("reason", reason)


def _dedupe_copies(df: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Copies of a record are equal byte for byte, so their decoded rows are
    equal too and a hash ``distinct`` over the typed columns keeps one: it
    combines map-side and needs no sort.
    """
    return df.distinct()


def _accepted(records: DataFrame, columns: list[str], dedupe: bool) -> DataFrame:
    """Typed rows of the accepted records, each value parsed exactly once.

    The reason and the fields come out of the same projections, and a record
    yields zero or one row through ``inline``, so there is no filter that the
    optimizer could push (with a second parse) below the projection.
    """
    row = F.struct(*[F.col(c) for c in columns])
    typed = records.select(F.inline(F.when(F.col("reason").isNull(), F.array(row))))
    return _dedupe_copies(typed) if dedupe else typed


def pick_up_fields(doc: Column) -> list[Column]:
    """Fields of a pick-up; needs those that have their usual types as ``_usual``."""
    usual = F.col("_usual")

    def coordinate(field: str) -> Column:
        return usual_double(usual[field], doc, f"{ROOT}.{field}")

    return [
        F.col("timestamp").alias("received_at"),
        F.col("key_text").alias("trip_id"),
        iso_datetime(usual["pickup_datetime"]).alias("pick_up_at"),
        F.coalesce(usual["passenger_count"], json_int(doc, f"{ROOT}.passenger_count")).alias("passenger_count"),
        coordinate("pickup_longitude").alias("pick_up_longitude"),
        coordinate("pickup_latitude").alias("pick_up_latitude"),
        coordinate("dropoff_longitude").alias("drop_off_longitude"),
        coordinate("dropoff_latitude").alias("drop_off_latitude"),
    ]


def decode_pick_ups(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed pick-up rows from the accepted records of the pick-ups topic.

    Missing, null or unconvertible fields give NULL in their column only.
    """
    return _accepted(typed_records(raw, PICK_UPS), PICK_UP_COLUMNS, dedupe)


def drop_off_fields(doc: Column) -> list[Column]:
    return [
        F.col("timestamp").alias("received_at"),
        F.col("key_text").alias("trip_id"),
        iso_datetime(json_string(doc, f"{ROOT}.drop_off_datetime")).alias("drop_off_at"),
    ]


def decode_drop_offs(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed drop-off rows; only the field ``drop_off_datetime`` is read."""
    return _accepted(typed_records(raw, DROP_OFFS), DROP_OFF_COLUMNS, dedupe)


# The logged feature object as it is read, all fields at once; integers stay text, so that fractions aren't cut off.
_LOGGED_FEATURES = "struct<" + ",".join(f"{name}:{'string' if kind == 'int' else kind}" for name, kind in FEATURE_FIELDS) + ">"


def prediction_fields(doc: Column) -> list[Column]:
    """Fields of the prediction log; needs the logged feature object as ``_features``."""
    obj = F.col("_features")

    def field(name, type_name):
        return (written_int(obj[name]) if type_name == "int" else obj[name]).alias(name)

    return [
        F.col("timestamp").alias("received_at"),
        F.split_part(F.col("key_text"), F.lit(KEY_SEPARATOR), F.lit(1)).alias("trip_id"),
        F.split_part(F.col("key_text"), F.lit(KEY_SEPARATOR), F.lit(2)).alias("model"),
        F.when(obj.isNotNull(), F.struct(*[field(n, t) for n, t in FEATURE_FIELDS])).alias("features"),
        json_double(doc, f"{ROOT}.prediction").alias("prediction"),
    ]


def decode_predictions(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Prediction log rows: trip, model, logged features and prediction."""
    return _accepted(typed_records(raw, PREDICTIONS), PREDICTION_COLUMNS, dedupe)


_FIELDS = {PICK_UPS: pick_up_fields, DROP_OFFS: drop_off_fields, PREDICTIONS: prediction_fields}


def typed_records(raw: DataFrame, topic: str) -> DataFrame:
    """Every record of a topic in one pass: its typed columns, or why it is rejected.

    ``reason`` is NULL for accepted records; only rejected ones keep ``key`` and ``value``.
    """
    staged = classify_records(raw, topic)
    if topic == PICK_UPS:
        # All fields at once; only what has another form, such as a number in a string, is read from ``doc``.
        accepted = F.when(F.col("reason").isNull(), F.col("value_text"))
        staged = staged.withColumn("_usual", F.from_json(accepted, PICK_UP_VALUE))
    if topic == PREDICTIONS:
        # The feature object is read once, in its own projection, with the types of its fields.
        staged = staged.withColumn("_features", F.try_variant_get(F.col("doc"), f"{ROOT}.features", _LOGGED_FEATURES))
    kept = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("key", "value")]
    return staged.select(*_FIELDS[topic](F.col("doc")), "partition", "offset", *kept, "reason")


DECODERS = {
    PICK_UPS: decode_pick_ups,
    DROP_OFFS: decode_drop_offs,
    PREDICTIONS: decode_predictions,
}


def rejected_records(raw: DataFrame, topic: str, dedupe: bool = True) -> DataFrame:
    """Records of one topic that decoding rejects, with the first reason."""
    rejected = classify_records(raw, topic).where(F.col("reason").isNotNull()).select(
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.col("timestamp").alias("received_at"),
        "key",
        "value",
        "reason",
    )
    return _dedupe_copies(rejected) if dedupe else rejected


def quarantine(raws: dict[str, DataFrame]) -> DataFrame:
    """Rejected records of several topics in one table."""
    parts = [rejected_records(raw, topic) for topic, raw in raws.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def scorable(name: Column) -> Column:
    """Whether a trip id or model name can be part of a prediction record's key."""
    return (name != "") & ~name.contains(KEY_SEPARATOR)


def prediction_records(scored: DataFrame) -> DataFrame:
    """Prediction log records for scored trips: key ``trip#model``, JSON value.

    ``scored`` has trip_id, model, the six feature columns and prediction.  The
    value holds the exact features that were scored and the prediction, with
    NULL features written as JSON null.  Rows whose trip id or model name is
    empty or contains the key separator are refused (dropped), since their key
    could not be split back.
    """
    names = [name for name, _ in FEATURE_FIELDS]
    features = F.struct(*[F.col(n) for n in names])
    value = F.to_json(
        F.struct(features.alias("features"), F.col("prediction").alias("prediction")),
        {"ignoreNullFields": "false"},
    )
    key = F.concat_ws(KEY_SEPARATOR, F.col("trip_id"), F.col("model"))
    return scored.where(scorable(F.col("trip_id")) & scorable(F.col("model"))).select(
        "trip_id",
        "model",
        features.alias("features"),
        "prediction",
        F.encode(key, "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )
