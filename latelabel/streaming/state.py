"""Tables written by micro-batches, safe against replays and restarts.

Every micro-batch writes its rows to its own folder ``batch_id=N`` with
overwrite, so a batch replayed after a failure replaces exactly what it wrote
before, and readers of earlier batches never see it twice.

``KeyedLog`` turns that into an upsert table: a batch writes the complete
current rows of every key it touched, and the current table holds, for each
key, the rows of the latest batch that wrote the key.

``TopicLogs`` keeps the typed records of several topics, written in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelabel.session import path_exists
from latelabel.sources import topics

BATCH_COL = "batch_id"
BUCKET_COL = "trip_bucket"
TRIP_BUCKETS = 16


def trip_bucket(trip_id):
    """Hash bucket of a trip id; logs are laid out by it so reads can prune."""
    return F.pmod(F.xxhash64(trip_id), F.lit(TRIP_BUCKETS)).cast("int")


class BatchLog:
    """Append-only rows, one folder per batch id.

    With ``bucketed`` the rows of a batch are also laid out by the hash bucket
    of their trip id, so that reading the trips of one micro-batch touches only
    their buckets (``read_trips``).
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucketed: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.bucketed = bucketed

    def write(self, df: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/{BATCH_COL}={int(batch_id)}"
        if self.bucketed:
            df.withColumn(BUCKET_COL, trip_bucket(F.col("trip_id"))).write.mode("overwrite").partitionBy(
                BUCKET_COL
            ).parquet(target)
        else:
            df.write.mode("overwrite").parquet(target)

    def has(self, batch_id: int) -> bool:
        """Whether a batch was written to its end."""
        return path_exists(self.spark, f"{self.path}/{BATCH_COL}={int(batch_id)}/_SUCCESS")

    def _rows(self) -> DataFrame:
        """All rows with the columns that name folders."""
        extra = f", {BUCKET_COL} int" if self.bucketed else ""
        schema = f"{self.schema}, {BATCH_COL} long{extra}"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self, before: int | None = None, upto: int | None = None) -> DataFrame:
        df = self._rows()
        if before is not None:
            df = df.where(F.col(BATCH_COL) < before)
        if upto is not None:
            df = df.where(F.col(BATCH_COL) <= upto)
        return df.drop(BUCKET_COL) if self.bucketed else df

    def read_trips(self, trips: DataFrame | None, upto: int) -> DataFrame:
        """Rows of the given trips (of all, if None) in batches up to ``upto``.

        The buckets of the trips (at most ``TRIP_BUCKETS`` numbers) are turned
        into a partition filter, so only their folders are read.
        """
        if trips is None:
            return self.read(upto=upto)
        df = self._rows().where(F.col(BATCH_COL) <= upto)
        if self.bucketed:
            wanted = [r[0] for r in trips.select(trip_bucket(F.col("trip_id"))).distinct().collect()]
            df = df.where(F.col(BUCKET_COL).isin(wanted)).drop(BUCKET_COL)
        return df.join(trips, "trip_id", "left_semi")


class TopicLogs:
    """Typed records of the topics under one folder; a batch decodes and writes them all in one pass.

    Copies of a record that a capture holds twice stay in the log; ``once`` drops them.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas

    def write(self, records: DataFrame, batch_id: int) -> None:
        records.withColumn(BUCKET_COL, trip_bucket(F.col("trip_id"))).write.mode("overwrite").partitionBy(
            "topic", BUCKET_COL
        ).parquet(f"{self.path}/{BATCH_COL}={int(batch_id)}")

    def log(self, topic: str) -> "TopicLog":
        return TopicLog(self.spark, self.path, self.schemas[topic], topic)


class TopicLog(BatchLog):
    """The accepted records of one topic, read from ``TopicLogs``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, topic: str):
        super().__init__(spark, path, schema, bucketed=True)
        self.topic = topic

    def _read(self, schema: str) -> DataFrame:
        schema = f"{schema}, reason string, {BATCH_COL} long, topic string, {BUCKET_COL} int"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).where(F.col("topic") == self.topic)

    def _rows(self) -> DataFrame:
        return self._read(self.schema).where(F.col("reason").isNull()).drop("reason", "topic")

    def rejected(self) -> DataFrame:
        """The rejected records, with their bytes and the first reason."""
        rows = self._read("partition int, offset bigint, received_at timestamp, key binary, value binary")
        return rows.where(F.col("reason").isNotNull()).select(*topics.QUARANTINE_COLUMNS).distinct()


def once(rows: DataFrame) -> DataFrame:
    """Records without their copies, with the first batch that read each."""
    return rows.groupBy(*(c for c in rows.columns if c != BATCH_COL)).agg(F.min(BATCH_COL).alias(BATCH_COL))


class KeyedLog(BatchLog):
    """Upserts by key: the latest batch that wrote a key holds its rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str]):
        super().__init__(spark, path, schema)
        self.key = key
        self.keys = BatchLog(spark, f"{self.path}/_keys", ", ".join(f"{k} string" for k in key))

    def upsert(self, rows: DataFrame, touched: DataFrame | None, batch_id: int) -> None:
        """Replace the rows of every key in ``touched`` (a key may now have none).

        ``touched`` is None for the first batch, which has nothing to replace.
        """
        self.write(rows, batch_id)
        if touched is not None:
            self.keys.write(touched.select(*self.key).distinct(), batch_id)

    def current(self, upto: int | None = None) -> DataFrame:
        """The rows whose key no later batch touched."""
        rows = self.read(upto=upto)
        # Folders starting with "_" are skipped by partition discovery.
        if path_exists(self.spark, self.keys.path):
            latest = self.keys.read(upto=upto).groupBy(*self.key).agg(F.max(BATCH_COL).alias("_latest"))
            same = [rows[k].eqNullSafe(latest[k]) for k in self.key]
            later = rows[BATCH_COL] < latest["_latest"]
            rows = rows.join(latest, [*same, later], "left_anti")
        return rows.drop(BATCH_COL)
