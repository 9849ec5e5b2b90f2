"""A folder of tables: the three topic captures, the trip history and the registry."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from latelabel.session import path_exists, prepare
from latelabel.sources import topics

TRIPS_SCHEMA = (
    "trip_no bigint, vendor_id int, pickup_datetime timestamp, passenger_count int, "
    "pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
    "dropoff_latitude double, store_and_fwd_flag string, duration bigint"
)
MODEL_SPECS_SCHEMA = "model string, family string, params string, registered_at timestamp"

# Folder names of decoded tables written by the ingest job.
TYPED_TABLES = {
    "pick_ups": "pick_ups",
    "drop_offs": "drop_offs",
    "predictions": "predictions",
    "quarantine": "quarantine",
}


@dataclass
class Tables:
    """Lazily decoded inputs of one folder; each DataFrame is built once.

    A folder without a topic's capture can hold the typed table that the ingest
    job wrote from it.  Where both exist the capture is read, so that no report
    rests on a typed table that has fallen behind.
    """

    spark: SparkSession
    tables_dir: str

    def __post_init__(self) -> None:
        prepare(self.spark)
        self.tables_dir = self.tables_dir.rstrip("/")

    def raw(self, topic: str) -> DataFrame:
        return topics.load_topic(self.spark, self.tables_dir, topic)

    def _typed(self, name: str, topic: str, columns: list[str]) -> DataFrame | None:
        path = f"{self.tables_dir}/{TYPED_TABLES[name]}"
        captured = path_exists(self.spark, topics.topic_path(self.tables_dir, topic))
        if captured or not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).select(*columns)

    @cached_property
    def pick_ups(self) -> DataFrame:
        typed = self._typed("pick_ups", topics.PICK_UPS, topics.PICK_UP_COLUMNS)
        return typed if typed is not None else topics.decode_pick_ups(self.raw(topics.PICK_UPS))

    @cached_property
    def drop_offs(self) -> DataFrame:
        typed = self._typed("drop_offs", topics.DROP_OFFS, topics.DROP_OFF_COLUMNS)
        return typed if typed is not None else topics.decode_drop_offs(self.raw(topics.DROP_OFFS))

    @cached_property
    def predictions(self) -> DataFrame:
        typed = self._typed("predictions", topics.PREDICTIONS, topics.PREDICTION_COLUMNS)
        return typed if typed is not None else topics.decode_predictions(self.raw(topics.PREDICTIONS))

    @cached_property
    def trips(self) -> DataFrame:
        return self.spark.read.schema(TRIPS_SCHEMA).parquet(f"{self.tables_dir}/trips.parquet")

    @cached_property
    def roadworks_trips(self) -> DataFrame:
        """A second trip history, in which traffic changes halfway."""
        return self.spark.read.schema(TRIPS_SCHEMA).parquet(f"{self.tables_dir}/roadworks_trips.parquet")

    @cached_property
    def model_specs(self) -> DataFrame:
        return self.spark.read.schema(MODEL_SPECS_SCHEMA).parquet(
            f"{self.tables_dir}/model_specs.parquet"
        )
