"""Decode the topic captures once and keep the typed tables.

Decoding JSON is the dominant per-record cost of every report, so a
deployment decodes each capture once and points the reports at the typed
tables.  They are written partitioned by the UTC date of receipt, so a report
over a time range reads only its days.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from latelabel.sources import topics
from latelabel.sources.tables import TYPED_TABLES, Tables


def write_typed_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write pick_ups, drop_offs, predictions and quarantine under ``out_dir``.

    Existing output is never replaced: writing into a folder that already
    holds a table fails.  Returns the path of each table written.
    """
    t = Tables(spark, tables_dir)
    frames = {
        "pick_ups": t.pick_ups,
        "drop_offs": t.drop_offs,
        "predictions": t.predictions,
        "quarantine": topics.quarantine({name: t.raw(name) for name in topics.TOPIC_TABLES}),
    }
    out = {}
    for name, df in frames.items():
        path = f"{out_dir.rstrip('/')}/{TYPED_TABLES[name]}"
        df.withColumn("received_date", F.to_date("received_at")).write.mode("errorifexists").partitionBy(
            "received_date"
        ).parquet(path)
        out[name] = path
    return out
