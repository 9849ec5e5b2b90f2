"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.session import scratch_path

#: A side of a join is broadcast up to this many rows of a few numbers each.
BROADCAST_ROWS = 1_000_000
#: Column that tells rows apart whose ids are null or shared.
ROW_KEY = "_row_key"


#: Tables written in each open ``passing_tables`` block, innermost last.
_passing: list[list[tuple]] = []


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete the tables that ``written`` makes inside the block when it ends.

    What must outlive the block is written with ``lasting=True``.  DataFrames that
    still have to read a deleted table fail, so a block ends with written results.
    """
    _passing.append([])
    try:
        yield
    finally:
        for folder, files in _passing.pop():
            files.delete(folder, True)


def written(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps read the files, so they run once and survive lost executors.
    The folder is deleted at the end of the innermost ``passing_tables`` block,
    or, outside of one and if ``lasting``, when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(folder)
    if _passing and not lasting:
        _passing[-1].append((folder, files))
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, name: str, stored: bool = False) -> DataFrame:
    """``df`` with a number of its own for every row, the same one on each read.

    ``stored`` says that ``df`` was read straight from Parquet files: a row's file
    and its place there then make the number.  Otherwise a copy is written.
    """
    if not stored:
        return written(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), name, lasting=True)
    place = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # Numbers a partition's rows from 0: few files, so one partition.
    files = written(place.select("_file").distinct().coalesce(1).withColumn("_file_no", F.monotonically_increasing_id()), name, lasting=True)
    return place.join(files, "_file").withColumn(ROW_KEY, F.shiftleft("_file_no", 40) + F.col("_row")).select(*df.columns, ROW_KEY)


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast if it is counted small; else Spark shuffles."""
    return F.broadcast(df) if df.count() <= most_rows else df
