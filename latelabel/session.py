"""Session settings the jobs rely on.

All timestamps are handled in UTC, so every job pins the session time zone.
Checkpoints and intermediate tables go to the folder the cluster names in
``spark.checkpoint.dir``; a job never invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Where stateful streams keep their state: on disk, with one bound on memory for all stores of an executor.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Settings for the stateful streams that are started inside; a started query keeps them.

    Each batch commits every part of the state, touched or not, so the state has
    at most two parts for each core, however many partitions other jobs use.
    """
    parts = min(int(spark.conf.get(PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)
    settings = STATE_SETTINGS | {PARTITIONS: str(parts)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution on a session handed to a job."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names; other faults raise."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Read from the session.  When it is unset on a cluster this raises, because
    a machine-local folder would not survive the loss of an executor.  A
    single-machine session (``local[...]`` master) gets a fresh folder of its
    own, as tests do.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running this job"
            )
        root = tempfile.mkdtemp(prefix="latelabel-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and cut its lineage.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the job and again for the checkpoint files.
    Later stages, and any recomputation after an executor loss, read the files.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the table read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
