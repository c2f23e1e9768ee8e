"""Spark session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_local_checkpoint_base: dict[int, str] = {}


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "botwatch", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """A session configured for the click jobs: UTC, AQE with skew handling, no UI.

    Streaming window state is kept in RocksDB (off the JVM heap, spilling to local
    disk and checkpointed incrementally) unless ``rocksdb_state`` is false.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh temporary
    folder is taken once per session; on a cluster an absent setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    key = id(spark.sparkContext)
    if key in _local_checkpoint_base:
        return _local_checkpoint_base[key]
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    base = tempfile.mkdtemp(prefix="botwatch-")
    spark.sparkContext.setCheckpointDir(base + "/rdd")
    _local_checkpoint_base[key] = base
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint base for one run of a job."""
    return f"{checkpoint_base(spark)}/botwatch/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new working folder: computed once, and unchanged by later writes to its inputs."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
