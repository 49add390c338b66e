"""Session-level helpers: where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    Uses the session's ``spark.checkpoint.dir``. Only when it is unset is one
    chosen, a fresh temporary folder, and only in local mode: on a cluster no
    folder is known to be shared, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="rentlens-checkpoints-")
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/rentlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a parquet table under the checkpoint root and read it back.

    Used where a result is read several times while the tables it came from
    change (a load counts its candidates after appending them), so every read
    sees the same rows. The table lives on the shared checkpoint storage, so
    it survives lost executors; unlike an RDD checkpoint it is computed once
    and stored by column.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/rentlens/materialized/{uuid.uuid4().hex}"
    with _shuffle_files_dropped(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def _shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries run within delete their shuffle files as they end, not when the driver next collects garbage."""
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)


def cluster_settings(total_cores: int, input_bytes: int, target_partition_bytes: int = 256 << 20,
                     broadcast_bytes: int = 64 << 20) -> dict[str, str]:
    """Session settings sized for a cluster and an input size.

    Shuffle partitions start at about ``target_partition_bytes`` of input each
    (at least two per core); adaptive execution then merges small ones and
    splits skewed ones, such as a commune holding a large share of listings.
    Tables whose estimated size is under ``broadcast_bytes`` are broadcast;
    larger ones fall back to sort-merge joins.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streams keep every listing id and per-key aggregates for ever: RocksDB holds large state
        # off the JVM heap. The state's partition count is fixed when a stream first starts.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
