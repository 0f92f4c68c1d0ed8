"""Session helpers: the settings every job here relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume. Timestamps in the tables are UTC instants; AQE
# coalesces the small shuffles of dictionary-sized tables and splits skewed
# partitions (one advisory URL can hold a large share of all page rows). Python
# workers get rows in batches of a few MB: with a row count as the only limit,
# a batch of whole pages takes hundreds of MB in each worker.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session (runtime-settable ones only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep streaming progress put their files
    below it. There is no fallback to a machine-local folder: a cluster must
    name a shared location.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/reportlens-{label}-{uuid.uuid4().hex[:12]}"


def spread(df, per_core: int = 2, *keys: str):
    """``df`` spread over at least ``per_core`` partitions per core of the cluster.

    For CPU-heavy steps (HTML parsing, text matching) on inputs that scan as
    few partitions, such as a small file with one row group. A scan that
    already has that many partitions is returned unchanged, so large inputs
    pay no extra shuffle. With ``keys`` the rows are hash-partitioned by them.
    """
    target = df.sparkSession.sparkContext.defaultParallelism * per_core
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def materialize(df):
    """``df`` written to the shared checkpoint folder, its lineage cut, computed once.

    A reliable checkpoint writes the data in a second job after the first one
    counts it; persisting first lets that job read the computed blocks instead
    of running the plan again. The blocks are released once the files exist,
    and a lost executor then costs only a re-read of those files.
    """
    from pyspark import StorageLevel

    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint()
    kept.unpersist()
    return out
