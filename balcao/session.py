"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins by measured size, splits
# skewed shuffle partitions (joins and rebalanced writes) and coalesces small
# ones towards the advisory size; every other default is Spark's. On a large
# cluster also raise spark.sql.shuffle.partitions so the largest shuffle starts
# with partitions near the advisory size, and let AQE coalesce the rest.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "balcao", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's ``spark.checkpoint.dir``.

    Tables that jobs publish and the lineage cuts they take live under it. The
    setting is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`shared_root`."""
    return posixpath.join(shared_root(spark), "balcao", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`shared_root` for one run."""
    return shared_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new folder as :func:`fresh_path`, removed when the session's JVM ends."""
    path = fresh_path(spark, "scratch", *parts)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by binding the context to the shared root."""
    shared_root(spark)
