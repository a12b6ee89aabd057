"""Spark session setup and the shared checkpoint directory for intermediate results."""

import re
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-file overhead dominates a load's many small daily partitions, so avoid coalescing them into a few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Tables have under a thousand partitions. With one task each, startup would take longer than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    # The nightly jobs generate several hundred classes and reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "meterworks") -> SparkSession.Builder:
    """Return a builder with the recommended config. Master, memory and partitions are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with a copy of the config, which can be changed without affecting the caller's queries."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterworks-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Return a directory, table or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(prefix)}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint directory, so it survives executor loss."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    current_dir = spark.sparkContext.getCheckpointDir()
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
