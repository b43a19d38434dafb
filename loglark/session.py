"""Session settings and the shared working folder.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh sub-folder per run. The folder is read
from the session; a private one is made only when the session has none, as in
local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the pipeline is tuned for. Adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions at run time. A
# micro-batch of landed files names every file, and by default each of up to
# 10,000 files is looked up by a task of its own; the cap gives a task many.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # JSON allows repeated keys; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on (UTC session zone)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up privately only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="loglark-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/loglark/{job}-{uuid.uuid4().hex[:12]}"
