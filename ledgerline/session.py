"""Spark session defaults for the jobs and a shared scratch folder for lineage cuts."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at runtime
# (broadcasting shuffle outputs that turn out small, splitting skewed partitions
# such as the one busy card that carries a large share of all movements) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Tables that grow with the data are broadcast only behind an explicit
    # row-count check (``operators.joins``).  Besides that, Spark may broadcast
    # a plain scan whose files total under 10 MB, and adaptive execution a side
    # whose shuffle output it has measured under 32 MB.
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 200, maximum: int = 50_000) -> int:
    """Shuffle partitions so that each holds about 128 MB of the input, within bounds.

    Adaptive execution coalesces partitions that turn out small, so erring on
    the high side is cheap; too few partitions would spill at scale.  The
    upper bound keeps the shuffle bookkeeping manageable: the jobs shuffle a
    fraction of their input (one year, few columns), so 50,000 partitions
    still stay near the target size for a 100 TB table.
    """
    return min(maximum, max(minimum, -(-int(input_bytes) // TARGET_PARTITION_BYTES)))


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None, input_bytes: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides, and pass
    ``input_bytes`` (the size of the largest table a job reads) or an explicit
    ``shuffle_partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is None and input_bytes:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach,
    and an unset value is an error.  Only in local mode is an unset value
    filled in with a fresh temporary folder (local runs and tests).
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage all executors share")
        current = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A path under the shared checkpoint folder for written intermediate tables."""
    base = checkpoint_dir(spark)
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{base}/{name}{suffix}"


def stable_key(text: str) -> str:
    """Short stable key for naming state folders after an input location.

    Only a plain local path depends on the working directory; an address such as
    ``hdfs://...`` is taken as it is.
    """
    place = text if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", text) else os.path.abspath(text)
    return hashlib.sha1(place.encode()).hexdigest()[:12]
