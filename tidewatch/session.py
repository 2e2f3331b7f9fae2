"""Session helpers shared by the jobs.

All event times in this package are UTC instants.  Expressions that floor or
format times are written so they do not depend on the session time zone, but
jobs still pin the session to UTC so that displayed timestamps read as UTC.
"""

from __future__ import annotations

import logging
import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (the wire format's zone)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach; jobs put
    streaming checkpoints, written intermediate tables and report outputs
    below it.  When the setting is unset and Spark runs in local mode, a fresh
    folder is made and set as the checkpoint directory.  On a cluster an unset
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="tidewatch-checkpoints-")
    log.warning("%s unset in local mode; using %s", CHECKPOINT_DIR_KEY, path)
    spark.conf.set(CHECKPOINT_DIR_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session.

    Operators that run Python on executors (grouped pandas functions) call
    this once.  Where the package is installed on the executors already, the
    shipped copy is simply unused.
    """
    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tidewatch-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "tidewatch"), "zip", root_dir=os.path.dirname(package_dir), base_dir="tidewatch"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


# Target bytes per input split and per shuffle partition.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Upper bound on the initial shuffle partitions, beyond which tracking their
# blocks costs the driver more than larger, spilling partitions cost executors.
MAX_SHUFFLE_PARTITIONS = 100_000


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (missing paths count 0)."""
    total = 0
    for path in paths:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(jvm_path):
            total += fs.getContentSummary(jvm_path).getLength()
    return total


# Times its file size that a decoded record takes in memory while copies are looked for.
DECODED_GROWTH = 16


def record_partitions(spark: SparkSession, path: str) -> int:
    """How many tasks should share the decoded records of a landed topic, one per core at least."""
    wanted = input_bytes(spark, [path]) * DECODED_GROWTH // TARGET_PARTITION_BYTES + 1
    return max(spark.sparkContext.defaultParallelism, min(MAX_SHUFFLE_PARTITIONS, wanted))


def size_for_input(spark: SparkSession, paths: list[str], expansion: float = 1.0) -> dict[str, str]:
    """Size partitions for the input, setting only what the session leaves unset.

    Input splits and shuffle partitions aim at ``TARGET_PARTITION_BYTES`` so a
    task's data fits executor memory and spills gracefully otherwise; the
    initial shuffle partition count follows the input size (times
    ``expansion`` for shuffles wider than the input), at least Spark's usual
    200 and at most ``MAX_SHUFFLE_PARTITIONS``.  Adaptive execution stays on,
    with skew-join splitting and partition coalescing.  Streaming jobs call
    this before their first checkpoint, which fixes the shuffle partitions.
    Returns the settings applied.
    """
    total = input_bytes(spark, paths)
    wanted = max(200, min(MAX_SHUFFLE_PARTITIONS, int(total * expansion // TARGET_PARTITION_BYTES) + 1))
    settings = {
        "spark.sql.shuffle.partitions": str(wanted),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    }
    applied = {k: v for k, v in settings.items() if spark.conf.get(k, None) is None}
    for key, value in applied.items():
        spark.conf.set(key, value)
    if applied:
        log.info("sized for %d input bytes: %s", total, applied)
    return applied


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a table in the shared folder and read it back.

    Later stages that scan the result several times read the files instead
    of recomputing the plan, and the lineage back to the input is cut, so a
    lost executor does not replay the work before this point.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
