"""Session settings the library relies on.

Everything is computed in UTC; JSON objects may repeat a key (the last one
wins, as in common JSON parsers); date partitions are overwritten dynamically
by the maintenance jobs.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stores have a folder per day; one listing task for each would cost more than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Normalization is one large expression; inferring constraints from it
    # is exponential in its size and adds nothing the plans need.
    "spark.sql.constraintPropagation.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job of this library assumes."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts: the session's checkpoint folder.

    See :func:`ensure_checkpoint_dir` for when one is created.
    """
    return ensure_checkpoint_dir(spark).rstrip("/")


def local_session(cores: int = 8, app: str = "meterwise") -> SparkSession:
    """A local session for tests and benchmarks.

    Sets ``spark.checkpoint.dir`` to a fresh folder only when the session does
    not name one already.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without one gets a fresh local folder; on a cluster a
    machine-local folder would not be shared, so an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    folder = tempfile.mkdtemp(prefix="meterwise-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()
