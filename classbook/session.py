"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock (timestamps are time-zone free),
# adaptive execution for skewed keys such as the lecture hall's classroom, and
# no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "classbook") -> SparkSession:
    """A session with the settings the jobs expect. On a cluster, pass the cluster's master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        # In local mode the driver JVM is the only executor; on a cluster the submitter sizes it.
        builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there; it is used as is. Only a local
    session (a test or a laptop) without one gets a fresh private folder; on a
    cluster an unset value is an error, since a machine-local folder would not
    survive the loss of that machine.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor and the driver can reach")
        current = tempfile.mkdtemp(prefix="classbook-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def _resolved(spark: SparkSession, path: str):
    """The path's file system and its full form there, whatever storage it names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, found = _resolved(spark, path)
    return system.exists(found) and system.getFileStatus(found).isDirectory()


def same_path(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two spellings, such as a plain path and its URI, name one place."""
    return _resolved(spark, a)[1].toString() == _resolved(spark, b)[1].toString()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder, for tables written to cut lineage."""
    return os.path.join(checkpoint_dir(spark), name)


def stored(df: DataFrame) -> DataFrame:
    """Writes the rows to a new folder under ``spark.checkpoint.dir`` and reads them back.

    Later steps then start from these files: a lost executor costs no more than the tasks it ran, and steps that
    read the rows twice see the same rows.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
