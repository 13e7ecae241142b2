"""Session helpers: table paths, the shared work folder and literal timestamps."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> tuple:
    """Changes whenever a file of the table does: time of the last change at the path, total size and the files' names.

    Asks the file system only, so no Spark job runs. A file replaced deep in a partition folder counts if its
    name or size differs, as it does in whatever Spark writes.
    """
    path = table_path(folder, name)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles()
    target, store = _at_store(spark, path)
    return store.getFileStatus(target).getModificationTime(), store.getContentSummary(target).getLength(), hash(frozenset(files))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh private folder, registered as its
    checkpoint directory; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="laborcube-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path inside the work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _at_store(spark: SparkSession, path: str) -> tuple:
    """A path and the file system that its scheme names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whichever file system its scheme names."""
    target, store = _at_store(spark, path)
    return bool(store.exists(target))


def utc_instant(text: str):
    """A timestamp literal read as UTC when the text names no zone ('2025-07-01 00:00:00')."""
    has_zone = text.rstrip().endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0
    return F.lit(text if has_zone else f"{text}Z").cast("timestamp")
