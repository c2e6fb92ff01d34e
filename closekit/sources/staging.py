"""Holding intermediate results and writing stored tables."""

from __future__ import annotations

import itertools
import os
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_counter = itertools.count()


@contextmanager
def staged(df: DataFrame, name: str | None = None, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Hold ``df`` for the statements inside the block, then release it.

    The rows are persisted and visible as a temporary view under a unique
    name. On leaving the block, also after an error, the view is dropped and
    the rows are unpersisted. Finish every action on ``df`` inside the block.
    """
    view = name or f"staged_{next(_counter)}_{uuid.uuid4().hex[:8]}"
    spark = df.sparkSession
    held = df.persist(storage_level)
    held.createOrReplaceTempView(view)
    try:
        yield held
    finally:
        spark.catalog.dropTempView(view)
        held.unpersist()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored results and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``; where that is unset, a
    folder in the session's warehouse, which the executors also share.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "closekit-work")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage there."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(work_dir(df.sparkSession), "checkpoints"))
    return df.checkpoint()


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, unused location for one run of a job, under ``work_dir``."""
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)


def discard(spark: SparkSession, location: str) -> None:
    """Delete a location that ``new_location`` gave to the same run and that nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """Names of the datasets in ``folder`` whose writing came to its end, sorted."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in found)
