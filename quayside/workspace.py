"""The shared folder for checkpoints and for outputs without an explicit path."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quayside.filesystem import HadoopPath, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="quayside-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from :func:`new_folder_path` and delete the folder on exit."""
    folder = new_folder_path(spark, label)
    try:
        yield folder
    finally:
        HadoopPath(spark, folder).delete()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_totals(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and evaluate aggregates over all its rows in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(total.alias(name) for name, total in totals.items())
    )
    return checkpoint(observed), observation.get


def materialize_table(frame: DataFrame, parent_folder: str | None = None) -> DataFrame:
    """Write ``frame`` under the shared folder, or a ``parent_folder`` in it, and read it back.

    Use this to truncate lineage between iterations. A checkpoint inherits its plan's size estimate.
    Every join multiplies these estimates, so after a dozen iterations they have millions of digits
    and query planning stalls. A materialized table reports its actual size.
    """
    spark = frame.sparkSession
    folder = (
        f"{parent_folder}/{uuid.uuid4().hex[:12]}"
        if parent_folder
        else new_folder_path(spark, "step")
    )
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(escape_glob(folder))


@contextmanager
def scratch_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of :func:`materialize_table` and delete its files on exit."""
    with scratch_folder(frame.sparkSession, "step") as folder:
        yield materialize_table(frame, folder)
