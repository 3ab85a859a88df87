"""Session helpers: where jobs may write their intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write materialised tables (migration targets, checkpoints, stream
    state) below it so that a lost executor never loses a finished stage.
    In local mode without a configured folder -- tests, notebooks -- a fresh
    temporary folder is set as the checkpoint folder; on a cluster the setting
    is required because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="vecferry-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """``df`` with at least one partition per core before CPU-heavy per-row work.

    A small or unsplittable input can arrive as a single partition; vector
    scoring in Python would then use one core.  Inputs that already have
    enough partitions -- every large one -- pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def run_together(*jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently from driver threads; results in order.

    Small writes (catalog tables, index tables of one migration) each leave
    most cores idle; submitting them together lets the scheduler overlap them.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
