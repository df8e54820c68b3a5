"""Materialize intermediate results so they survive executor loss.

Results are stored in the shared folder set by ``spark.checkpoint.dir``. If it is unset, only
local-mode sessions fall back to a temporary folder.
"""

from __future__ import annotations

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadspring.sources.folders import Folder

log = logging.getLogger(__name__)

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadspring-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "leadspring"


def get_work_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return a job's output folder: ``path`` if given, else a new one under the shared folder."""
    folder = (
        Folder(spark, path)
        if path
        else get_shared_folder(spark) / f"{prefix}-{uuid4().hex}"
    )
    log.info("results are stored in %s", folder.path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context when it exits, rather than at application exit."""
    with (get_shared_folder(spark) / "scratch").subfolder_for_block() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to Parquet and return a scan of it.

    This truncates the lineage like a checkpoint, but also lets later steps prune columns and plan
    joins from the actual data size. Size estimation errors otherwise compound with each iteration.
    """
    spark = rows.sparkSession
    if scope := _scope.get():
        folder = scope / uuid4().hex
    else:
        folder = (get_shared_folder(spark) / "scratch").subfolder_until_exit()
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(rows, size=F.count("*"))
    return materialized_df, metrics["size"]


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics, available once an action on the returned DataFrame completes."""
    observation = Observation()
    columns = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *columns), observation


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, which also fixes their partitioning and order within each partition."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder.path)
    return rows.checkpoint()
