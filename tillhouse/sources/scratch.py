"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.folders import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Stored as a Spark local property so that threads started by `run_concurrently` inherit it.
_STEP_DIR_KEY = "tillhouse.stepFolder"

_setup_lock = Lock()
_application_dirs: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for this application's temporary output."""
    scratch_dir = spark.sparkContext.getLocalProperty(
        _STEP_DIR_KEY
    ) or _get_application_dir(spark)
    return f"{scratch_dir}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so they do not accumulate in long-running jobs."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_STEP_DIR_KEY)
    with HadoopPath(spark, _get_application_dir(spark)).passing_folder(
        "step"
    ) as step_dir:
        sc.setLocalProperty(_STEP_DIR_KEY, str(step_dir))
        try:
            yield
        finally:
            sc.setLocalProperty(_STEP_DIR_KEY, previous_dir)


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _setup_lock:
        if cache_key not in _application_dirs:
            _application_dirs[cache_key] = str(
                HadoopPath(spark, checkpoint_dir).temporary_folder("tillhouse")
            )
    return _application_dirs[cache_key]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the aggregate `metrics` in the same pass."""
    return _store_with_metrics(checkpoint, rows, metrics)


def written(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet and read them back.

    Unlike a checkpoint, this gives Spark accurate size statistics, so a later join broadcasts the
    result if it is below the session's broadcast threshold and shuffles it otherwise.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` as Parquet and compute the aggregate `metrics` in the same pass."""
    return _store_with_metrics(written, rows, metrics)


def _store_with_metrics(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return store(rows.observe(observation, *metric_cols)), observation.get
