"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postingmill.session import with_default_settings, is_local, apply_required_settings
from postingmill.sources import files

_RUN_FOLDER = f"postingmill-{uuid4().hex}"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="postingmill-")).as_uri()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


def _get_run_folder(spark: SparkSession) -> str:
    return f"{_get_shared_root(spark)}/{_RUN_FOLDER}"


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``."""
    return (
        f"{_scope_folder.get() or _get_run_folder(spark)}/{purpose}-{uuid4().hex[:12]}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_folder_path`` and delete the folder on exit."""
    folder = new_folder_path(spark, purpose)
    fs, hadoop_path = files.resolve_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created within this context."""
    with temporary_folder(spark, "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a scratch table and return that table.

    This truncates the lineage and allows column pruning on each read. It also gives the
    optimizer accurate size statistics, so the table is broadcast only if it is small. Upstream
    shuffle files are cleaned up immediately.
    """
    spark = apply_required_settings(frame.sparkSession)
    with with_default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return files.write_parquet(frame, new_folder_path(spark, purpose))


def materialize_with_metrics(
    frame: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and return the table with the metrics observed during the write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    table = materialize(frame.observe(observation, *metric_exprs), purpose)
    return table, observation.get


def materialize_with_count(frame: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and return the table with its row count."""
    table, metrics = materialize_with_metrics(frame, purpose, rows=F.count("*"))
    return table, metrics["rows"]


def clear(spark: SparkSession) -> None:
    """Delete this process's scratch folder, invalidating any DataFrames that read from it."""
    fs, hadoop_path = files.resolve_path(spark, _get_run_folder(spark))
    fs.delete(hadoop_path, True)
