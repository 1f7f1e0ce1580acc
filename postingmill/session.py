"""Spark session settings and helpers for running work on a session."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An object with duplicate keys is valid JSON; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
RECOMMENDED_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("postingmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correctness and skew handling, and return the session.

    The settings are not restored, because the library's DataFrames are evaluated lazily.
    """
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive execution (AQE) cannot size by bytes."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


@contextmanager
def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def repartition_by_key_hash(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a hash of ``key``, for rows that are small but expensive to process.

    AQE would coalesce such rows into one partition. Hashing the key first keeps Spark from
    eliminating this shuffle as redundant after an earlier one on the same key.
    """
    return df.repartition(get_task_count(df.sparkSession), F.xxhash64(key))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, before expensive per-row work.

    A large table already has enough partitions and is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
