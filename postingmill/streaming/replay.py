"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.scratch import new_folder_path
from postingmill.session import run_concurrently
from postingmill.sources import files

NUM_REPLAY_BATCHES = 3


def _split_into_batches(table: DataFrame, instalments: int) -> str:
    folder = new_folder_path(table.sparkSession, "replay")
    batch_id = F.pmod(F.xxhash64(*table.columns), F.lit(instalments))
    table.withColumn("instalment", batch_id).write.parquet(
        folder, partitionBy="instalment"
    )
    files.make_folder(table.sparkSession, f"{folder}/inbox")
    return folder


def _deliver_batch(table: DataFrame, folder: str, batch_id: int) -> None:
    source_path = f"{folder}/instalment={batch_id}"
    target_path = f"{folder}/inbox/{batch_id}"
    if files.exists(table.sparkSession, source_path):
        files.rename(table.sparkSession, source_path, target_path)
    else:
        table.limit(0).write.parquet(target_path)


def replay(
    job: Callable[..., None], *tables: DataFrame, instalments: int = NUM_REPLAY_BATCHES
) -> None:
    """Replay the tables out of order in ``instalments`` batches, running ``job`` after each.

    ``job`` receives one stream per table and must return once it has processed all available
    input, so every run after the first resumes from the previous run's checkpoint.
    """
    spark = tables[0].sparkSession
    folders = run_concurrently(
        spark, *(partial(_split_into_batches, table, instalments) for table in tables)
    )
    streams = [
        spark.readStream.schema(table.schema).parquet(
            f"{folder}/inbox", recursiveFileLookup=True
        )
        for table, folder in zip(tables, folders)
    ]
    for batch_id in range(instalments):
        for table, folder in zip(tables, folders):
            _deliver_batch(table, folder, batch_id)
        job(*streams)
