"""Streaming sinks whose output stays correct when a micro-batch is retried."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from postingmill.scratch import materialize, scratch_scope
from postingmill.session import with_default_settings, get_task_count
from postingmill.sources import files
from postingmill.sources.editions import VersionedDirectory

# No watermark evicts the state, so keep it on disk in RocksDB rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """Base sink that stores one streaming query's checkpoint and output under ``root``.

    Without a ``poll_interval`` the query stops after processing all available input. With one,
    such as "1 minute", it runs until it is stopped.
    """

    spark: SparkSession
    root: str
    poll_interval: str | None = None

    def run(self, writer: DataStreamWriter) -> None:
        """Run a streaming query, resuming from its last checkpoint."""
        task_count = str(get_task_count(self.spark))
        settings = {
            **_STATE_STORE_SETTINGS,
            # Adaptive execution cannot coalesce stateful stages or the listing of new files.
            "spark.sql.shuffle.partitions": task_count,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": task_count,
        }
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        with with_default_settings(self.spark, settings):
            query = writer.option("checkpointLocation", f"{self.root}/progress").start()
            try:
                query.awaitTermination()
            finally:
                query.stop()


class SnapshotSink(Sink):
    """Sink that publishes a full snapshot of a small aggregate after each micro-batch."""

    def write(self, aggregate: DataFrame) -> None:
        """Write ``aggregate`` in complete mode, publishing a new version per micro-batch."""

        def publish_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
            with self._editions().publish() as folder:
                batch_df.write.parquet(f"{folder}/rows")

        self.run(
            aggregate.writeStream.outputMode("complete").foreachBatch(publish_snapshot)
        )

    def read(self) -> DataFrame:
        """Read the snapshot from the last completed micro-batch."""
        return self._editions().read("rows")

    def _editions(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.root}/table")


class AppendSink(Sink):
    """Sink that appends each row of a stream exactly once."""

    def write(self, rows: DataFrame) -> None:
        """Append the stream ``rows`` to the table."""
        self.run(
            rows.writeStream.format("parquet").option("path", f"{self.root}/table")
        )

    def read(self) -> DataFrame:
        """Read the rows from all completed micro-batches."""
        return self.spark.read.parquet(f"{self.root}/table")


class FilteredAppendSink(Sink):
    """Sink that filters each micro-batch as a whole and appends the result exactly once."""

    def write(
        self, rows: DataFrame, batch_filter: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Filter each micro-batch with ``batch_filter`` and append the result.

        The batch is materialized before filtering, so its size is known.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            staging_path = f"{self.root}/drafts/{uuid4().hex}"
            target_path = f"{self.root}/table/{batch_id}"
            with scratch_scope(self.spark):
                # A retried batch must still be computed, since that restores the streaming state.
                materialized_df = materialize(batch_df, "micro-batch")
                if not files.exists(self.spark, target_path):
                    batch_filter(materialized_df).write.parquet(staging_path)
                    files.rename(self.spark, staging_path, target_path)

        files.make_folder(self.spark, f"{self.root}/table")
        self.run(rows.writeStream.foreachBatch(append_batch))

    def read(self) -> DataFrame:
        """Read the rows from all completed micro-batches."""
        return self.spark.read.parquet(f"{self.root}/table", recursiveFileLookup=True)


class UpdateLogSink(AppendSink):
    """Sink that logs every update to a large streaming aggregate at least once.

    A micro-batch writes only the groups it changed. Readers must select each group's latest value.
    """

    def write(self, rows: DataFrame) -> None:
        """Append the groups of the aggregate ``rows`` whenever they change."""

        def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
            batch_df.write.parquet(f"{self.root}/table", mode="append")

        self.run(rows.writeStream.outputMode("update").foreachBatch(append_batch))
