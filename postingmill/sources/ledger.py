"""Processing state of the landing zone objects read by previous loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.session import empty_table
from postingmill.sources import files
from postingmill.sources.editions import VersionedDirectory

_VERSION_COLUMNS = ["object_key", "size_bytes", "last_modified"]
OBJECT_VERSION_SCHEMA = (
    "object_key string, size_bytes bigint, last_modified timestamp_ntz"
)
_QUARANTINE_SCHEMA = "object_key string, body string"


class ObjectLedger:
    """Tracks which objects have been processed and which were quarantined as unreadable."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._processed = VersionedDirectory(spark, f"{root}/processed")
        self._unreadable_folder = f"{root}/unreadable"

    def unprocessed(self, listing_df: DataFrame) -> DataFrame:
        """Return the listed objects that are new or were modified since they were processed."""
        return listing_df.join(
            self._read(self._processed_folder(), OBJECT_VERSION_SCHEMA),
            _VERSION_COLUMNS,
            "left_anti",
        )

    def mark_processed(self, listing_df: DataFrame) -> None:
        """Record the listed object versions as processed."""
        files.append_parquet(
            listing_df.select(*_VERSION_COLUMNS), self._processed_folder()
        )

    def forget_processed(self) -> None:
        """Reset the processed state so that the next load reprocesses every object."""
        with self._processed.publish() as version_dir:
            files.make_folder(self.spark, version_dir)

    def unreadable(self) -> DataFrame:
        """Return the key and body of every quarantined object."""
        return self._read(self._unreadable_folder, _QUARANTINE_SCHEMA)

    def set_aside(self, objects_df: DataFrame) -> None:
        """Quarantine unreadable objects for inspection, skipping those already quarantined."""
        bodies_df = objects_df.select(
            "object_key", F.coalesce("body", F.lit("")).alias("body")
        )
        new_df = bodies_df.join(self.unreadable(), ["object_key", "body"], "left_anti")
        files.append_parquet(new_df, self._unreadable_folder)

    def _processed_folder(self) -> str:
        if self._processed.current() is None:
            self.forget_processed()
        return f"{self._processed.current()}/versions"

    def _read(self, path: str, schema: str) -> DataFrame:
        if files.exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return empty_table(self.spark, schema)
