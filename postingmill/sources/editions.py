"""Versioned output that is published atomically, so readers never see a partial write."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postingmill.sources import files

_PUBLISHED = "_PUBLISHED"
_LATEST_POINTER_FILE = "_LATEST"


class VersionedDirectory:
    """Numbered version directories under ``root``, each committed by a marker file.

    Concurrent writers are not supported. Old versions are never deleted, because a reader may
    still be using them; expire them with the storage retention policy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def current(self) -> str | None:
        """Return the path of the latest published version, or None if there is none."""
        return next(self.published(), None)

    def published(self) -> Iterator[str]:
        """Iterate over the paths of all published versions, newest first."""
        version_dirs = map(self._folder, range(self._last_number(), 0, -1))
        return (
            path
            for path in version_dirs
            if files.exists(self.spark, f"{path}/{_PUBLISHED}")
        )

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a Parquet table from the current version."""
        version_dir = self.current()
        if version_dir is None:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return self.spark.read.load(f"{version_dir}/{table}", "parquet", schema)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the path of a new version, and publish it if the block succeeds."""
        version = self._last_number() + 1
        yield self._folder(version)
        files.write_marker(self.spark, f"{self._folder(version)}/{_PUBLISHED}")
        files.write_text(
            self.spark, f"{self.root}/{_LATEST_POINTER_FILE}", str(version)
        )

    def _folder(self, version: int) -> str:
        return f"{self.root}/{version:010d}"

    def _last_number(self) -> int:
        """Return the highest version number in use.

        The pointer file avoids a directory listing, but may be stale or missing.
        """
        pointer = files.read_text(self.spark, f"{self.root}/{_LATEST_POINTER_FILE}")
        names = (
            [pointer]
            if pointer.isdigit()
            else files.list_child_names(self.spark, self.root)
        )
        version = max(map(int, filter(str.isdigit, names)), default=0)
        while files.exists(self.spark, self._folder(version + 1)):
            version += 1
        return version
