"""The landing zone: a directory or bucket of objects addressed by key.

Spark's file sources are unsuitable here. They cannot control output file names or read keys
from a DataFrame, they skip empty files, and they keep the entire listing on the driver. Objects
are therefore listed, read and written on executors, and a listing is a DataFrame that can be
filtered and joined before any object is opened.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from postingmill.session import with_default_settings, repartition_by_key_hash
from postingmill.sources import files, object_io

cloudpickle.register_pickle_by_value(object_io)

_LISTING_SCHEMA = "object_key string, is_folder boolean, size_bytes bigint, last_modified timestamp_ntz"
_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(object_io.MAX_BATCH_BYTES)
}


class LandingZone:
    """Lists, reads and writes the objects under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._uri = files.get_qualified_uri(spark, root)

    def listing(self, directory: str) -> DataFrame:
        """List the key, size and modification time of every object under a directory.

        Subdirectories are listed in parallel. The result is empty if the directory is missing.
        """
        root_df = self.spark.range(1, numPartitions=1).select(
            F.lit(directory).alias("object_key"), F.lit(True).alias("is_folder")
        )
        children_df = root_df.mapInArrow(
            partial(object_io.expand_folders, self._uri, False), _LISTING_SCHEMA
        )
        return (
            repartition_by_key_hash(children_df, "object_key")
            .mapInArrow(
                partial(object_io.expand_folders, self._uri, True), _LISTING_SCHEMA
            )
            .filter(~F.col("is_folder"))
            .drop("is_folder")
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Read the object at each row's ``object_key``, adding ``found`` and ``body`` columns.

        ``body`` is null if the object does not exist or is not valid UTF-8.
        """
        schema = StructType([*keys_df.schema, StructField("content", BinaryType())])
        content = F.col("content")
        return (
            repartition_by_key_hash(keys_df, "object_key")
            .mapInArrow(partial(object_io.read_objects, self._uri), schema)
            .withColumns(
                {
                    "found": content.isNotNull(),
                    "body": F.try_validate_utf8(content.cast("string")),
                }
            )
            .drop("content")
        )

    def write(self, objects: DataFrame) -> int:
        """Write each ``body`` to its unique ``object_key`` and return the object count.

        Each write is atomic and overwrites any object with the same key, so readers never see
        a partial object and task retries are idempotent.
        """
        texts_df = objects.select(
            "object_key", F.coalesce("body", F.lit("")).alias("text")
        )
        return self._write(texts_df, as_json_arrays=False)

    def write_arrays(self, elements_df: DataFrame) -> int:
        """Like ``write``, but combine each key's JSON ``text`` values into one JSON array.

        Rows with the same key must be contiguous and ordered within one partition. They are
        streamed to the file, so the full array is never held in memory.
        """
        return self._write(
            elements_df.select("object_key", "text"), as_json_arrays=True
        )

    def _write(self, texts_df: DataFrame, as_json_arrays: bool) -> int:
        writer = partial(object_io.write_objects, self._uri, as_json_arrays)
        with with_default_settings(texts_df.sparkSession, _ARROW_BATCH_SETTINGS):
            return (
                texts_df.mapInArrow(writer, "objects bigint")
                .agg(F.sum("objects"))
                .first()[0]
                or 0
            )
