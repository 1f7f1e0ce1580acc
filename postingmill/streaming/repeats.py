"""Stream deduplication."""

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    Stateful deduplication and joins have no map-side combine, so without this every duplicate
    of a promoted posting or a retried notification would be shuffled to the same task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears."""
    return deduplicate_within_batches(rows).dropDuplicates()
