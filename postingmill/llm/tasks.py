"""Helpers for broadcasting models to executors and applying them to size-bounded text batches."""

import os
import pickle
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postingmill.llm.kernels.arrays import iter_slices

MAX_BROADCAST_BYTES = 512 << 20

_TEXT_BYTES = 2 << 20
_BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Unpickles as the wrapped object, even where its class is not installed."""

    def __init__(self, value: object):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model. Each worker deserializes it once and reuses it and its caches across tasks.

    To leave memory for the model, this also caps the Arrow batch size unless the session has
    already configured it.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    wrapped = _PickleByValue(model)
    if len(wrapped.payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a model of {len(wrapped.payload)} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(wrapped)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving a bare filename against ``$TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column in batches of a few megabytes, never splitting a text.

    Nulls are first replaced with empty strings, and invalid UTF-8 bytes with U+FFFD.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[row_slice]) for row_slice in iter_slices(texts, _TEXT_BYTES)
            )
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_in_slices, result_type)(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )
