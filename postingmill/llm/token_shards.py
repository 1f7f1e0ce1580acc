"""Sharded token id storage that supports random access, counting and search without full decoding.

Each shard is a single-row, zstd-compressed Parquet file, so Spark commits it atomically on any file
system and any Parquet reader can open it. Documents never span shards. The columns are:

``part``, ``offset``
    The shard's ``doc_id`` range partition, and its token offset within that partition.
``n_tokens``, ``doc_ids``, ``doc_sizes``
    The total token count, and the id and token count of each document, in order.
``planes``, ``ranks``
    The wavelet matrix of the token ids: the bits of each plane, and the number of set bits before
    each 512-bit block as a little-endian 32-bit integer.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postingmill.llm.documents import document_key, text_or_empty
from postingmill.llm.kernels.arrays import from_bytes, sizes_to_offsets, iter_slices
from postingmill.llm.kernels.vocabularies import create_encoder
from postingmill.llm.kernels.wavelet import BitPlane, WaveletMatrix
from postingmill.llm.tasks import read_tokenizer_file, share

SHARD_TOKENS = 1 << 22

_SHARD_SCHEMA = (
    "offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_sizes array<bigint>, "
    "planes array<binary>, ranks array<binary>"
)
_POSITION_SCHEMA = "position bigint, doc_id bigint, doc_position bigint"
_FILE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Shard:
    """An in-memory shard. ``start`` is the global position of its first token in the corpus."""

    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    ids: WaveletMatrix

    @classmethod
    def from_row(cls, row: pa.StructScalar, start: int = 0) -> "Shard":
        """Deserialize a shard from its Parquet row."""
        buffers = zip(row["planes"].as_py(), row["ranks"].as_py(), strict=True)
        planes = [
            BitPlane.from_buffers(row["n_tokens"].as_py(), *pair) for pair in buffers
        ]
        offsets = sizes_to_offsets(row["doc_sizes"].values.to_numpy())
        return cls(start, row["doc_ids"].values, offsets, WaveletMatrix(planes))

    def locate(self, positions: np.ndarray) -> dict:
        """Map shard-local positions to global ``position``, ``doc_id`` and ``doc_position``."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "doc_position": positions - self.doc_offsets[doc_indices],
        }


@dataclass(frozen=True)
class TokenShards:
    """Reader for a directory of shards. Token positions are zero-based and global across shards."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return one row per shard with its global ``start`` offset."""
        shards_df = self.spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            self.folder
        )
        # One row per write task, so the global window and the broadcast stay small.
        partition_sizes = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        joined_df = shards_df.join(
            F.broadcast(
                partition_sizes.select("part", partition_offset.alias("start"))
            ),
            "part",
        )
        return joined_df.withColumn("start", F.col("start") + F.col("offset"))

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""

        def unpack_documents(shard: Shard) -> dict:
            token_bytes = shard.ids.to_array().astype("<u4").view(np.uint8)
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": from_bytes(token_bytes, 4 * shard.doc_offsets, pa.binary()),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _map_shards(self.shards(), unpack_documents, schema)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` and document for each position in ``[start, stop)``."""

        def read_range(shard: Shard) -> dict:
            num_tokens = shard.doc_offsets[-1]
            positions = np.arange(
                max(start - shard.start, 0), min(stop - shard.start, num_tokens)
            )
            return shard.locate(positions) | {"token_id": shard.ids.access(positions)}

        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return _map_shards(
            self.shards().filter(overlaps),
            read_range,
            f"{_POSITION_SCHEMA}, token_id bigint",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the corpus frequency of each given token id as (token_id, occurrences)."""
        unique_ids = sorted(set(token_ids))

        def count_occurrences(shard: Shard) -> dict:
            shard_counts = np.array(
                [shard.ids.count(token_id) for token_id in unique_ids], np.int64
            )
            return {"token_id": np.array(unique_ids, np.int64), "found": shard_counts}

        partial_counts = _map_shards(
            self.shards(), count_occurrences, "token_id bigint, found bigint"
        )
        return partial_counts.groupBy("token_id").agg(
            F.sum("found").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every occurrence of a token id as (position, doc_id, doc_position)."""

        def find_occurrences(shard: Shard) -> dict:
            return shard.locate(shard.ids.occurrences(token_id))

        return _map_shards(self.shards(), find_occurrences, _POSITION_SCHEMA)


def _map_shards(
    shards: DataFrame, func: Callable[[Shard], dict], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(func(Shard.from_row(row, row["start"].as_py())))

    return shards.mapInArrow(process_batches, schema)


def _group_into_shards(
    encoded_batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch (doc_id, ids) rows, ending each shard at the document that reaches ``shard_tokens``."""
    pending = None
    for batch in encoded_batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while (offsets := sizes_to_offsets(pending["ids"].value_lengths().to_numpy()))[
            -1
        ] >= shard_tokens:
            num_docs = int(np.searchsorted(offsets, shard_tokens))
            yield pending[:num_docs]
            pending = pending[num_docs:]
    if pending:
        yield pending


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )
    encoded_batches = (
        chunk.select(["doc_id"]).append_column(
            "ids", encoder.value.encode(chunk["text"], end_id)
        )
        for chunk in chunks
    )
    offset = 0
    for shard_docs in _group_into_shards(encoded_batches, shard_tokens):
        token_ids = shard_docs["ids"].flatten().to_numpy()
        planes = WaveletMatrix.build(token_ids).planes
        yield pa.record_batch(
            {
                "offset": [offset],
                "n_tokens": [len(token_ids)],
                "doc_ids": pa.array(
                    [shard_docs["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "doc_sizes": [shard_docs["ids"].value_lengths().to_pylist()],
                "planes": [[plane.blocks.tobytes() for plane in planes]],
                "ranks": [[plane.ones_ahead.tobytes() for plane in planes]],
            }
        )
        offset += len(token_ids)


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize documents and write them as shards to a new directory, ordered by ``doc_id``.

    Each document is followed by ``end_id``, and no other special tokens are added. Null or empty
    text yields only ``end_id``. Documents are never split, so a very long one produces an oversized
    shard. Every row is written: null ids sort first, and rows with duplicate ids are ordered by a
    hash of their text. Empty input produces no shards.
    """
    spark = docs.sparkSession
    encoder = share(
        spark, create_encoder(tokenizer_path, read_tokenizer_file(tokenizer_path))
    )
    build_shards = partial(
        _build_shards, encoder=encoder, end_id=end_id, shard_tokens=shard_tokens
    )
    (
        docs.select(
            document_key().alias("doc"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        .select("doc.*", "text")
        .repartitionByRange("doc_id", "version")
        .sortWithinPartitions("doc_id", "version")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.options(**_FILE_OPTIONS)
        .parquet(output_dir)
    )
    return TokenShards(spark, output_dir)
