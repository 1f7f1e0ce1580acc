"""Collision-free exact deduplication using block ranking.

Texts are split into fixed-size blocks, and each block is replaced by its dense rank across all
blocks. Adjacent ranks are then paired and ranked again until each text is reduced to a single rank
(based on Karp, Miller and Rosenberg, 1972). Two texts end with the same rank at the same level if
and only if they are equal. The text is shuffled once, and each level halves the remaining data.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.llm.documents import (
    DOCUMENT_KEY_TYPE,
    join_results,
    document_key,
    filter_by_document_keys,
)
from postingmill.llm.kernels.arrays import (
    as_bytes,
    as_lists,
    from_bytes,
    sizes_to_offsets,
    runs,
)
from postingmill.llm.tasks import map_texts
from postingmill.operators.grouping import join_group_summary
from postingmill.scratch import materialize, materialize_with_metrics

BLOCK_BYTES = 1024

Normalizer = Callable[[pa.Array], pa.Array]

_MAX_LEVELS = 32
_RANKED_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, slot int, slots int, rank bigint, route bigint, key binary, size bigint"


def _split_into_blocks(
    docs: DataFrame, normalize: Normalizer | None, block_bytes: int
) -> DataFrame:
    """Return one (doc, slots, slot, key) row per block. An empty text yields one empty block."""

    def split_texts(texts: pa.Array) -> pa.Array:
        data, offsets = as_bytes(normalize(texts) if normalize else texts)
        block_counts = np.maximum(-(-np.diff(offsets) // block_bytes), 1)
        text_idx, block_idx = runs(block_counts)
        starts = np.append(offsets[text_idx] + block_idx * block_bytes, len(data))
        return as_lists(
            from_bytes(data, starts, pa.binary()), sizes_to_offsets(block_counts)
        )

    blocks = map_texts(split_texts, "array<binary>", F.col("text"))
    return docs.select(document_key().alias("doc"), blocks.alias("blocks")).select(
        "doc",
        F.size("blocks").alias("slots"),
        F.posexplode_outer("blocks").alias("slot", "key"),
    )


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense-rank the rows of a sorted partition by key, then emit a summary row per key range.

    Keys with the partition's first or last ``route`` may also occur in an adjacent partition, so
    each gets its own range; all keys in between share one. A summary row has a null ``slots`` and
    holds the range's first rank, route and key, plus its distinct key count in ``size``.
    """
    range_starts, key_count = None, 0
    for batch in batches:
        keys = batch["key"]
        first_is_new = range_starts is None or range_starts["key"][-1] != keys[0]
        is_new = np.append(
            first_is_new,
            pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False),
        )
        batch = batch.append_column("rank", pa.array(key_count + np.cumsum(is_new) - 1))
        key_count += int(is_new.sum())
        batch = batch.append_column("size", pa.nulls(len(batch), pa.int64()))
        batch = batch.select(["doc", "slot", "slots", "rank", "route", "key", "size"])
        yield _nullify_columns(batch, "route", "key")

        distinct = batch.filter(is_new)
        range_starts = (
            distinct
            if range_starts is None
            else pa.concat_batches([range_starts, distinct])
        )
        hashes = range_starts["route"].to_numpy()
        range_starts = range_starts.filter(
            (np.append(hashes[0], hashes[:-1]) == hashes[0]) | (hashes == hashes[-1])
        )
    if range_starts is not None:
        sizes = np.diff(range_starts["rank"].to_numpy(), append=key_count)
        yield _nullify_columns(
            range_starts.drop_columns("size").append_column("size", pa.array(sizes)),
            "slots",
        )


def _nullify_columns(batch: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    nulls = {name: pa.nulls(len(batch), batch[name].type) for name in columns}
    return pa.record_batch(
        {name: nulls.get(name, batch[name]) for name in batch.schema.names}
    )


def rank_keys(keys_df: DataFrame, key_hash: Column) -> tuple[DataFrame, int]:
    """Replace ``key`` with its global dense rank, ``name``; also return the maximum ``slots``.

    Keys are sorted by ``key_hash``, which keeps the range partition bounds small, and then by their
    bytes. Only the bytes determine equality. Rows with a hot key span multiple partitions.
    """
    ranked_df, metrics = materialize_with_metrics(
        keys_df.withColumn("route", key_hash)
        .repartitionByRange("route", "doc", "slot")
        .sortWithinPartitions("route", "key")
        .mapInArrow(_rank_partition, _RANKED_SCHEMA)
        .withColumn("part", F.spark_partition_id()),
        "ranked-keys",
        slots=F.max("slots"),
    )
    # There are only about three key ranges per partition, so a single task can sort them.
    occurrence = F.row_number().over(Window.partitionBy("route", "key").orderBy("part"))
    new_key_count = F.when(F.col("copy") == 1, F.col("size"))
    running_total = F.sum(new_key_count).over(Window.orderBy("route", "key"))
    key_ranges_df = materialize(
        ranked_df.filter(F.col("size").isNotNull())
        .repartition(1)
        .withColumn("copy", occurrence)
        .select(
            "part", F.col("rank").alias("first"), "size", running_total.alias("end")
        ),
        "key-stretches",
    )
    rank_offset = F.col("rank") - F.col("first")
    global_ranks_df = (
        ranked_df.filter(F.col("slots").isNotNull())
        .drop("size")
        .join(key_ranges_df, "part")
        .filter((rank_offset >= 0) & (rank_offset < F.col("size")))
        .select(
            "doc",
            "slots",
            "slot",
            (F.col("end") - F.col("size") + rank_offset).alias("name"),
        )
    )
    return global_ranks_df, metrics["slots"] or 1


def _pair_adjacent_ranks(ranked_df: DataFrame) -> DataFrame:
    """Build the next level's keys from the ranks in slots 2n and 2n + 1, using -1 if missing."""
    slot, rank = F.col("slot"), F.col("name")
    pair_ranks = (
        F.max(F.when(slot % 2 == parity, rank).otherwise(-1)) for parity in (0, 1)
    )
    return (
        ranked_df.filter(F.col("slots") > 1)
        .groupBy("doc", F.shiftright("slot", 1).alias("slot"))
        .agg(
            F.shiftright(F.max("slots") + 1, 1).alias("slots"),
            F.concat_ws(" ", *pair_ranks).cast("binary").alias("key"),
        )
    )


def identities(
    docs: DataFrame, normalize: Normalizer | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one (doc, identity) row per document; only equal texts share a numeric ``identity``.

    ``normalize`` transforms an Arrow array of texts before comparison. The IDs depend only on the
    set of texts, not on row order or partitioning.
    """
    keys_df = _split_into_blocks(docs, normalize, block_bytes)
    identity_dfs = []
    for level in range(_MAX_LEVELS):
        ranked_df, max_slots = rank_keys(keys_df, F.xxhash64("key"))
        identity = (F.col("name") * _MAX_LEVELS + level).alias("identity")
        identity_dfs.append(
            ranked_df.filter(F.col("slots") == 1).select("doc", identity)
        )
        if max_slots == 1:
            break
        keys_df = _pair_adjacent_ranks(ranked_df)
    return materialize(reduce(DataFrame.union, identity_dfs).distinct(), "identities")


def _aggregate_groups(identity_df: DataFrame) -> DataFrame:
    return identity_df.groupBy("identity").agg(
        F.max("doc").alias("keep"), F.count("*").alias("size")
    )


def duplicate_groups(
    docs: DataFrame, normalize: Normalizer | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``keep_id`` (the largest ``doc_id`` among equal texts), ``group_size`` and ``kept``.

    Null texts are treated as empty. Texts are compared in full, regardless of length. Duplicate
    rows count as one document; see ``postingmill.llm.documents`` for these and for null IDs.
    """
    identity_df = identities(docs, normalize, block_bytes)
    results_df = join_group_summary(
        identity_df, _aggregate_groups(identity_df), ["identity"]
    ).select(
        "doc",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("doc") == F.col("keep")).alias("kept"),
    )
    return join_results(docs, document_key(), results_df)


def drop_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep exactly one row per group in ``duplicate_groups``, choosing the largest ``doc_id``."""
    return filter_by_document_keys(
        docs, _aggregate_groups(identities(docs, normalize, block_bytes)).select("keep")
    )
