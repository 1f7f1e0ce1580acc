"""SimHash near-duplicate detection using exact, tiled comparison of fingerprints.

A tile holds distinct fingerprints with the same popcount. The difference in popcount is a lower
bound on Hamming distance, so tile pairs whose popcounts differ by more than the radius are pruned.
All remaining pairs are compared using XOR and popcount.

To keep the cost linear, a large corpus is first bucketed by several bit masks, chosen so that every
pair within the radius shares at least one bucket. Bucketing does not change which pairs match.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.llm.documents import (
    join_results,
    document_key,
    filter_by_document_keys,
)
from postingmill.llm.tasks import map_texts
from postingmill.operators.components import connected_components
from postingmill.operators.grouping import join_group_summary
from postingmill.operators.local_components import compute_component_labels
from postingmill.scratch import materialize, materialize_with_count
from postingmill.session import get_task_count

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42
TILE_SIZE = 4096
BUCKET_LOAD = 1 << 19

_FINGERPRINT_BITS = 64
_STRIPE_ROWS = 16
_MAX_PENDING_EDGES = 1 << 20
_GROUP_KEYS = ["mask", "bucket", "ones"]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is
    ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_texts(fingerprint_batch, "bigint", text)


def bucket_masks(count: int, radius: int, bucket_load: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match on at least one.

    Out of ``matching_blocks + radius`` bit blocks, at least ``matching_blocks`` must be identical.
    The block width and number of blocks are just large enough for each of the ``count``
    fingerprints to be compared with about ``bucket_load`` others.
    """
    if count <= bucket_load or radius >= _FINGERPRINT_BITS // 2:
        return [0]
    for matching_blocks in range(1, 7):
        num_blocks = matching_blocks + radius
        required_width = math.ceil(
            math.log2(math.comb(num_blocks, matching_blocks) * count / bucket_load)
            / matching_blocks
        )
        width = min(required_width, (_FINGERPRINT_BITS - 1) // num_blocks)
        if width == required_width:
            break
    block_masks = [(1 << width) - 1 << block * width for block in range(num_blocks)]
    return [sum(subset) for subset in combinations(block_masks, matching_blocks)]


def tile_pairs(
    fingerprints: DataFrame, masks: list[int], radius: int, tile_size: int
) -> DataFrame:
    """Return the candidate tile pairs (left, right) that may contain a match, each once."""
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks)).alias("mask")
    ).withColumns(
        {
            "bucket": F.col("fingerprint").bitwiseAND(F.col("mask")),
            "ones": F.bit_count("fingerprint"),
        }
    )
    tile_counts = bucketed.groupBy(*_GROUP_KEYS).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tile_counts = materialize(tile_counts, "tile-counts")
    tiles = materialize(
        bucketed.join(tile_counts, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("right")),
        "tiles",
    )
    return (
        tiles.withColumnsRenamed(
            {"ones": "left_ones", "tile": "left_tile", "right": "left"}
        )
        .withColumn(
            "ones", F.explode(F.sequence("left_ones", F.col("left_ones") + radius))
        )
        .join(tile_counts, _GROUP_KEYS)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .filter(
            (F.col("left_ones") < F.col("ones")) | (F.col("left_tile") <= F.col("tile"))
        )
        .repartition(get_task_count(fingerprints.sparkSession), *_GROUP_KEYS, "tile")
        .join(tiles, [*_GROUP_KEYS, "tile"])
        .select("left", "right")
    )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs within ``radius``, comparing two tiles in stripes that fit in the CPU cache."""
    for start in range(0, len(left), _STRIPE_ROWS):
        stripe = left[start : start + _STRIPE_ROWS]
        distances = np.bitwise_count((stripe[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            yield np.stack([stripe[rows], right[columns]])


def _spanning_edges(edges: list[np.ndarray]) -> pa.RecordBatch:
    """Reduce edges to at most one per fingerprint, preserving the connected components."""
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[compute_component_labels(*endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edges, num_pending = [], 0
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            for matches in _find_close_pairs(
                left.values.to_numpy(), right.values.to_numpy(), radius
            ):
                edges.append(matches)
                if (num_pending := num_pending + matches.shape[1]) > _MAX_PENDING_EDGES:
                    yield _spanning_edges(edges)
                    edges, num_pending = [], 0
    if edges:
        yield _spanning_edges(edges)


def group_fingerprints(
    members: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
    bucket_load: int = BUCKET_LOAD,
) -> DataFrame:
    """Cluster (member, fingerprint) rows into one (fingerprint, leader) row per fingerprint.

    Fingerprints within Hamming distance ``radius`` are connected, and ``leader`` is the smallest
    member of the connected component. ``tile_size`` and ``bucket_load`` only affect performance.
    """
    fingerprints, count = materialize_with_count(
        members.groupBy("fingerprint").agg(F.min("member").alias("first")),
        "distinct-fingerprints",
    )
    pairs = tile_pairs(
        fingerprints, bucket_masks(count, radius, bucket_load), radius, tile_size
    )
    edges = pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "a bigint, b bigint"
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    components = connected_components(edges, min_tasks=parallelism).toDF(
        "fingerprint", "component"
    )
    component_members = fingerprints.join(components, "fingerprint")
    leaders = component_members.groupBy("component").agg(F.min("first").alias("leader"))
    return fingerprints.join(
        join_group_summary(components, leaders, ["component"]), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "first").alias("leader"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    return materialize(
        docs.select(document_key().alias("member"), fingerprint_col), "fingerprints"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in the document's group.

    Null, empty and blank texts share fingerprint 0 and are matched like any other text. Long texts
    are not truncated. See ``postingmill.llm.documents`` for how duplicate and null ids are handled.
    """
    members = _compute_fingerprints(docs, shingle_words)
    groups = materialize(group_fingerprints(members, radius), "fingerprint-groups")
    labelled = members.join(groups, "fingerprint").select(
        "member", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return join_results(docs, document_key(), labelled.dropDuplicates(["member"]))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``."""
    groups = group_fingerprints(_compute_fingerprints(docs, shingle_words), radius)
    return filter_by_document_keys(docs, groups.select("leader").distinct())
