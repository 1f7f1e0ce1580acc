"""Approximate nearest neighbour search using a forest of random-projection trees.

The trees are fitted on a bounded sample, and every row is assigned to one leaf per tree. Each query
traverses all trees with a shared priority queue to select the leaves to probe. Queries and rows are
then cogrouped by leaf and reranked by exact distance. The number of leaves to probe is calibrated
against a brute-force search on a sample of the queries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postingmill.llm.kernels.arrays import as_lists, as_matrix
from postingmill.llm.kernels.forest import Forest, find_nearest
from postingmill.llm.sampling import random_rows
from postingmill.llm.tasks import share
from postingmill.scratch import materialize, materialize_with_count
from postingmill.session import empty_table, get_task_count

_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_SAMPLE_ROWS_PER_LEAF = 16
_CELL_KEYS = ["leaf", "row_part", "query_part"]


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching a forest index.

    ``sample_rows`` caps the training sample, and ``trial_queries`` caps the queries used for
    brute-force calibration. To handle skew, each leaf is split into cells of at most roughly
    ``cell_rows`` rows by ``cell_queries`` queries.
    """

    trees: int = 4
    sample_rows: int = 1 << 16
    recall: float = 0.96
    trial_queries: int = 100
    cell_rows: int = 1024
    cell_queries: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class ForestIndex:
    """A fitted forest and the indexed ``rows`` (vec_id, embedding) with their assigned ``leaves``."""

    forest: Forest
    rows: DataFrame
    settings: ForestSettings


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = F.exists("embedding", lambda value: value != 0)
    return F.col("vec_id").isNotNull() & is_finite & is_non_zero


def filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return (vec_id, embedding) for finite, non-zero vectors of the given dimension.

    Null ids, null vectors and vectors with a null component are also dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    return (
        vectors.where((F.size("embedding") == dimension) & _is_valid_vector())
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _assign_leaves(df: DataFrame, forest: Forest, get_leaves: Callable) -> Column:
    """Return a column of leaf ids by applying ``get_leaves(forest, matrix)`` to embedding batches."""
    broadcast_forest = share(df.sparkSession, forest)

    def compute_leaves(vectors: pa.Array) -> pa.Array:
        leaves = np.asarray(
            get_leaves(broadcast_forest.value, as_matrix(vectors)), np.int32
        )
        return as_lists(leaves.ravel(), np.arange(0, leaves.size + 1, leaves.shape[1]))

    return F.arrow_udf(compute_leaves, "array<int>")("embedding")


def build_index(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> ForestIndex | None:
    """Index the valid vectors of the most common dimension, or return ``None`` if there are none.

    See ``filter_valid_vectors`` for the validity rules. For n vectors, each tree has about sqrt(n)
    leaves, limited by the sample size.
    """
    dimensions = vectors.where(_is_valid_vector()).select(
        "vec_id", F.size("embedding").alias("length")
    )
    dimension_counts = dimensions.distinct().groupBy("length").count()
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return None
    valid_df = filter_valid_vectors(vectors, most_common["length"])
    max_depth = max(settings.sample_rows // _SAMPLE_ROWS_PER_LEAF, 1).bit_length() - 1
    depth = min(math.ceil(math.log2(most_common["count"]) / 2), max_depth)
    sample_size = min(_SAMPLE_ROWS_PER_LEAF << depth, settings.sample_rows)
    sample = random_rows(
        valid_df, "vec_id", most_common["count"], sample_size, settings.seed
    ).toArrow()
    forest = Forest.fit(
        as_matrix(sample["embedding"]), settings.trees, depth, settings.seed
    )
    indexed_df = valid_df.withColumn(
        "leaves", _assign_leaves(valid_df, forest, Forest.leaves)
    )
    return ForestIndex(forest, materialize(indexed_df, "forest-index"), settings)


def save_index(index: ForestIndex, index_dir: str) -> None:
    """Write an index to a new directory as the Parquet tables ``rows`` and ``hyperplanes``.

    The hyperplanes are written last so that a partially written index cannot be loaded.
    """
    index.rows.write.parquet(f"{index_dir}/rows")
    normals = index.forest.normals
    thresholds = index.forest.cuts
    tree, node = np.indices(thresholds.shape).reshape(2, -1)
    hyperplanes = pa.table(
        {
            "tree": tree,
            "node": node,
            "normal": list(normals[tree, node]),
            "cut": thresholds.ravel(),
        }
    )
    index.rows.sparkSession.createDataFrame(hyperplanes).write.parquet(
        f"{index_dir}/hyperplanes"
    )


def load_index(
    spark: SparkSession, index_dir: str, settings: ForestSettings = ForestSettings()
) -> ForestIndex:
    """Load an index written by ``save_index``. Only search-time settings take effect."""
    hyperplanes = (
        spark.read.parquet(f"{index_dir}/hyperplanes").orderBy("tree", "node").toArrow()
    )
    num_trees = len(hyperplanes["tree"].unique())
    thresholds = hyperplanes["cut"].to_numpy().reshape(num_trees, -1)
    forest = Forest(
        as_matrix(hyperplanes["normal"]).reshape(*thresholds.shape, -1), thresholds
    )
    return ForestIndex(
        forest,
        spark.read.parquet(f"{index_dir}/rows"),
        replace(settings, trees=num_trees),
    )


def _find_nearest_rows(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> dict[str, np.ndarray]:
    ids_and_vectors = [
        (table["vec_id"].to_numpy(), as_matrix(table["embedding"]))
        for table in (queries, rows)
    ]
    return find_nearest(*ids_and_vectors[0], *ids_and_vectors[1], k)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query, deduplicating rows found through several trees."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()


def brute_force_search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of a small set of queries in one full scan."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(_find_nearest_rows(queries, batch, k)) for batch in batches
        )

    return _merge_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(
            search_batches, from_arrow_schema(_CANDIDATE_SCHEMA)
        ),
        k,
    )


def estimate_leaves_needed(index: ForestIndex, sample_queries: pa.Table, k: int) -> int:
    """Estimate from sample queries how many leaves to probe to reach the target recall."""
    ground_truth = F.broadcast(brute_force_search(index.rows, sample_queries, k))
    neighbour_leaves = dict(
        index.rows.join(ground_truth, "vec_id")
        .groupBy("query_id")
        .agg(F.collect_list("leaves"))
        .collect()
    )
    probe_counts = []
    queries = as_matrix(sample_queries["embedding"])
    for query_id, query in zip(
        sample_queries["vec_id"].to_pylist(), queries, strict=True
    ):
        remaining = neighbour_leaves.get(query_id, [])
        for count, leaf in enumerate(index.forest.visit(query), 1):
            probe_counts += [count for leaves in remaining if leaf in leaves]
            if not (
                remaining := [leaves for leaves in remaining if leaf not in leaves]
            ):
                break
    num_probes = np.quantile(
        probe_counts or [1], index.settings.recall, method="higher"
    )
    return max(int(num_probes), index.settings.trees)


def _replicate_to_cells(
    df: DataFrame, grid: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Within each leaf, salt rows by id hash and replicate them across the other side's salts."""
    return (
        df.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
        .join(F.broadcast(grid), "leaf")
        .withColumn(f"{side}_part", F.pmod(F.xxhash64("vec_id"), f"{side}_parts"))
        .withColumn(
            f"{other_side}_part",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)),
        )
        .select(*_CELL_KEYS, "vec_id", "embedding")
        .repartition(get_task_count(df.sparkSession), *_CELL_KEYS)
    )


def _parts_per_leaf(df: DataFrame, rows_per_part: int, output_col: str) -> DataFrame:
    leaves = df.select(F.explode("leaves").alias("leaf"))
    return leaves.groupBy("leaf").agg(
        F.ceil(F.count("*") / rows_per_part).alias(output_col)
    )


def search(index: ForestIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as (query_id, rank, vec_id, score).

    ``score`` is the Euclidean distance in double precision, with ties broken by the smaller id. A
    query never matches the row with its own id. Queries rejected by ``filter_valid_vectors`` for
    the index's dimension return no rows.
    """
    settings = index.settings
    queries = filter_valid_vectors(queries, index.forest.normals.shape[-1])
    queries, num_queries = materialize_with_count(queries, "queries")
    if not num_queries:
        return empty_table(queries.sparkSession, _NEIGHBOUR_SCHEMA)
    sample_queries = random_rows(
        queries, "vec_id", num_queries, settings.trial_queries, settings.seed + 1
    )
    num_probes = estimate_leaves_needed(index, sample_queries.toArrow(), k)

    def select_probe_leaves(forest: Forest, vectors: np.ndarray) -> list[list[int]]:
        return [list(islice(forest.visit(vector), num_probes)) for vector in vectors]

    probes = queries.withColumn(
        "leaves", _assign_leaves(queries, index.forest, select_probe_leaves)
    )
    probes = materialize(probes, "probes")
    # Safe to broadcast: with one row per leaf, the grid is no larger than the forest.
    grid = materialize(
        _parts_per_leaf(index.rows, settings.cell_rows, "row_parts").join(
            _parts_per_leaf(probes, settings.cell_queries, "query_parts"), "leaf"
        ),
        "leaf-grid",
    )

    def rerank(cell_queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
        return (
            pa.table(_find_nearest_rows(cell_queries, cell_rows, k))
            if cell_queries and cell_rows
            else _CANDIDATE_SCHEMA.empty_table()
        )

    grouped_queries = _replicate_to_cells(probes, grid, "query", "row").groupBy(
        *_CELL_KEYS
    )
    grouped_rows = _replicate_to_cells(index.rows, grid, "row", "query").groupBy(
        *_CELL_KEYS
    )
    return _merge_top_k(
        grouped_queries.cogroup(grouped_rows).applyInArrow(
            rerank, from_arrow_schema(_CANDIDATE_SCHEMA)
        ),
        k,
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run ``build_index`` and then ``search``. Only ``vec_id`` and ``embedding`` are read."""
    index = build_index(vectors, settings)
    return (
        search(index, queries, k)
        if index
        else empty_table(vectors.sparkSession, _NEIGHBOUR_SCHEMA)
    )
