"""Ridge regression on sparse vectors too wide to collect to the driver in every iteration.

Examples are partitioned into blocks and coefficients into shards; both stay on the executors. In
each iteration, one shuffle sends every block the slice of the search direction it needs, and
another returns the Hessian-vector product. L-BFGS needs only inner products to choose the next
direction, so only those are collected (Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce",
2014). Scaling and step lengths match ``LinearRegression``, so both produce the same model.
"""

import math
import pickle
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXAMPLES_PER_TASK = 200_000
PLACES_PER_TASK = 100_000

_LBFGS_HISTORY_SIZE = 10

# Convergence threshold on the gradient norm.
_TOLERANCE = 1e-6

# Shuffle the shards at this interval, so a lost shard is recomputed only from the last shuffle.
_REPLAYED_ITERATIONS = 8

# Row indices in a shard's ``basis``. Rows 2 onward are (direction, Hessian-vector product) pairs.
_MEANS = 0
_GRADIENT = 1
_LAST_DIRECTION = -2
_LAST_EFFECT = -1


def _build_sparse_block(
    batches: Iterator[pa.RecordBatch], bounds: np.ndarray
) -> Iterator:
    """Pack a partition into one sparse matrix over the feature indices (``places``) it uses."""
    if not (nonempty := [batch for batch in batches if batch.num_rows]):
        return
    vectors, labels = (
        column.combine_chunks() for column in pa.Table.from_batches(nonempty).columns
    )
    _, _, indices, values = vectors.flatten()
    feature_indices, columns = np.unique(
        indices.flatten().to_numpy(), return_inverse=True
    )
    block = SimpleNamespace(
        rows=indices.value_parent_indices().to_numpy().astype(np.int32),
        columns=columns.astype(np.int32),
        values=values.flatten().to_numpy(),
        labels=labels.to_numpy(),
        places=feature_indices,
        cuts=np.searchsorted(feature_indices, bounds[1:-1]),
    )
    yield pa.record_batch(
        {"id": [TaskContext.get().partitionId()], "block": [pickle.dumps(block)]}
    )


def _split_by_shard(
    block_id: int, block: SimpleNamespace, values: np.ndarray
) -> Iterator[tuple]:
    for shard_id, chunk in enumerate(np.split(values, block.cuts, axis=-1)):
        yield shard_id, (block_id, chunk)


def _compute_moments(keyed_block: tuple) -> Iterator[tuple]:
    """Emit a block's feature indices with their sums of values, squares and label products."""
    block_id, block = keyed_block
    factors = 1, block.values, block.labels[block.rows]
    sums = (np.bincount(block.columns, block.values * factor) for factor in factors)
    return _split_by_shard(block_id, block, np.stack([block.places, *sums]))


def _sum_partials(
    partials: Iterable[tuple], routes: dict[int, np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum partial results in block order so that floating-point rounding is deterministic."""
    total = np.zeros(shape)
    for block_id, chunk in sorted(partials):
        total[..., routes[block_id]] += chunk
    return total


def _init_shard(keyed_moments: tuple, bounds: np.ndarray, count: int) -> tuple:
    """Initialize the shard for a feature range with zero coefficients and unit-variance scaling.

    ``routes`` maps each block to the shard-local indices it uses. Constant features get scale 0.
    """
    shard_id, moments = keyed_moments
    start, end = bounds[shard_id : shard_id + 2]
    routes = {
        block_id: (chunk[0] - start).astype(np.int32) for block_id, chunk in moments
    }
    _, means, squares, covariances = (
        _sum_partials(moments, routes, (4, end - start)) / count
    )
    variances = (squares - means**2) * count / max(count - 1, 1)
    scale = np.where(variances > 0, variances, np.inf) ** -0.5
    return shard_id, SimpleNamespace(
        routes=routes,
        scale=scale,
        basis=np.stack([means, -covariances]) * scale,
        coefficients=np.zeros(end - start),
    )


def _apply_step(shard: SimpleNamespace, step: float) -> SimpleNamespace:
    shard.coefficients += step * shard.basis[_LAST_DIRECTION]
    shard.basis[_GRADIENT] += step * shard.basis[_LAST_EFFECT]
    return shard


def _scatter_direction(keyed_shard: tuple, mix: np.ndarray) -> Iterator[tuple]:
    shard_id, shard = keyed_shard
    direction = mix @ shard.basis * shard.scale
    return (
        (block_id, (shard_id, direction[route]))
        for block_id, route in shard.routes.items()
    )


def _gram_products(grouped: tuple) -> Iterator[tuple]:
    """Compute ``X.T @ X @ direction`` for a block's matrix ``X`` and split the result by shard."""
    block_id, ((block,), chunks) = grouped
    direction = np.concatenate([chunk for _, chunk in sorted(chunks)])
    fitted = np.bincount(block.rows, block.values * direction[block.columns])
    product = np.bincount(block.columns, block.values * fitted[block.rows])
    return _split_by_shard(block_id, block, product)


def _update_history(
    grouped: tuple, mix: np.ndarray, mean: float, count: int, penalty: float
) -> SimpleNamespace:
    """Append a direction and its Hessian-vector product (on centred features) to the history."""
    (shard,), partials = grouped
    direction = mix @ shard.basis
    product = _sum_partials(partials, shard.routes, direction.shape) / count
    uncentred = (product + penalty * direction * shard.scale) * shard.scale
    history = [*shard.basis[2:], direction, uncentred - mean * shard.basis[_MEANS]]
    shard.basis = np.stack([*shard.basis[:2], *history[-2 * _LBFGS_HISTORY_SIZE :]])
    return shard


def _inner_products(shards: RDD) -> np.ndarray:
    return shards.values().map(lambda shard: shard.basis @ shard.basis.T).sum()


def _next_direction(gram: np.ndarray) -> np.ndarray:
    """Compute the L-BFGS direction as weights on the basis vectors, given their Gram matrix."""
    mix = -np.eye(len(gram))[_GRADIENT]
    alphas = {}
    for row in reversed(range(2, len(gram), 2)):
        alphas[row] = gram[row] @ mix / gram[row, row + 1]
        mix[row + 1] -= alphas[row]
    if alphas:
        mix *= gram[_LAST_DIRECTION, _LAST_EFFECT] / gram[_LAST_EFFECT, _LAST_EFFECT]
    for row in reversed(alphas):
        mix[row] += alphas[row] - gram[row + 1] @ mix / gram[row, row + 1]
    return mix


def _step_length(gram: np.ndarray, first: bool) -> float:
    """Find a step that shrinks the slope along the last direction by 10% or more (strong Wolfe)."""
    direction_products = gram[_LAST_DIRECTION]
    optimal_step = -direction_products[_GRADIENT] / direction_products[_LAST_EFFECT]
    step = direction_products[_LAST_DIRECTION] ** -0.5 if first else 1.0
    while step < 0.1 * optimal_step:
        step *= 1.5
    while step > 1.9 * optimal_step > 0:
        step = max(optimal_step, 0.1 * step)
    return step


def _solve(
    blocks: RDD, shards: RDD, count: int, penalty: float, iterations: int
) -> tuple[np.ndarray, float]:
    """Run L-BFGS and return the coefficients and their dot product with the feature means."""
    num_tasks = blocks.getNumPartitions()
    cached = [shards.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        gram = _inner_products(shards)
        for iteration in range(iterations):
            if gram[_GRADIENT, _GRADIENT] <= _TOLERANCE**2:
                break
            mix = _next_direction(gram)
            direction = shards.flatMap(
                partial(_scatter_direction, mix=mix)
            ).partitionBy(num_tasks)
            products = blocks.cogroup(direction, num_tasks).flatMap(_gram_products)
            if iteration % _REPLAYED_ITERATIONS:
                products = products.partitionBy(num_tasks)
            mean = gram[_MEANS] @ mix
            update = partial(
                _update_history, mix=mix, mean=mean, count=count, penalty=penalty
            )
            shards = shards.cogroup(products, num_tasks).mapValues(update)
            cached.append(shards.persist(StorageLevel.MEMORY_AND_DISK))
            gram = _inner_products(shards)
            cached.pop(0).unpersist()

            step = _step_length(gram, first=iteration == 0)
            shards = shards.mapValues(partial(_apply_step, step=step))
            gram[_GRADIENT] += step * gram[_LAST_EFFECT]
            gram[:, _GRADIENT] += step * gram[:, _LAST_EFFECT]
        results = shards.mapValues(
            lambda shard: (
                shard.coefficients * shard.scale,
                shard.coefficients @ shard.basis[_MEANS],
            )
        )
        coefficients, offsets = zip(
            *(result for _, result in sorted(results.collect()))
        )
        return np.concatenate(coefficients), float(sum(offsets))
    finally:
        for rdd in cached:
            rdd.unpersist()


@dataclass(frozen=True)
class ShardedRidge:
    """Predicts ``label`` from the sparse vector ``features``."""

    coefficients: Broadcast
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, width: int, reg_param: float, iterations: int
    ) -> "ShardedRidge":
        """Fit on one or more examples with ``width`` features each.

        ``reg_param`` has the same meaning as in ``LinearRegression`` without standardization.
        """
        summary = examples.agg(F.count("*"), F.avg("label"), F.stddev("label")).first()
        count = summary[0]
        mean = summary[1]
        stddev = summary[2] or 1.0
        scaled = examples.select(
            F.unwrap_udt("features").alias("vector"),
            ((F.col("label") - mean) / stddev).alias("label"),
        )
        num_tasks = math.ceil(max(count / EXAMPLES_PER_TASK, width / PLACES_PER_TASK))
        bounds = np.arange(num_tasks + 1) * width // num_tasks
        pack = partial(_build_sparse_block, bounds=bounds)
        packed = scaled.repartition(num_tasks).mapInArrow(pack, "id long, block binary")
        blocks = packed.rdd.mapValues(pickle.loads).partitionBy(num_tasks)
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            moments = blocks.flatMap(_compute_moments).groupByKey(num_tasks)
            init_shard = partial(_init_shard, bounds=bounds, count=count)
            shards = moments.map(init_shard, preservesPartitioning=True)
            coefficients, offset = _solve(
                blocks, shards, count, reg_param / stddev, iterations
            )
        finally:
            blocks.unpersist()
        return cls(
            blocks.context.broadcast(coefficients * stddev), mean - offset * stddev
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        coefficients = self.coefficients

        def weighted_sums(vectors: pa.Array) -> pa.Array:
            _, _, indices, values = vectors.flatten()
            terms = (
                coefficients.value[indices.flatten().to_numpy()]
                * values.flatten().to_numpy()
            )
            sums = np.bincount(
                indices.value_parent_indices().to_numpy(), terms, len(vectors)
            )
            return pa.array(sums, pa.float64())

        weighted_sum = F.arrow_udf(weighted_sums, "double")(F.unwrap_udt("features"))
        return rows.withColumn("prediction", weighted_sum + self.intercept)
