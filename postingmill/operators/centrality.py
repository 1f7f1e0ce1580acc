"""Rank skills by centrality in the skill co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators.baskets import Baskets
from postingmill.scratch import materialize, materialize_with_count

# Iterations within one query plan reuse a single shuffle of the edges, but a long plan is slow to
# optimize and expensive to recompute.
_ITERATIONS_PER_PLAN = 5


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = 100_000,
) -> DataFrame:
    """Compute weighted PageRank over undirected edges (a, b, weight), each listed once.

    Returns every ``node`` that has an edge, with its degree (``neighbours``) and ``score``. To
    limit skew, a high-degree node's edges are sharded and its score is replicated to each shard.
    """
    both_directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")),
    )
    directed_edges = materialize(edges, "links").select(
        F.inline(both_directions), "weight"
    )
    degree = F.count("*").alias("neighbours")
    nodes, node_count = materialize_with_count(
        directed_edges.groupBy("node").agg(degree, F.sum("weight").alias("strength")),
        "nodes",
    )
    shard_count = F.ceil(F.col("neighbours") / links_per_shard)
    transitions = materialize(
        directed_edges.join(nodes, "node").select(
            "node",
            F.pmod(F.xxhash64("neighbour"), shard_count).alias("shard"),
            "neighbour",
            (F.col("weight") / F.col("strength")).alias("portion"),
        ),
        "transitions",
    )

    uniform_score = 1 / max(node_count, 1)
    shard_ids = F.explode(F.sequence(F.lit(0), shard_count - 1))
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("portion")
    )
    scores = nodes.select("node", "neighbours", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        # Edges are symmetric, so counting incoming edges recovers each node's degree.
        scores = (
            transitions.join(scores.withColumn("shard", shard_ids), ["node", "shard"])
            .groupBy(F.col("neighbour").alias("node"))
            .agg(degree, next_score.alias("score"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
    return scores


def skill_centrality(
    jobs: DataFrame, job_skills: DataFrame, min_jobs: int = 3
) -> DataFrame:
    """Compute PageRank for skills, connecting those that co-occur in at least ``min_jobs`` jobs."""
    baskets = Baskets.build(jobs, job_skills, min_jobs)
    (pairs,) = baskets.frequent_sets(max_size=2)
    scores = page_rank(pairs.toDF("a", "b", "weight")).withColumnRenamed("node", "item")
    return scores.join(baskets.vocabulary, "item").select(
        "skill", "neighbours", "score"
    )
