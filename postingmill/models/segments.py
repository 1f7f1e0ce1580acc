"""Clustering jobs into segments by their required skills."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators.demand import held_skills
from postingmill.operators.grouping import top_n
from postingmill.scratch import materialize, materialize_with_count
from postingmill.session import run_concurrently

_ITERATIONS = 10


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, seeds: Sequence[int]
) -> KMeansModel:
    """Fit one model per seed and keep the lowest-cost one, to guard against poor local minima."""
    kmeans = KMeans(
        k=num_clusters, maxIter=_ITERATIONS, weightCol="count", predictionCol="segment"
    )
    fit_tasks = (
        partial(kmeans.copy({kmeans.seed: seed}).fit, points) for seed in seeds
    )
    models = run_concurrently(points.sparkSession, *fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost)


def job_segments(
    jobs: DataFrame,
    job_skills: DataFrame,
    num_segments: int = 8,
    vocabulary_size: int = 100,
    seeds: Sequence[int] = (1, 2),
) -> DataFrame:
    """Cluster jobs with k-means, using the most frequent skills as features.

    Returns each job with at least one such skill, its count of them and its zero-based ``segment``.
    """
    skills = materialize(held_skills(jobs.select("job_id"), job_skills), "held-skills")
    vocabulary = top_n(
        skills.groupBy("skill").count(), vocabulary_size, F.desc("count"), "skill"
    )
    profiles = materialize(
        skills.join(F.broadcast(vocabulary), "skill")
        .groupBy("job_id")
        .agg(
            F.sort_array(F.collect_list(F.col("position").cast("string"))).alias(
                "positions"
            )
        ),
        "job-profiles",
    )
    # Collapse jobs with identical skills into one weighted point.
    points, point_count = materialize_with_count(
        profiles.groupBy("positions").count(), "points"
    )

    if point_count < 2:
        assigned = profiles.withColumn("segment", F.lit(0))
    else:
        positions = [str(position) for position in range(1, vocabulary_size + 1)]
        vectorizer = CountVectorizerModel.from_vocabulary(
            positions, "positions", "features"
        )
        model = _fit_best_kmeans(
            vectorizer.transform(points), min(num_segments, point_count), seeds
        )
        assigned = model.transform(vectorizer.transform(profiles))
    return assigned.select(
        "job_id", F.size("positions").alias("vocabulary_skills"), "segment"
    )
