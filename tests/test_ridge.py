"""Tests comparing the sharded ridge regression with Spark ML's LinearRegression."""

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from postingmill.models import ridge
from postingmill.models.ridge import ShardedRidge
from tests.builders import collect_sorted_rows


def assert_same_model(
    spark, examples: list[tuple[dict, float]], width: int, iterations: int
):
    rows = [
        (n, Vectors.sparse(width, features), label)
        for n, (features, label) in enumerate(examples)
    ]
    df = spark.createDataFrame(rows, ["id", "features", "label"])
    params = {"solver": "l-bfgs", "standardization": False, "maxIter": iterations}
    expected = LinearRegression(regParam=0.05, **params).fit(df)
    actual = ShardedRidge.fit(df, width, 0.05, iterations)

    def collect_predictions(model) -> dict[int, float]:
        return dict(collect_sorted_rows(model.transform(df), "id", "prediction"))

    assert actual.coefficients.value == pytest.approx(
        expected.coefficients.toArray(), abs=1e-9
    )
    assert collect_predictions(actual) == pytest.approx(
        collect_predictions(expected), abs=1e-9
    )


def test_matches_spark_ml_with_multiple_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(ridge, "EXAMPLES_PER_TASK", 100)
    rng = random.Random(1)
    # Feature 0 is constant, and the last shard has no active features.
    random_features = (
        {rng.randint(1, rng.randint(1, 150)): rng.choice([1, 2]) for _ in range(n % 9)}
        for n in range(400)
    )
    examples = [
        ({0: 1, **features}, rng.gauss(sum(features) / 100, 0.3))
        for features in random_features
    ]
    assert_same_model(spark, examples, width=211, iterations=14)


@pytest.mark.parametrize(
    "examples",
    [
        [({0: 1}, 3.0)],
        [({0: 1}, 0.1), ({1: 1}, 0.1), ({1: 1}, 0.1)],
        [({}, 1.0), ({}, 2.0)],
        [({}, 1.0), ({2: 1}, 2.0)],
    ],
    ids=["one example", "equal labels", "no features", "a block without features"],
)
def test_matches_spark_ml_with_more_tasks_than_examples(spark, monkeypatch, examples):
    monkeypatch.setattr(ridge, "PLACES_PER_TASK", 1)
    assert_same_model(spark, examples, width=4, iterations=5)
