"""Maximum a posteriori (MAP) prediction for Bayesian classifiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from postingmill.functions.evaluation import let


def most_probable(log_weights: Mapping[str, Column]) -> Column:
    """Return the highest-weighted ``label`` and its softmax probability as ``confidence``."""
    classes = (
        F.struct(weight.alias("log_weight"), F.lit(label).alias("label"))
        for label, weight in log_weights.items()
    )

    def build_prediction(ranked: Column) -> Column:
        best = ranked[0]
        # Subtract the maximum log weight before exponentiating to avoid overflow.
        total = F.aggregate(
            ranked,
            F.lit(0.0),
            lambda acc, x: acc + F.exp(x["log_weight"] - best["log_weight"]),
        )
        return F.struct(best["label"].alias("label"), (1 / total).alias("confidence"))

    return let(F.sort_array(F.array(*classes), asc=False), build_prediction)
