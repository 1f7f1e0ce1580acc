"""Estimating yearly pay for postings with no salary.

Ridge regression on log pay gives each title word, skill, company and location a multiplicative
effect on the estimate. All tokens are used: they are hashed into a vector of bounded size, and the
regression is solved iteratively. Feature indices unseen in training are dropped, since their
coefficients would be zero anyway. Spark's built-in solver collects the full gradient to the driver
in every iteration, so for wide vectors the same regression is solved in shards on the executors.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.salary import YEARLY_PAY_RANGE, is_plausible_yearly_pay
from postingmill.functions.text import fold
from postingmill.models.ridge import ShardedRidge
from postingmill.operators.cleaning import (
    to_raw_postings,
    with_derived_fields,
    rename_to_job_columns,
)
from postingmill.operators.grouping import first_per_key
from postingmill.schemas import DELIVERY_ORDER
from postingmill.scratch import materialize

_FEATURE_COLUMNS = ("title", "company", "location", "skills")

# Minimum and maximum hash bits. Within this range, use about eight buckets per training posting.
_HASH_BITS = 12, 22

_ITERATIONS = 40

# Largest gradient to collect to the driver in every iteration (half a megabyte).
MAX_GATHERED_PLACES = 1 << 16

# Regularization strength, as a pseudo-count of postings in which a feature has no effect.
_PRIOR_POSTINGS = 3


def _features() -> Column:
    """Build the array of distinct feature tokens for a posting."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return F.coalesce(
            F.transform(values, lambda x: F.concat(F.lit(prefix), x)), F.array()
        )

    tokens = F.concat(
        add_prefix(
            "title:", F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), 0)
        ),
        add_prefix("company:", F.array(fold(F.col("company")))),
        add_prefix("location:", F.array(fold(F.col("location")))),
        add_prefix("region:", F.array(fold(F.substring_index("location", ",", -1)))),
        add_prefix("skill:", F.col("skills")),
    )
    return F.array_distinct(F.array_compact(tokens))


@dataclass(frozen=True)
class TokenVectorizer:
    """Hashes ``tokens`` into ``features``, keeping only buckets seen in training (``places``)."""

    hashing: HashingTF
    places: Broadcast

    @classmethod
    def fit(cls, examples: DataFrame, bits: int) -> "TokenVectorizer":
        """Find which of the ``2 ** bits`` hash buckets the examples use."""
        hashing = HashingTF(
            numFeatures=1 << bits, inputCol="tokens", outputCol="features"
        )
        indices = hashing.transform(examples).select(
            F.explode(F.unwrap_udt("features")["indices"])
        )
        buckets = np.sort(indices.distinct().toArrow().column(0).to_numpy())
        return cls(hashing, examples.sparkSession.sparkContext.broadcast(buckets))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` column."""
        buckets = self.places

        def reindex_vectors(vectors: pa.Array) -> pa.Array:
            vector_type, _, indices, values = vectors.flatten()
            hashed = indices.flatten().to_numpy()
            new_indices = np.searchsorted(buckets.value, hashed).astype(np.int32)
            is_known = (
                np.searchsorted(buckets.value, hashed, side="right") > new_indices
            )
            input_offsets = np.cumsum(np.append(0, indices.value_lengths().to_numpy()))
            offsets = np.cumsum(np.append(0, is_known), dtype=np.int32)[input_offsets]
            size = np.full(len(vectors), max(len(buckets.value), 1), np.int32)
            filtered = new_indices[is_known], values.flatten().to_numpy()[is_known]
            fields = [
                vector_type,
                size,
                *(pa.ListArray.from_arrays(offsets, arr) for arr in filtered),
            ]
            return pa.StructArray.from_arrays(
                fields, [field.name for field in vectors.type]
            )

        reindex_udf = F.arrow_udf(reindex_vectors, VectorUDT())
        return self.hashing.transform(rows).withColumn(
            "features", reindex_udf(F.unwrap_udt("features"))
        )


@dataclass(frozen=True)
class SalaryModel:
    """Predicts yearly pay from ``title``, ``company``, ``location`` and ``skills``."""

    vectorizer: TokenVectorizer
    regression: LinearRegressionModel | ShardedRidge

    @classmethod
    def fit(cls, postings: DataFrame) -> "SalaryModel | None":
        """Fit on postings whose ``avg_salary`` is yearly pay; return ``None`` for empty input."""
        count, stddev = postings.agg(
            F.count("*"), F.stddev_pop(F.log("avg_salary"))
        ).first()
        if not count:
            return None
        examples = postings.select(
            _features().alias("tokens"), F.log("avg_salary").alias("label")
        )
        bits = min(max(count.bit_length() + 3, _HASH_BITS[0]), _HASH_BITS[1])
        vectorizer = TokenVectorizer.fit(examples, bits)
        vectors = vectorizer.transform(examples)
        num_features = len(vectorizer.places.value)
        # Spark divides the penalty by the standard deviation of the labels.
        penalty = _PRIOR_POSTINGS * stddev / count
        if num_features > MAX_GATHERED_PLACES:
            return cls(
                vectorizer,
                ShardedRidge.fit(vectors, num_features, penalty, _ITERATIONS),
            )
        ridge = LinearRegression(
            solver="l-bfgs",
            maxIter=_ITERATIONS,
            standardization=False,
            regParam=penalty,
        )
        return cls(vectorizer, ridge.fit(vectors))

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add ``predicted_salary``. Null inputs and unseen features are ignored."""
        vectors = self.vectorizer.transform(postings.withColumn("tokens", _features()))
        min_pay, max_pay = (F.lit(float(bound)) for bound in YEARLY_PAY_RANGE)
        estimate = F.least(F.greatest(F.exp("prediction"), min_pay), max_pay)
        return self.regression.transform(vectors).select(
            *postings.columns, estimate.alias("predicted_salary")
        )


def estimate_missing_salaries(deliveries: DataFrame, test_from: date) -> DataFrame:
    """Train on postings first fetched before ``test_from`` and predict salaries for two splits.

    The 'missing' split contains postings without a salary. The 'test' split contains later
    postings with yearly pay and includes the actual salary for evaluating the predictions.
    """
    pay = F.col("avg_salary")
    has_label = (F.col("job_salary_period") == "YEAR") & is_plausible_yearly_pay(pay)
    split = (
        F.when(pay.isNull(), "missing")
        .when(has_label & (F.to_date("fetched_at") < test_from), "train")
        .when(has_label, "test")
    )
    cleaned = with_derived_fields(rename_to_job_columns(to_raw_postings(deliveries)))
    dataset = cleaned.select(
        "job_id", *_FEATURE_COLUMNS, pay, split.alias("split"), *DELIVERY_ORDER
    )
    postings = materialize(
        first_per_key(dataset, "job_id", DELIVERY_ORDER), "first-postings"
    )

    model = SalaryModel.fit(postings.filter(F.col("split") == "train"))
    to_predict = postings.filter(F.col("split") != "train")
    if model is None:
        predictions = to_predict.withColumn(
            "predicted_salary", F.lit(None).cast("double")
        )
    else:
        predictions = model.predict(to_predict)
    return predictions.select(
        "job_id", "split", pay.alias("actual_salary"), "predicted_salary"
    )
