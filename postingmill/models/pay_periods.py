"""Classifying pay as hourly, weekly, monthly or yearly.

``jobs`` mixes pay periods without recording them, while the feed usually states the period. The
amount alone is ambiguous: a director's weekly pay can equal a clerk's monthly pay. A model trained
on the feed therefore predicts each job's yearly salary, and each period is scored by its prior
frequency and by how close the annualized amount is to that prediction. Residuals are assumed to be
heavy-tailed (Laplace) on a log scale.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.evaluation import evaluated_once
from postingmill.functions.salary import (
    PERIODS_PER_YEAR,
    is_plausible_yearly_pay,
    annualize,
)
from postingmill.models.posterior import most_probable
from postingmill.models.salary import SalaryModel
from postingmill.operators.pay import annualize_salaries
from postingmill.scratch import materialize

_FEATURE_COLUMNS = ("title", "company", "location")

# Lower bound on the error scale, for feeds so small that the model fits every example exactly.
_MIN_LOG_ERROR = 0.05


def _with_null_skills(postings: DataFrame) -> DataFrame:
    return postings.withColumn("skills", F.lit(None).cast("array<string>"))


def _with_salary_estimate(jobs: DataFrame, examples: DataFrame) -> DataFrame:
    model = SalaryModel.fit(examples.withColumn("avg_salary", F.col("yearly_salary")))
    if model is None:
        null_prediction = F.lit(None).cast("struct<label: string, confidence: double>")
        return jobs.withColumn("guess", null_prediction)

    pay = F.col("avg_salary")
    expected = F.col("predicted_salary")
    log_mae_expr = F.avg(F.abs(F.log(F.col("yearly_salary") / expected)))
    count_exprs = (F.count_if(F.col("period") == period) for period in PERIODS_PER_YEAR)
    log_mae, *counts = model.predict(examples).agg(log_mae_expr, *count_exprs).first()
    scale = max(log_mae, _MIN_LOG_ERROR)
    log_weights = {
        period: math.log(count + 1)
        - F.abs(F.log(pay * periods_per_year / expected)) / scale
        for (period, periods_per_year), count in zip(PERIODS_PER_YEAR.items(), counts)
    }
    prediction = F.when(pay > 0, most_probable(log_weights))
    return model.predict(_with_null_skills(jobs)).withColumn(
        "guess", evaluated_once(prediction)
    )


def infer_pay_periods(jobs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each job's most probable ``period``, with its ``confidence`` and ``yearly_salary``.

    All three are null if the job has no positive pay or no delivery states a period.
    """
    salaries = annualize_salaries(deliveries, keep=_FEATURE_COLUMNS)
    examples = materialize(
        salaries.filter(is_plausible_yearly_pay(F.col("yearly_salary"))), "stated"
    )
    return _with_salary_estimate(jobs, _with_null_skills(examples)).select(
        "job_id",
        "avg_salary",
        F.col("guess.label").alias("period"),
        "guess.confidence",
        annualize(F.col("avg_salary"), F.col("guess.label")).alias("yearly_salary"),
    )
