"""Salary percentiles, annualization, disclosure rates and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.salary import annualize
from postingmill.functions.text import fold
from postingmill.operators.cleaning import clean_deliveries
from postingmill.operators.grouping import join_group_summary, first_per_key
from postingmill.operators.quantiles import compute_medians, compute_percentiles
from postingmill.schemas import DELIVERY_ORDER


def compute_percentiles_by_location(jobs: DataFrame) -> DataFrame:
    """Compute exact salary quartiles and the 90th percentile per location, including null."""
    percentiles = {"p25": 25, "p50": 50, "p75": 75, "p90": 90}
    return compute_percentiles(
        jobs, ["location"], "avg_salary", percentiles
    ).withColumnRenamed("n", "jobs")


def annualize_salaries(deliveries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each posting's first salary, original and annualized, plus the ``keep`` columns."""
    salaries = clean_deliveries(deliveries).select(
        "job_id",
        *keep,
        F.col("job_salary_period").alias("period"),
        "avg_salary",
        *DELIVERY_ORDER
    )
    return (
        first_per_key(salaries, "job_id", DELIVERY_ORDER)
        .drop(*DELIVERY_ORDER)
        .withColumn("yearly_salary", annualize(F.col("avg_salary"), F.col("period")))
    )


def compute_disclosure_rates(deliveries: DataFrame) -> DataFrame:
    """Count each employer's postings, those that disclosed a salary, and those that did so late.

    Only postings with a salary are stored, so ``disclosed_share`` is the dashboard's coverage of
    an employer's postings. A posting is attributed to the employer in its first delivery.
    """
    has_salary = (
        F.coalesce("job_min_salary", "job_max_salary").isNotNull().alias("paid")
    )
    first_delivery = F.min_by(
        F.struct("employer_name", has_salary), F.struct(*DELIVERY_ORDER)
    )
    return (
        deliveries.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(first_delivery.alias("first"), F.bool_or(has_salary).alias("ever_paid"))
        .groupBy(F.col("first.employer_name").alias("company"))
        .agg(
            F.count("*").alias("postings"),
            F.count_if("ever_paid").alias("disclosed"),
            F.count_if(F.col("ever_paid") & ~F.col("first.paid")).alias(
                "disclosed_late"
            ),
        )
        .withColumn("disclosed_share", F.col("disclosed") / F.col("postings"))
    )


def find_outliers(
    jobs: DataFrame, min_peers: int = 20, max_deviations: int = 5
) -> DataFrame:
    """Find salary outliers among jobs with the same title.

    Distance from the median is measured in median absolute deviations (``mad``). Both statistics
    are robust to the hourly rates and typos this is meant to detect. Titles with fewer than
    ``min_peers`` salaries or a MAD of zero are skipped.
    """
    salaries = jobs.select(
        "job_id", fold(F.col("title")).alias("peers"), "avg_salary"
    ).dropna()
    medians = compute_medians(salaries, ["peers"], "avg_salary", "median_salary")
    deviations = join_group_summary(
        salaries, medians.filter(F.col("n") >= min_peers).drop("n"), ["peers"]
    )
    deviations = deviations.withColumn(
        "deviation", F.abs(F.col("avg_salary") - F.col("median_salary"))
    )
    mad_by_title = compute_medians(deviations, ["peers"], "deviation", "mad").filter(
        F.col("mad") > 0
    )
    return (
        join_group_summary(deviations, mad_by_title, ["peers"])
        .filter(F.col("deviation") > F.col("mad") * max_deviations)
        .select("job_id", "avg_salary", "median_salary", "mad")
    )
