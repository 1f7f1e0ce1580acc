"""Market-wide aggregates by month, company and location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators.demand import held_skills
from postingmill.operators.quantiles import compute_medians

_DIMENSIONS = ("month", "company", "location")


def cube(jobs: DataFrame) -> DataFrame:
    """Compute job count and mean salary for every combination of month, company and location.

    The ``by_*`` flags distinguish subtotals from groups with a null key. Jobs are pre-aggregated
    to the finest grain, so the eight grouping sets expand the aggregates rather than the job rows.
    """
    pre_aggregated = (
        jobs.withColumn("month", F.trunc("date_posted", "month"))
        .groupBy(*_DIMENSIONS)
        .agg(
            F.count("*").alias("jobs"),
            F.sum("avg_salary").alias("pay"),
            F.count("avg_salary").alias("paid_jobs"),
        )
    )
    flag_cols = [f"by_{dimension}" for dimension in _DIMENSIONS]
    return (
        pre_aggregated.cube(*_DIMENSIONS)
        .agg(
            *(
                (F.grouping(name) == 0).alias(flag)
                for name, flag in zip(_DIMENSIONS, flag_cols)
            ),
            F.sum("jobs").alias("jobs"),
            F.try_divide(F.sum("pay").cast("double"), F.sum("paid_jobs")).alias(
                "mean_salary"
            ),
        )
        .select(*flag_cols, *_DIMENSIONS, "jobs", "mean_salary")
    )


def company_profiles(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return each company's job and location counts, date range, median salary and top skill."""
    company_jobs = jobs.filter(F.col("company").isNotNull())
    activity = company_jobs.groupBy("company").agg(
        F.count("*").alias("jobs"),
        F.count_distinct("location").alias("locations"),
        F.min("date_posted").alias("first_posted"),
        F.max("date_posted").alias("last_posted"),
    )
    median_salaries = compute_medians(
        company_jobs, ["company"], "avg_salary", "median_salary"
    ).drop("n")
    top_skills = (
        held_skills(company_jobs, job_skills)
        .groupBy("company", "skill")
        .count()
        .groupBy("company")
        .agg(F.min(F.struct(-F.col("count"), "skill"))["skill"].alias("top_skill"))
    )
    return activity.join(median_salaries, "company", "left").join(
        top_skills, "company", "left"
    )
