"""Dashboard reports over the ``jobs`` table.

``job_id`` is the table's primary key, so a row count gives the number of distinct jobs without
shuffling the ids.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postingmill.functions.filters import JobFilter
from postingmill.functions.salary import (
    HISTOGRAM_BINS,
    histogram_bin,
    range_label,
    to_thousandths,
)
from postingmill.operators.grouping import top_n
from postingmill.schemas import JOB_COLUMNS

LISTING_LIMIT = 1000
TOP_COMPANIES_LIMIT = 15


def newest_first() -> tuple[Column, Column]:
    """Return the sort order used by all job listings."""
    return F.desc("date_posted"), F.desc("job_id")


def histogram_aggregates() -> tuple[Column, Column, Column]:
    """Return the min, max and count aggregates for each salary histogram bin."""
    return (
        F.min("avg_salary").alias("bin_min"),
        F.max("avg_salary").alias("bin_max"),
        F.count("*").alias("c"),
    )


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per day ``d`` from start to end inclusive, or none for a reversed range."""
    days = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return days.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def matching_jobs(jobs: DataFrame, job_filter: JobFilter) -> DataFrame:
    """Return the jobs that match the filter."""
    return jobs.filter(job_filter.condition())


def with_skill_row_counts(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add ``skill_rows``, each job's row count in ``job_skills`` regardless of skill value."""
    counts = job_skills.groupBy("job_id").agg(F.count("*").alias("skill_rows"))
    return jobs.join(counts, "job_id", "left").fillna({"skill_rows": 0})


def job_listing(
    jobs: DataFrame, job_filter: JobFilter, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Return the most recent matching jobs with row numbers."""
    return top_n(
        matching_jobs(jobs, job_filter).select(*JOB_COLUMNS), limit, *newest_first()
    )


def listing_kpis(listing: DataFrame) -> DataFrame:
    """Count rows, distinct companies and distinct locations in a listing, not in all matches."""
    return listing.agg(
        F.count("*").alias("jobs"),
        F.count_distinct("company").alias("companies"),
        F.count_distinct("location").alias("locations"),
    )


def daily_trend(jobs: DataFrame, job_filter: JobFilter) -> DataFrame:
    """Count matching jobs per posting date ``d``. Dates without jobs are omitted."""
    by_day = matching_jobs(jobs, job_filter).groupBy(F.col("date_posted").alias("d"))
    return by_day.agg(F.count("*").alias("jobs"))


def rolling_daily_trend(jobs: DataFrame, job_filter: JobFilter) -> DataFrame:
    """Return the zero-filled daily trend with a seven-day moving average and a running total."""
    date_spine = build_date_spine(jobs.sparkSession, job_filter.start, job_filter.end)
    daily_counts = date_spine.join(daily_trend(jobs, job_filter), "d", "left").fillna(
        {"jobs": 0}
    )
    date_window = Window.orderBy("d")
    return daily_counts.withColumns(
        {
            "mean_7d": F.avg("jobs").over(
                date_window.rowsBetween(-6, Window.currentRow)
            ),
            "running_jobs": F.sum("jobs").over(date_window),
        }
    )


def top_companies(
    jobs: DataFrame, job_filter: JobFilter, limit: int = TOP_COMPANIES_LIMIT
) -> DataFrame:
    """Rank the top companies by matching job count. Jobs with a null company form one group."""
    counts = (
        matching_jobs(jobs, job_filter).groupBy("company").agg(F.count("*").alias("c"))
    )
    return top_n(counts, limit, F.desc("c"), F.asc_nulls_last("company"))


def salary_histogram(
    jobs: DataFrame, job_filter: JobFilter, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count matching jobs in equal-width bins over the filter's salary range.

    Labels use the observed min and max. Empty bins are omitted; a zero-width range returns no rows.
    """
    low = to_thousandths(F.lit(job_filter.min_salary))
    high = to_thousandths(F.lit(job_filter.max_salary))
    return (
        matching_jobs(jobs, job_filter)
        .filter(high > low)
        .groupBy(
            histogram_bin(to_thousandths(F.col("avg_salary")), low, high, bins).alias(
                "bin"
            )
        )
        .agg(*histogram_aggregates())
        .withColumn("range", range_label(F.col("bin_min"), F.col("bin_max")))
    )
