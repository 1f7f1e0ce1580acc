"""Compute the dashboard reports for a table of filters in a single pass over the jobs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.filters import SEARCHED_COLUMNS, keyword_pattern
from postingmill.functions.salary import histogram_bin, to_thousandths
from postingmill.functions.taxonomy import Taxonomy
from postingmill.operators.categories import category_bitmasks, count_per_category
from postingmill.operators.grouping import top_n_per_group
from postingmill.operators.reports import histogram_aggregates, newest_first

PRECOMPUTED_LISTING_LIMIT = 500
MONTH_SALT_BUCKETS = 32


def _explode_filters_by_month(filters: DataFrame, lanes: int) -> DataFrame:
    """Explode each filter by month in its date range and by salt bucket, and prepare its keyword.

    ``needle`` is the keyword's literal prefix, up to the first wildcard.
    """
    keyword = F.lower(F.coalesce("keyword", F.lit("")))
    literal_prefix = F.regexp_extract(keyword, r"(?s)^(?:[^%_\\]++|\\.)*+", 0)
    months = F.sequence(
        F.trunc("start_d", "month"),
        F.trunc("end_d", "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    monthly_filters = filters.filter(F.col("start_d") <= F.col("end_d")).select(
        "filter_id",
        "start_d",
        "end_d",
        to_thousandths(F.col("smin")).alias("low"),
        to_thousandths(F.col("smax")).alias("high"),
        (keyword == "").alias("any_text"),
        F.regexp_replace(literal_prefix, r"(?s)\\(.)", "$1").alias("needle"),
        F.when(literal_prefix != keyword, keyword_pattern(keyword)).alias("pattern"),
        F.explode(months).alias("month"),
    )
    return monthly_filters.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    )


def _matches_keyword(lower_text: Column) -> Column:
    # A non-constant LIKE pattern is compiled for every row, so evaluate it only when needed.
    pattern = F.col("pattern")
    return lower_text.contains(F.col("needle")) & (
        pattern.isNull() | F.like(lower_text, pattern)
    )


def match_filters(
    jobs: DataFrame, filters: DataFrame, lanes: int = MONTH_SALT_BUCKETS
) -> DataFrame:
    """Return one row per job and matching filter. ``jobs`` may be a streaming DataFrame.

    Adds ``filter_id`` and, in thousandths, the job's ``pay`` and the filter's ``low`` and
    ``high``. Using the month as a join key makes this an equi-join: a job is only compared with
    filters that cover its month. Spark broadcasts the filters if they are small enough. Otherwise
    a month would be a hot key, so jobs are salted into ``lanes`` buckets by a hash of their ID.
    """
    lower_cols = {f"lower_{name}": F.lower(name) for name in SEARCHED_COLUMNS}
    prepared_jobs = jobs.withColumns(
        {**lower_cols, "pay": to_thousandths(F.col("avg_salary"))}
    )
    join_condition = (
        (F.trunc("date_posted", "month") == F.col("month"))
        & (F.pmod(F.hash("job_id"), F.lit(lanes)) == F.col("lane"))
        & F.col("date_posted").between(F.col("start_d"), F.col("end_d"))
        & F.col("pay").between(F.col("low"), F.col("high"))
        & reduce(
            or_,
            (_matches_keyword(F.col(name)) for name in lower_cols),
            F.col("any_text"),
        )
    )
    matches = prepared_jobs.join(
        _explode_filters_by_month(filters, lanes), join_condition
    )
    return matches.select("filter_id", "pay", "low", "high", *jobs.columns)


def compute_totals(jobs: DataFrame, filters: DataFrame) -> DataFrame:
    """Count jobs and distinct companies and locations per filter, with zeros if none match."""
    counts = (
        match_filters(jobs, filters)
        .groupBy("filter_id")
        .agg(
            F.count("*").alias("jobs"),
            F.count_distinct("company").alias("companies"),
            F.count_distinct("location").alias("locations"),
        )
    )
    return filters.select("filter_id").join(counts, "filter_id", "left").fillna(0)


def build_listings(
    jobs: DataFrame, filters: DataFrame, limit: int = PRECOMPUTED_LISTING_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` jobs for each filter, with their ``position``."""
    latest = top_n_per_group(
        match_filters(jobs, filters), "filter_id", limit, *newest_first()
    )
    return latest.select(
        "filter_id", "position", "job_id", "title", "avg_salary", "date_posted"
    )


def build_histograms(jobs: DataFrame, filters: DataFrame) -> DataFrame:
    """Build a salary histogram for each filter where ``smax`` is greater than ``smin``."""
    salary_bin = histogram_bin(F.col("pay"), F.col("low"), F.col("high"))
    return (
        match_filters(jobs, filters.filter(F.col("smax") > F.col("smin")))
        .groupBy("filter_id", salary_bin.alias("bin"))
        .agg(*histogram_aggregates())
    )


def build_category_overviews(
    jobs: DataFrame, job_skills: DataFrame, filters: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Count the matching jobs that mention each category, per filter."""
    job_bitmasks = jobs.join(category_bitmasks(job_skills, taxonomy), "job_id")
    return count_per_category(
        match_filters(job_bitmasks, filters), taxonomy, "filter_id"
    )
