"""Dashboard panel queries for a single filter or a batch of requested filters."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postingmill.functions.filters import JobFilter
from postingmill.operators import categories, filter_sets, reports
from postingmill.operators.named_sql import run_sql
from postingmill.plans.common import REPORT_FILTER, cast_decimals_to_double
from postingmill.scratch import new_folder_path
from postingmill.sources.dataset import DatasetReader
from postingmill.workflows.dashboard import Dashboard

SKILL_DEMAND_BY_LOCATION_SQL = """
    SELECT location, count(*) AS jobs, max(avg_salary) AS top_salary
    FROM jobs
    WHERE date_posted BETWEEN :start_d AND :end_d
      AND avg_salary >= :smin
      AND job_id IN (SELECT DISTINCT job_id FROM job_skills WHERE skill = :skill)
    GROUP BY location
"""
GRADUATE_JOB_PARAMETERS = {
    "skill": "bachelor's degree",
    "start_d": REPORT_FILTER.start,
    "end_d": REPORT_FILTER.end,
    "smin": 50_000,
}


def filter_jobs(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return all jobs matching the filter, with their skill row counts."""
    reader = DatasetReader(spark, data_dir)
    matching_jobs = reports.matching_jobs(reader.jobs(), job_filter)
    return cast_decimals_to_double(
        reports.with_skill_row_counts(matching_jobs, reader.job_skills())
    )


def job_listing(
    spark: SparkSession,
    data_dir: str,
    job_filter: JobFilter = REPORT_FILTER,
    limit: int = reports.LISTING_LIMIT,
) -> DataFrame:
    """Return the most recent jobs matching the filter."""
    return cast_decimals_to_double(
        reports.job_listing(DatasetReader(spark, data_dir).jobs(), job_filter, limit)
    )


def listing_kpis(
    spark: SparkSession,
    data_dir: str,
    job_filter: JobFilter = REPORT_FILTER,
    limit: int = reports.LISTING_LIMIT,
) -> DataFrame:
    """Count the jobs and the distinct companies and locations in the listing."""
    return reports.listing_kpis(job_listing(spark, data_dir, job_filter, limit))


def daily_trend(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Count matching jobs by posting date."""
    return reports.daily_trend(
        DatasetReader(spark, data_dir).jobs(), job_filter
    ).orderBy("d")


def rolling_daily_trend(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return the gap-filled daily trend with a seven-day moving average and a running total."""
    return reports.rolling_daily_trend(
        DatasetReader(spark, data_dir).jobs(), job_filter
    )


def top_companies(
    spark: SparkSession,
    data_dir: str,
    job_filter: JobFilter = REPORT_FILTER,
    limit: int = reports.TOP_COMPANIES_LIMIT,
) -> DataFrame:
    """Return the companies with the most matching jobs."""
    return reports.top_companies(
        DatasetReader(spark, data_dir).jobs(), job_filter, limit
    )


def salary_histogram(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Count matching jobs in 20 equal-width salary bins."""
    histogram = reports.salary_histogram(
        DatasetReader(spark, data_dir).jobs(), job_filter
    )
    return cast_decimals_to_double(histogram).orderBy("bin")


def skill_category_overview(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Count the matching jobs that mention each skill category."""
    reader = DatasetReader(spark, data_dir)
    matching_jobs = reports.matching_jobs(reader.jobs(), job_filter)
    return categories.overview(matching_jobs, reader.job_skills(), reader.taxonomy())


def _get_detail_mentions(reader: DatasetReader, job_filter: JobFilter) -> DataFrame:
    skills = categories.skills_for_jobs(
        reports.matching_jobs(reader.jobs(), job_filter), reader.job_skills()
    )
    return categories.detail_mentions(skills, reader.taxonomy())


def category_breakdown(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """List the skills of matching jobs by category, with a count for each skill.

    Only short phrases without stop words are included.
    """
    return categories.breakdown(
        _get_detail_mentions(DatasetReader(spark, data_dir), job_filter)
    )


def category_skill_counts(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return the breakdown's skill counts as rows, for vocabularies too large for one list."""
    return categories.skill_counts(
        _get_detail_mentions(DatasetReader(spark, data_dir), job_filter)
    )


def category_report(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return the category breakdown in overview order, with category descriptions."""
    reader = DatasetReader(spark, data_dir)
    matching_jobs = reports.matching_jobs(reader.jobs(), job_filter)
    summaries = categories.breakdown_and_overview(
        matching_jobs, reader.job_skills(), reader.taxonomy()
    )
    return categories.category_report(*summaries, reader.skill_categories())


def dashboard_refresh(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Publish all seven panels and read them back as labelled values."""
    reader = DatasetReader(spark, data_dir)
    dashboard = Dashboard(spark, new_folder_path(spark, "dashboard"))
    dashboard.refresh(
        reader.jobs(),
        reader.job_skills(),
        job_filter,
        reader.taxonomy(),
        reader.skill_categories(),
    )
    return dashboard.digest()


def run_named_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = SKILL_DEMAND_BY_LOCATION_SQL,
    parameters: Mapping[str, Any] = GRADUATE_JOB_PARAMETERS,
) -> DataFrame:
    """Run SQL with named parameters.

    The default query summarizes jobs requiring a bachelor's degree by location.
    """
    reader = DatasetReader(spark, data_dir)
    return cast_decimals_to_double(
        run_sql(reader.jobs(), reader.job_skills(), sql, parameters)
    )


def filter_set_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs, companies and locations for each requested filter, with no listing limit."""
    reader = DatasetReader(spark, data_dir)
    return filter_sets.compute_totals(reader.jobs(), reader.report_filters())


def filter_set_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recent jobs for each requested filter."""
    reader = DatasetReader(spark, data_dir)
    return cast_decimals_to_double(
        filter_sets.build_listings(reader.jobs(), reader.report_filters())
    )


def filter_set_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a salary histogram for each requested filter over that filter's salary range."""
    reader = DatasetReader(spark, data_dir)
    return cast_decimals_to_double(
        filter_sets.build_histograms(reader.jobs(), reader.report_filters())
    )


def filter_set_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the skill category overview for each requested filter."""
    reader = DatasetReader(spark, data_dir)
    return filter_sets.build_category_overviews(
        reader.jobs(), reader.job_skills(), reader.report_filters(), reader.taxonomy()
    )
