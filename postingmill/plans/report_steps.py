"""Intermediate report steps as separate queries, for tracing a metric to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions import skills
from postingmill.functions.filters import JobFilter
from postingmill.operators import categories, quality
from postingmill.operators.reports import matching_jobs
from postingmill.plans import dashboard
from postingmill.plans.common import REPORT_FILTER, cast_decimals_to_double
from postingmill.sources.dataset import DatasetReader


def _read_cleaned_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.cleaned_skills(DatasetReader(spark, data_dir).job_skills())


def filter_date_range(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return jobs that match the filter's date range."""
    return cast_decimals_to_double(
        DatasetReader(spark, data_dir).jobs().filter(job_filter.date_condition())
    )


def filter_salary_range(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return jobs that match the filter's salary range."""
    return cast_decimals_to_double(
        DatasetReader(spark, data_dir).jobs().filter(job_filter.salary_condition())
    )


def filter_keyword(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return jobs that contain the filter's keyword."""
    return cast_decimals_to_double(
        DatasetReader(spark, data_dir).jobs().filter(job_filter.keyword_condition())
    )


def skills_inner_join(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Inner join the filtered jobs to their skill rows on ``job_id``."""
    reader = DatasetReader(spark, data_dir)
    return cast_decimals_to_double(
        matching_jobs(reader.jobs(), job_filter).join(reader.job_skills(), "job_id")
    )


def skills_in_scope(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return the skill rows for jobs that match the filter."""
    reader = DatasetReader(spark, data_dir)
    return categories.skills_for_jobs(
        matching_jobs(reader.jobs(), job_filter), reader.job_skills()
    )


def sanitize_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill row with the sanitized text used for overview classification."""
    job_skills = DatasetReader(spark, data_dir).job_skills()
    return job_skills.withColumn("sanitized", skills.sanitize_skill(F.col("skill")))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize each skill, then collapse and trim its whitespace, as the detail view does."""
    return _read_cleaned_skills(spark, data_dir)


def filter_skill_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned skill rows that are short enough for the detail view."""
    return _read_cleaned_skills(spark, data_dir).filter(
        skills.is_short_phrase(F.col("skill"))
    )


def filter_skill_stoplist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned skill rows that contain no stop words."""
    return _read_cleaned_skills(spark, data_dir).filter(
        ~skills.has_stop_word(F.col("skill"))
    )


def classify_skill_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill row with its overview category."""
    reader = DatasetReader(spark, data_dir)
    return reader.job_skills().withColumn(
        "cat", reader.taxonomy().overview_category(F.col("skill"))
    )


def classify_skill_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill row included in the detail view with its detail category."""
    reader = DatasetReader(spark, data_dir)
    return categories.detail_mentions(reader.job_skills(), reader.taxonomy())


def category_counts(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Count postings and mentions per breakdown category, without building the skill lists."""
    breakdown = dashboard.category_breakdown(spark, data_dir, job_filter)
    return breakdown.select("cat", "postings", "occurrences")


def category_skill_list(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return the skill list for each category in the breakdown."""
    breakdown = dashboard.category_breakdown(spark, data_dir, job_filter)
    return breakdown.select("cat", "included_skills")


def align_to_overview(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Return the breakdown with the same categories and positions as the overview."""
    reader = DatasetReader(spark, data_dir)
    filtered_jobs = matching_jobs(reader.jobs(), job_filter)
    views = categories.breakdown_and_overview(
        filtered_jobs, reader.job_skills(), reader.taxonomy()
    )
    return categories.align_to_overview(*views)


def attach_definitions(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Add category descriptions to the breakdown.

    The breakdown keeps its own ordering and any categories missing from the overview.
    """
    return categories.with_descriptions(
        dashboard.category_breakdown(spark, data_dir, job_filter),
        DatasetReader(spark, data_dir).skill_categories(),
    )


def dq_job_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct job IDs in ``jobs``."""
    return quality.job_uniqueness(DatasetReader(spark, data_dir).jobs())


def dq_skill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in ``job_skills``."""
    return quality.skill_volume(DatasetReader(spark, data_dir).job_skills())


def dq_top_skills(
    spark: SparkSession, data_dir: str, limit: int = quality.TOP_SKILLS
) -> DataFrame:
    """Return the most frequent skill values exactly as stored."""
    return quality.top_skills(DatasetReader(spark, data_dir).job_skills(), limit)
