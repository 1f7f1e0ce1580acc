"""Individual load steps, for debugging where a posting was modified or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions import skills
from postingmill.operators import cleaning, pages
from postingmill.plans.common import create_empty_store, cast_decimals_to_double
from postingmill.schemas import DELIVERY_ORDER, JOB_COLUMNS
from postingmill.sources.dataset import DatasetReader
from postingmill.sources.store import PostingStore
from postingmill.workflows.load import load_deliveries, select_new_postings


def _read_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rename_to_job_columns(
        cleaning.to_raw_postings(DatasetReader(spark, data_dir).deliveries())
    )


def _read_derived_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_derived_fields(_read_raw_postings(spark, data_dir))


def _build_store_from_deliveries(spark: SparkSession, data_dir: str) -> PostingStore:
    reader = DatasetReader(spark, data_dir)
    store = create_empty_store(reader)
    load_deliveries(store, reader.deliveries())
    return store


def latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the latest landing zone folder, which a catch-up load would read."""
    latest_objects = pages.filter_latest_folder(
        DatasetReader(spark, data_dir).archived_objects()
    )
    return pages.extract_postings(pages.parse_objects(latest_objects)).select(
        "object_key", "pos", "job_id"
    )


def drop_unsalaried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that have a salary, with their original salary bounds."""
    postings_with_salary = cleaning.drop_missing_salaries(
        _read_raw_postings(spark, data_dir)
    )
    return cast_decimals_to_double(
        postings_with_salary.select("delivery_id", "job_id", "salary_min", "salary_max")
    )


def fill_salary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's salary bounds, filling a missing bound from the other."""
    filled_postings = cleaning.fill_salary_bounds(_read_raw_postings(spark, data_dir))
    return cast_decimals_to_double(
        filled_postings.select("delivery_id", "salary_min", "salary_max")
    )


def salary_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary midpoint of each delivery."""
    return cast_decimals_to_double(
        _read_derived_postings(spark, data_dir).select("delivery_id", "avg_salary")
    )


def posting_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting date of each delivery."""
    return _read_derived_postings(spark, data_dir).select("delivery_id", "date_posted")


def project_job_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project deliveries that have a salary onto the ``jobs`` schema, before deduplication."""
    cleaned_postings = cleaning.clean_deliveries(
        DatasetReader(spark, data_dir).deliveries()
    )
    return cast_decimals_to_double(cleaned_postings.select(*JOB_COLUMNS))


def skills_from_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skills from deliveries whose qualifications are a list, keeping duplicates."""
    extracted_skills = skills.skills_from_list(F.col("qualifications"))
    return _read_raw_postings(spark, data_dir).select(
        "delivery_id", F.explode(extracted_skills).alias("skill")
    )


def skills_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skills from deliveries whose qualifications are a string, keeping duplicates."""
    extracted_skills = skills.skills_from_text(F.col("qualifications"))
    return _read_raw_postings(spark, data_dir).select(
        "delivery_id", F.explode(extracted_skills).alias("skill")
    )


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's sorted, distinct skills as a pipe-delimited string."""
    delimited_skills = F.array_join("skills", "|").alias("skills")
    return _read_derived_postings(spark, data_dir).select(
        "delivery_id", delimited_skills
    )


def explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery and skill, with a null skill for deliveries that have none."""
    return cleaning.explode_skills(
        _read_derived_postings(spark, data_dir).select("job_id", "skills")
    )


def normalize_skill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's skill rows as stored, including the placeholder for no skills."""
    return cleaning.skill_rows(
        _read_derived_postings(spark, data_dir).select("job_id", "skills")
    )


def distinct_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct skill rows across all deliveries of each posting."""
    return normalize_skill_rows(spark, data_dir).distinct()


def new_jobs_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job IDs that are not yet stored, each with the delivery a load would insert."""
    reader = DatasetReader(spark, data_dir)
    postings_with_salary = cleaning.clean_deliveries(reader.deliveries()).select(
        "job_id", *DELIVERY_ORDER
    )
    return select_new_postings(postings_with_salary, reader.jobs(), DELIVERY_ORDER)


def append_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into an empty store and return its ``jobs`` table."""
    return cast_decimals_to_double(_build_store_from_deliveries(spark, data_dir).jobs())


def append_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into an empty store and return its ``job_skills`` table."""
    return _build_store_from_deliveries(spark, data_dir).job_skills()
