"""Clean raw postings into jobs. All steps are row-level, so they also work on streams.

A *raw posting* uses the feed's field names and holds ``qualifications`` as a variant. Additional
columns, such as lineage metadata, are passed through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.functions.dates import parse_date_prefix
from postingmill.functions.json_values import parse_value
from postingmill.functions.salary import midpoint
from postingmill.functions.skills import (
    NO_SKILLS_PLACEHOLDER,
    extract_skills,
    extract_qualifications,
)
from postingmill.session import apply_required_settings

# Target column names for the feed fields whose values are stored as is.
COLUMN_RENAMES = {
    "job_title": "title",
    "employer_name": "company",
    "job_location": "location",
    "job_min_salary": "salary_min",
    "job_max_salary": "salary_max",
}

# The only fields that cleaning reads from a raw posting and from a delivery, respectively.
RAW_FIELDS = ("job_id", *COLUMN_RENAMES, "job_posted_at_datetime_utc", "qualifications")
DELIVERY_FIELDS = (*RAW_FIELDS[:-1], "job_highlights")


def to_raw_postings(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to raw postings. Malformed highlights produce null qualifications."""
    apply_required_settings(deliveries.sparkSession)
    qualifications = extract_qualifications(parse_value(F.col("job_highlights")))
    return deliveries.withColumn("qualifications", qualifications).drop(
        "job_highlights"
    )


def rename_to_job_columns(postings: DataFrame) -> DataFrame:
    """Rename the feed's fields to match the ``jobs`` schema."""
    return postings.withColumnsRenamed(COLUMN_RENAMES)


def drop_missing_salaries(postings: DataFrame) -> DataFrame:
    """Drop postings where both salary bounds are null. Zero is a valid salary."""
    return postings.filter(
        F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()
    )


def fill_salary_bounds(postings: DataFrame) -> DataFrame:
    """Fill a null salary bound from the other bound. Bounds are never swapped or converted."""
    return postings.withColumns(
        {
            "salary_min": F.coalesce("salary_min", "salary_max"),
            "salary_max": F.coalesce("salary_max", "salary_min"),
        }
    )


def with_derived_fields(postings: DataFrame) -> DataFrame:
    """Add ``avg_salary`` and parse the date string and qualifications into a date and skills."""
    return postings.withColumns(
        {
            "avg_salary": midpoint(F.col("salary_min"), F.col("salary_max")),
            "date_posted": parse_date_prefix(F.col("job_posted_at_datetime_utc")),
            "skills": extract_skills(F.col("qualifications")),
        }
    ).drop("job_posted_at_datetime_utc", "qualifications")


def clean_postings(postings: DataFrame) -> DataFrame:
    """Convert raw postings that have a salary to the ``jobs`` schema plus a ``skills`` array."""
    return (
        postings.transform(rename_to_job_columns)
        .transform(drop_missing_salaries)
        .transform(fill_salary_bounds)
        .transform(with_derived_fields)
    )


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Clean postings directly from the feed, without landing them first."""
    return clean_postings(to_raw_postings(deliveries))


def explode_skills(postings: DataFrame) -> DataFrame:
    """Explode to one row per posting and ``skill``. Postings without skills get a null skill."""
    return postings.withColumn("skill", F.explode_outer("skills")).drop("skills")


def skill_rows(
    postings: DataFrame, placeholder: str | None = NO_SKILLS_PLACEHOLDER
) -> DataFrame:
    """Explode cleaned postings to one row per ``skill``, as stored in ``job_skills``.

    A posting without skills gets one placeholder row, or no rows if ``placeholder`` is ``None``.
    """
    exploded = explode_skills(postings)
    if placeholder is None:
        return exploded.filter(F.col("skill").isNotNull())
    return exploded.fillna({"skill": placeholder})


def skill_row_count(skills: Column) -> Column:
    """Return the number of skill rows stored for a posting, including any placeholder row."""
    return F.greatest(F.size(skills), F.lit(1))
