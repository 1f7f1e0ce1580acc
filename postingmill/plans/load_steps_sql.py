"""DuckDB reference SQL for the individual load steps."""

from postingmill.plans.common_sql import (
    CLEANED_DELIVERIES,
    EXTRACTED_SKILLS,
    HYPHENATED_SKILLS,
    JOB_OUTPUT,
    LISTED_SKILLS,
    NEW_DELIVERIES,
    RAW_DELIVERIES,
    deduplicate_by_job_id,
    parse_leading_date,
)
from postingmill.plans.loading_sql import LATEST_FOLDER_POSTINGS

LATEST_FOLDER_RECORDS = f"SELECT object_key, pos, job_id FROM {LATEST_FOLDER_POSTINGS}"

DELIVERIES_WITH_SALARY = """
    SELECT delivery_id, job_id, job_min_salary::DOUBLE AS salary_min,
           job_max_salary::DOUBLE AS salary_max
    FROM fetched_postings WHERE coalesce(job_min_salary, job_max_salary) IS NOT NULL
"""

FILLED_SALARY_BOUNDS = """
    SELECT delivery_id, coalesce(job_min_salary, job_max_salary)::DOUBLE AS salary_min,
           coalesce(job_max_salary, job_min_salary)::DOUBLE AS salary_max
    FROM fetched_postings
"""

SALARY_MIDPOINTS = f"""
    SELECT delivery_id, (salary_min + salary_max) / 2 AS avg_salary FROM ({FILLED_SALARY_BOUNDS})
"""

POSTING_DATES = f"""
    SELECT delivery_id, {parse_leading_date("job_posted_at_datetime_utc")} AS date_posted
    FROM fetched_postings
"""

DELIVERIES_AS_JOBS = f"SELECT {JOB_OUTPUT} FROM {CLEANED_DELIVERIES}"

SKILLS_FROM_LIST = (
    f"SELECT delivery_id, unnest({LISTED_SKILLS}) AS skill FROM {RAW_DELIVERIES}"
)

SKILLS_FROM_TEXT = (
    f"SELECT delivery_id, unnest({HYPHENATED_SKILLS}) AS skill FROM {RAW_DELIVERIES}"
)

SKILL_LISTS = (
    f"(SELECT delivery_id, job_id, {EXTRACTED_SKILLS} AS found FROM {RAW_DELIVERIES})"
)

SKILLS_PER_DELIVERY = f"""
    SELECT delivery_id, coalesce(array_to_string(found, '|'), '') AS skills FROM {SKILL_LISTS}
"""

EXPLODED_SKILLS = f"""
    SELECT job_id, unnest(CASE WHEN len(found) = 0 THEN [NULL] ELSE found END) AS skill
    FROM {SKILL_LISTS}
"""

DELIVERED_SKILL_ROWS = (
    f"SELECT job_id, coalesce(skill, 'nan') AS skill FROM ({EXPLODED_SKILLS})"
)

DISTINCT_JOB_SKILLS = f"SELECT DISTINCT * FROM ({DELIVERED_SKILL_ROWS})"

NEW_JOB_IDS = f"SELECT job_id, fetched_at, delivery_id FROM {NEW_DELIVERIES}"

FIRST_DELIVERIES = deduplicate_by_job_id(CLEANED_DELIVERIES, "fetched_at, delivery_id")

JOBS_FROM_DELIVERIES = f"SELECT {JOB_OUTPUT} FROM {FIRST_DELIVERIES}"

JOB_SKILLS_FROM_DELIVERIES = (
    f"SELECT job_id, unnest(stored_skills) AS skill FROM {FIRST_DELIVERIES}"
)
