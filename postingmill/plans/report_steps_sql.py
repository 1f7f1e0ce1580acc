"""DuckDB reference SQL for the intermediate report steps."""

from postingmill.plans.common_sql import (
    CATEGORIZED_SKILLS,
    CLEANED_SKILL,
    HAS_KEYWORD,
    HAS_STOP_WORD,
    IN_DATE_RANGE,
    IN_SALARY_RANGE,
    IS_SHORT_PHRASE,
    JOB_OUTPUT,
    MATCHING_JOBS,
    SANITIZED_SKILL,
    classify_text,
)
from postingmill.plans.dashboard_sql import CATEGORY_BREAKDOWN, CATEGORY_REPORT

JOBS_IN_DATE_RANGE = f"SELECT {JOB_OUTPUT} FROM jobs WHERE {IN_DATE_RANGE}"

JOBS_IN_SALARY_RANGE = f"SELECT {JOB_OUTPUT} FROM jobs WHERE {IN_SALARY_RANGE}"

JOBS_WITH_KEYWORD = f"SELECT {JOB_OUTPUT} FROM jobs WHERE {HAS_KEYWORD}"

MATCHING_JOBS_WITH_SKILLS = f"""
    SELECT {JOB_OUTPUT}, skill FROM {MATCHING_JOBS} JOIN job_skills USING (job_id)
"""

SKILLS_IN_SCOPE = f"SELECT * FROM job_skills SEMI JOIN {MATCHING_JOBS} USING (job_id)"

SANITIZED_SKILL_ROWS = (
    f"SELECT job_id, skill, {SANITIZED_SKILL} AS sanitized FROM job_skills"
)

WITH_CLEANED_SKILL = f"(SELECT job_id, {CLEANED_SKILL} AS cleaned FROM job_skills)"

CLEANED_SKILL_ROWS = f"SELECT job_id, cleaned AS skill FROM {WITH_CLEANED_SKILL}"

SHORT_SKILL_ROWS = f"{CLEANED_SKILL_ROWS} WHERE {IS_SHORT_PHRASE}"

SKILL_ROWS_WITHOUT_STOP_WORDS = f"{CLEANED_SKILL_ROWS} WHERE NOT {HAS_STOP_WORD}"

OVERVIEW_CATEGORIES = f"SELECT * FROM {CATEGORIZED_SKILLS}"

DETAIL_CATEGORIES = f"""
    SELECT job_id, cleaned AS skill, {classify_text("cleaned")} AS cat
    FROM {WITH_CLEANED_SKILL} WHERE {IS_SHORT_PHRASE} AND NOT {HAS_STOP_WORD}
"""

ALIGNED_BREAKDOWN = f"""
    SELECT position, category AS cat, postings, occurrences, included_skills
    FROM ({CATEGORY_REPORT})
"""

BREAKDOWN_WITH_DESCRIPTIONS = f"""
    SELECT position, cat AS category, postings, occurrences, description AS category_includes,
           included_skills
    FROM ({CATEGORY_BREAKDOWN}) LEFT JOIN skill_categories ON skill_categories.category = cat
"""

JOB_UNIQUENESS = (
    "SELECT count(*) AS jobs, count(DISTINCT job_id) AS distinct_jobs FROM jobs"
)

SKILL_ROW_COUNT = "SELECT count(*) AS skill_rows FROM job_skills"
