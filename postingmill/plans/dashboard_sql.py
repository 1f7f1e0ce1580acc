"""DuckDB reference SQL for the dashboard queries."""

from postingmill.plans.common_sql import (
    CATEGORIZED_SKILLS,
    CLEANED_SKILL,
    HAS_STOP_WORD,
    IN_DATE_RANGE,
    IS_SHORT_PHRASE,
    JOB_OUTPUT,
    MATCHING_JOBS,
    MATCHES_REQUESTED_FILTER,
    classify_text,
)

FILTER_JOBS = f"""
    SELECT {JOB_OUTPUT},
           (SELECT count(*) FROM job_skills s WHERE s.job_id = m.job_id) AS skill_rows
    FROM {MATCHING_JOBS} m
"""

JOB_LISTING = f"""
    SELECT row_number() OVER (ORDER BY date_posted DESC, job_id DESC)::INT AS position, {JOB_OUTPUT}
    FROM {MATCHING_JOBS} QUALIFY position <= 1000
"""

LISTING_KPIS = f"""
    SELECT count(*) AS jobs, count(DISTINCT company) AS companies,
           count(DISTINCT location) AS locations
    FROM ({JOB_LISTING})
"""

DAILY_TREND = f"""
    SELECT date_posted AS d, count(DISTINCT job_id) AS jobs FROM {MATCHING_JOBS} GROUP BY d
"""

ROLLING_DAILY_TREND = f"""
    WITH gapless AS (
        SELECT d, coalesce(jobs, 0) AS jobs
        FROM (SELECT DATE '2025-06-30' + range::INT AS d FROM range(31))
        LEFT JOIN ({DAILY_TREND}) USING (d)
    )
    SELECT d, jobs, avg(jobs) OVER (ORDER BY d ROWS 6 PRECEDING) AS mean_7d,
           sum(jobs) OVER (ORDER BY d)::BIGINT AS running_jobs
    FROM gapless
"""

TOP_COMPANIES = f"""
    SELECT row_number() OVER (ORDER BY c DESC, company NULLS LAST)::INT AS position, *
    FROM (SELECT company, count(DISTINCT job_id) AS c FROM {MATCHING_JOBS} GROUP BY company)
    QUALIFY position <= 15
"""

SALARY_HISTOGRAM = f"""
    SELECT ((avg_salary * 1000)::BIGINT // 12500000 + 1)::INT AS bin,
           min(avg_salary)::DOUBLE AS bin_min, max(avg_salary)::DOUBLE AS bin_max, count(*) AS c,
           trunc(min(avg_salary))::BIGINT || '–' || trunc(max(avg_salary))::BIGINT AS range
    FROM {MATCHING_JOBS} GROUP BY bin
"""

SKILL_CATEGORY_OVERVIEW = f"""
    SELECT row_number() OVER (ORDER BY c DESC, cat)::INT AS position, *
    FROM (SELECT cat, count(DISTINCT job_id) AS c
          FROM {CATEGORIZED_SKILLS} SEMI JOIN {MATCHING_JOBS} USING (job_id) GROUP BY cat)
"""

DETAIL_MENTIONS = f"""(
    SELECT job_id, cleaned AS skill, {classify_text("cleaned")} AS cat
    FROM (SELECT job_id, {CLEANED_SKILL} AS cleaned
          FROM job_skills SEMI JOIN {MATCHING_JOBS} USING (job_id))
    WHERE {IS_SHORT_PHRASE} AND NOT {HAS_STOP_WORD}
)"""

CATEGORY_SKILL_COUNTS = f"""
    SELECT cat, skill, count(*) AS c, count(DISTINCT job_id) AS postings
    FROM {DETAIL_MENTIONS} GROUP BY ALL
"""

CATEGORY_COUNTS = f"""
    SELECT cat, count(DISTINCT job_id) AS postings, count(*) AS occurrences
    FROM {DETAIL_MENTIONS} GROUP BY ALL
"""

CATEGORY_SKILL_LIST = f"""
    SELECT cat, array_to_string(list(printf('%s (%d)', skill, c) ORDER BY c DESC, skill), ', ')
                AS included_skills
    FROM ({CATEGORY_SKILL_COUNTS}) GROUP BY ALL
"""

CATEGORY_BREAKDOWN = f"""
    SELECT row_number() OVER (ORDER BY postings DESC, occurrences DESC, cat)::INT AS position, *
    FROM ({CATEGORY_COUNTS}) JOIN ({CATEGORY_SKILL_LIST}) USING (cat)
"""

CATEGORY_REPORT = f"""
    WITH detail AS ({CATEGORY_BREAKDOWN})
    SELECT overview.position, cat AS category, postings, occurrences,
           description AS category_includes, included_skills
    FROM ({SKILL_CATEGORY_OVERVIEW}) overview
    LEFT JOIN detail USING (cat)
    LEFT JOIN skill_categories ON skill_categories.category = cat
    WHERE EXISTS (FROM detail)
"""

DASHBOARD_REFRESH = f"""
    SELECT 'job_listing' AS panel, position, job_id AS label, avg_salary AS value
    FROM ({JOB_LISTING})
    UNION ALL
    SELECT 'listing_kpis', unnest([1, 2, 3]), unnest(['jobs', 'companies', 'locations']),
           unnest([jobs, companies, locations])
    FROM ({LISTING_KPIS})
    UNION ALL
    SELECT 'daily_trend', row_number() OVER (ORDER BY d)::INT, d::VARCHAR, jobs FROM ({DAILY_TREND})
    UNION ALL
    SELECT 'top_companies', position, company, c FROM ({TOP_COMPANIES})
    UNION ALL
    SELECT 'salary_histogram', row_number() OVER (ORDER BY bin)::INT, range, c
    FROM ({SALARY_HISTOGRAM})
    UNION ALL
    SELECT 'skill_category_overview', position, cat, c FROM ({SKILL_CATEGORY_OVERVIEW})
    UNION ALL
    SELECT 'category_report', position, category, postings FROM ({CATEGORY_REPORT})
"""

GRADUATE_JOBS_BY_LOCATION = f"""
    SELECT location, count(DISTINCT job_id) AS jobs, max(avg_salary)::DOUBLE AS top_salary
    FROM jobs JOIN job_skills USING (job_id)
    WHERE skill = 'bachelor''s degree' AND {IN_DATE_RANGE} AND avg_salary >= 50000
    GROUP BY location
"""

FILTER_MATCHES = (
    f"(SELECT * FROM report_filters JOIN jobs ON {MATCHES_REQUESTED_FILTER})"
)

FILTER_SET_TOTALS = f"""
    SELECT filter_id, count(job_id) AS jobs, count(DISTINCT company) AS companies,
           count(DISTINCT location) AS locations
    FROM report_filters LEFT JOIN {FILTER_MATCHES} USING (filter_id) GROUP BY filter_id
"""

FILTER_SET_LISTINGS = f"""
    SELECT filter_id,
           row_number() OVER (PARTITION BY filter_id ORDER BY date_posted DESC, job_id DESC)::INT
               AS position,
           job_id, title, avg_salary::DOUBLE AS avg_salary, date_posted
    FROM {FILTER_MATCHES} QUALIFY position <= 500
"""

FILTER_SET_HISTOGRAMS = f"""
    SELECT filter_id,
           (((avg_salary - smin) * 20000)::HUGEINT // ((smax::HUGEINT - smin) * 1000) + 1)::INT
               AS bin,
           min(avg_salary)::DOUBLE AS bin_min, max(avg_salary)::DOUBLE AS bin_max, count(*) AS c
    FROM {FILTER_MATCHES} WHERE smax > smin GROUP BY filter_id, bin
"""

FILTER_SET_CATEGORIES = f"""
    SELECT filter_id, cat, count(DISTINCT job_id) AS c
    FROM {FILTER_MATCHES} JOIN {CATEGORIZED_SKILLS} USING (job_id) GROUP BY ALL
"""
