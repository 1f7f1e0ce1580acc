"""DuckDB reference SQL for the exact job market queries."""

from postingmill.plans.common_sql import (
    CLEANED_DELIVERIES,
    VALID_JOB_SKILLS,
    deduplicate_by_job_id,
)

MARKET_CUBE = """
    SELECT grouping(month) = 0 AS by_month, grouping(company) = 0 AS by_company,
           grouping(location) = 0 AS by_location, month, company, location,
           count(*) AS jobs, avg(avg_salary)::DOUBLE AS mean_salary
    FROM (SELECT *, date_trunc('month', date_posted)::DATE AS month FROM jobs)
    GROUP BY CUBE (month, company, location) HAVING count(*) > 0
"""

COMPANY_PROFILES = f"""
    SELECT * FROM (
        SELECT company, count(*) AS jobs, count(DISTINCT location) AS locations,
               min(date_posted) AS first_posted, max(date_posted) AS last_posted,
               median(avg_salary::DECIMAL(30, 5))::DOUBLE AS median_salary
        FROM jobs WHERE company IS NOT NULL GROUP BY company
    ) LEFT JOIN (
        SELECT company, skill AS top_skill FROM {VALID_JOB_SKILLS} JOIN jobs USING (job_id)
        GROUP BY company, skill
        QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, skill) = 1
    ) USING (company)
"""

SALARY_PERCENTILES_BY_LOCATION = """
    SELECT location, count(*) AS jobs, quantile_cont(pay, 0.25) AS p25,
           quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75,
           quantile_cont(pay, 0.9) AS p90
    FROM (SELECT location, avg_salary::DOUBLE AS pay FROM jobs WHERE avg_salary IS NOT NULL)
    GROUP BY location
"""

ANNUALIZED_SALARIES = f"""
    SELECT job_id, job_salary_period AS period, stated.avg_salary::DOUBLE AS avg_salary,
           (stated.avg_salary * CASE period WHEN 'HOUR' THEN 2080 WHEN 'WEEK' THEN 52
                                WHEN 'MONTH' THEN 12 WHEN 'YEAR' THEN 1 END)::DOUBLE
               AS yearly_salary
    FROM {deduplicate_by_job_id(CLEANED_DELIVERIES, "fetched_at, delivery_id")} stated
"""

SALARY_DISCLOSURE = """
    SELECT employer_name AS company, count(*) AS postings, count(*) FILTER (ever_paid) AS disclosed,
           count(*) FILTER (ever_paid AND NOT paid) AS disclosed_late,
           disclosed / postings AS disclosed_share
    FROM (SELECT employer_name, job_min_salary IS NOT NULL OR job_max_salary IS NOT NULL AS paid,
                 bool_or(paid) OVER (PARTITION BY job_id) AS ever_paid
          FROM fetched_postings WHERE job_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, delivery_id) = 1)
    GROUP BY company
"""

SALARY_OUTLIERS = """
    WITH centred AS (
        SELECT job_id, trim(lower(title), ' ') AS peers, avg_salary::DECIMAL(30, 5) AS pay,
               median(pay) OVER (PARTITION BY peers) AS centre
        FROM jobs WHERE title IS NOT NULL AND avg_salary IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY peers) >= 20
    ),
    measured AS (
        SELECT *, median(abs(pay - centre)) OVER (PARTITION BY peers) AS spread FROM centred
    )
    SELECT job_id, pay::DOUBLE AS avg_salary, centre::DOUBLE AS median_salary, spread::DOUBLE AS mad
    FROM measured WHERE spread > 0 AND abs(pay - centre) > 5 * spread
"""
