"""DuckDB reference SQL for the data quality checks on the stored tables and the source feed."""

from postingmill.plans.common_sql import LATEST_DELIVERIES, parse_leading_date

TOP_STORED_SKILLS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, skill NULLS LAST)::INT AS position, skill,
           count(*) AS c
    FROM job_skills GROUP BY skill QUALIFY position <= 10
"""

DATA_QUALITY_CHECKS = f"""
    SELECT 'top_skill' AS check_name, position, skill, c AS value FROM ({TOP_STORED_SKILLS})
    UNION ALL SELECT 'jobs', 1, NULL, count(*) FROM jobs
    UNION ALL SELECT 'distinct_jobs', 1, NULL, count(DISTINCT job_id) FROM jobs
    UNION ALL SELECT 'skill_rows', 1, NULL, count(*) FROM job_skills
"""

STORE_INTEGRITY_AUDIT = """
    SELECT 'missing_salary' AS rule, count(*) AS violations FROM jobs
    WHERE salary_min IS NULL OR salary_max IS NULL OR avg_salary IS NULL
    UNION ALL SELECT 'min_above_max', count(*) FROM jobs WHERE salary_min > salary_max
    UNION ALL SELECT 'wrong_midpoint', count(*) FROM jobs
    WHERE avg_salary <> (salary_min::DECIMAL(30, 2) + salary_max) * 0.5
    UNION ALL SELECT 'missing_date', count(*) FROM jobs WHERE date_posted IS NULL
    UNION ALL SELECT 'no_skill_rows', count(*) FROM jobs ANTI JOIN job_skills USING (job_id)
    UNION ALL SELECT 'unlinked_skill', count(*) FROM job_skills ANTI JOIN jobs USING (job_id)
    UNION ALL SELECT 'blank_skill', count(*) FROM job_skills WHERE coalesce(skill, '') = ''
    UNION ALL SELECT 'placeholder_skill', count(*) FROM job_skills WHERE skill = 'nan'
    UNION ALL SELECT 'repeated_skill', count(*) - count(DISTINCT (job_id, skill)) FROM job_skills
"""

FETCH_FRESHNESS = f"""
    WITH aged AS (
        SELECT job_id, fetched_at::DATE AS fetch_date,
               fetch_date - {parse_leading_date("job_posted_at_datetime_utc")} AS age,
               fetch_date = min(fetched_at::DATE) OVER (PARTITION BY job_id)
                   AND job_id NOT IN (SELECT job_id FROM jobs) AS is_new
        FROM (SELECT DISTINCT * FROM fetched_postings)
    )
    SELECT fetch_date, count(*) AS deliveries, count(DISTINCT job_id) AS postings,
           count(DISTINCT job_id) FILTER (is_new) AS first_seen,
           count(*) FILTER (age > 30) AS late, median(age)::DOUBLE AS median_age_days
    FROM aged GROUP BY fetch_date
"""

IGNORED_POSTING_EDITS = f"WITH latest AS {LATEST_DELIVERIES}" + "UNION ALL".join(
    f"""
    SELECT job_id, '{field}' AS field, delivery_id FROM latest JOIN jobs USING (job_id)
    WHERE latest.{field} IS DISTINCT FROM jobs.{field}
    """
    for field in (
        "title",
        "company",
        "location",
        "salary_min",
        "salary_max",
        "date_posted",
    )
)

POSTING_VERSION_HISTORY = """
    WITH compared AS (
        SELECT *, (job_title, employer_name, job_location, job_min_salary, job_max_salary) AS held,
               held IS DISTINCT FROM lag(held) OVER in_order AS changed
        FROM (SELECT DISTINCT * FROM fetched_postings WHERE job_id IS NOT NULL)
        WINDOW in_order AS (PARTITION BY job_id ORDER BY fetched_at, delivery_id)
    ),
    numbered AS (
        SELECT *, sum(changed::INT) OVER (PARTITION BY job_id ORDER BY fetched_at, delivery_id)::INT
                  AS version
        FROM compared
    )
    SELECT *, lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) AS valid_to
    FROM (SELECT job_id, version, job_title, employer_name, job_location,
                 job_min_salary::DOUBLE AS job_min_salary, job_max_salary::DOUBLE AS job_max_salary,
                 count(*) AS deliveries, min(fetched_at) AS valid_from
          FROM numbered GROUP BY ALL)
"""

READVERTISED_JOBS = """
    SELECT job_id, lag(job_id) OVER vacancy AS previous_job_id,
           (date_posted - lag(date_posted) OVER vacancy)::INT AS gap_days,
           (avg_salary - lag(avg_salary) OVER vacancy)::DOUBLE AS salary_change
    FROM jobs
    WHERE title IS NOT NULL AND company IS NOT NULL AND location IS NOT NULL
      AND date_posted IS NOT NULL
    WINDOW vacancy AS (
        PARTITION BY list_transform([title, company, location],
                                    lambda t: trim(regexp_replace(lower(t), ' +', ' ', 'g'), ' '))
        ORDER BY date_posted, job_id)
    QUALIFY gap_days <= 30
"""

CONNECTED_COMPONENTS_CTE = """
    reach(node, reached) AS (
        SELECT node, node FROM nodes
        UNION
        SELECT b, reached FROM reach JOIN links ON a = node WHERE reached < b
    ),
    labelled AS (SELECT node, min(reached) AS cluster_id FROM reach GROUP BY node)
"""

VACANCY_CLUSTERS = f"""
    WITH RECURSIVE nodes AS (
        SELECT DISTINCT job_id AS node FROM fetched_postings WHERE job_id IS NOT NULL
    ),
    traits AS (
        SELECT DISTINCT job_id, trait
        FROM (SELECT job_id, unnest([
                  [job_apply_link],
                  list_transform([job_title, employer_name, job_location],
                                 lambda t: trim(lower(t), ' '))]) AS trait
              FROM fetched_postings WHERE job_id IS NOT NULL)
        WHERE len(list_filter(trait, lambda t: t <> '')) = len(trait)
    ),
    spokes AS (SELECT job_id AS a, min(job_id) OVER (PARTITION BY trait) AS b FROM traits),
    links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    {CONNECTED_COMPONENTS_CTE}
    SELECT node AS job_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM labelled
"""

COMPANY_NAME_CLUSTERS = f"""
    WITH RECURSIVE nodes AS (
        SELECT company AS node, regexp_replace(lower(company), '[^a-z0-9]', '', 'g') AS bare,
               count(*) AS job_count
        FROM jobs WHERE company IS NOT NULL GROUP BY company
    ),
    links AS (
        SELECT x.node AS a, y.node AS b FROM nodes x JOIN nodes y
        ON (x.bare = y.bare AND x.bare <> '')
           OR (least(length(x.bare), length(y.bare)) >= 8 AND levenshtein(x.bare, y.bare) = 1)
    ),
    {CONNECTED_COMPONENTS_CTE}
    SELECT node AS company,
           first(node) OVER (PARTITION BY cluster_id ORDER BY job_count DESC, node) AS canonical,
           count(*) OVER (PARTITION BY cluster_id) AS names,
           sum(job_count) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_jobs
    FROM labelled JOIN nodes USING (node)
"""
