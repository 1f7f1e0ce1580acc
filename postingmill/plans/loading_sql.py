"""DuckDB reference SQL for the load jobs."""

from postingmill.plans.common_sql import (
    ARRIVAL_NOTIFICATIONS,
    CLEANED_DELIVERIES,
    JOB_OUTPUT,
    LANDED_POSTINGS,
    LATEST_DELIVERIES,
    NEW_DELIVERIES,
    OBJECTS,
    PAGE_POSTINGS,
    select_new_postings,
    cleaned,
    deduplicate_by_job_id,
    normalize_bullet,
)

CLEAN_POSTINGS = f"""
    SELECT delivery_id, {JOB_OUTPUT}, coalesce(array_to_string(c.skills, '|'), '') AS skills,
           len(c.skills)::INT AS skill_count
    FROM {CLEANED_DELIVERIES} c
"""

LOAD_METRICS = f"""
    WITH classed AS (
        SELECT object_key, coalesce(job_min_salary, job_max_salary) IS NULL AS unpaid,
               CASE WHEN job_id IS NULL THEN 'no_id'
                    WHEN unpaid THEN 'no_salary'
                    WHEN job_id IN (SELECT job_id FROM jobs) THEN 'already_stored'
                    WHEN row_number() OVER (PARTITION BY job_id, unpaid
                                            ORDER BY ingest_date, page, pos) > 1 THEN 'repeated'
                    ELSE 'new' END AS fate
        FROM {PAGE_POSTINGS}
    )
    SELECT object_key, readable, count(fate) AS records,
           count(*) FILTER (fate = 'no_id') AS no_id,
           count(*) FILTER (fate = 'no_salary') AS no_salary,
           count(*) FILTER (fate = 'already_stored') AS already_stored,
           count(*) FILTER (fate = 'repeated') AS repeated,
           count(*) FILTER (fate = 'new') AS new_jobs
    FROM {OBJECTS} LEFT JOIN classed USING (object_key) WHERE page IS NOT NULL GROUP BY ALL
"""

NEW_PAGE_POSTINGS = select_new_postings(PAGE_POSTINGS, "ingest_date, page, pos")

JOBS_ADDED_FROM_PAGES = f"""
    SELECT {JOB_OUTPUT}, unnest(stored_skills) AS skill FROM {NEW_PAGE_POSTINGS}
"""

LATEST_FOLDER_POSTINGS = f"""(
    SELECT * FROM {LANDED_POSTINGS} WHERE folder = (SELECT max(folder) FROM {OBJECTS})
)"""

JOBS_ADDED_FROM_LATEST_FOLDER = f"""
    SELECT job_id, object_key, title, avg_salary::DOUBLE AS avg_salary,
           len(stored_skills) AS skill_count
    FROM {select_new_postings(LATEST_FOLDER_POSTINGS, "object_key, pos")}
"""

NOTIFICATION_OUTCOMES = f"""
    WITH judged AS (
        SELECT event_id, event_time, record_no, object_key,
               CASE WHEN bool_or(readable IS NOT TRUE) OVER earlier_in_event THEN 'skipped'
                    WHEN readable THEN 'loaded' WHEN NOT readable THEN 'unreadable'
                    ELSE 'missing' END AS status
        FROM {ARRIVAL_NOTIFICATIONS} LEFT JOIN {OBJECTS} USING (object_key)
        WINDOW earlier_in_event AS (PARTITION BY event_id ORDER BY record_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ),
    offered AS (
        SELECT * FROM judged JOIN {LANDED_POSTINGS} USING (object_key) WHERE status = 'loaded'
    ),
    added AS {select_new_postings("offered", "event_time, event_id, record_no, pos")}
    SELECT event_id, record_no, judged.object_key, judged.status, count(job_id) AS jobs_inserted,
           coalesce(sum(len(stored_skills)), 0)::BIGINT AS skills_inserted
    FROM judged LEFT JOIN added USING (event_id, record_no) GROUP BY ALL
"""

REBUILT_CONTROL_TOTALS = f"""
    SELECT date_posted, count(*) AS jobs, sum(len(stored_skills))::BIGINT AS skill_rows,
           sum(avg_salary)::DOUBLE AS salary_sum
    FROM {deduplicate_by_job_id(cleaned(PAGE_POSTINGS), "ingest_date, page, pos")}
    GROUP BY date_posted
"""

JOBS_ADDED_IN_TWO_BATCHES = f"""
    SELECT job_id, unnest(stored_skills) AS skill,
           CASE WHEN fetched_at < TIMESTAMP '2025-07-16' THEN 1 ELSE 2 END AS batch,
           title, avg_salary::DOUBLE AS avg_salary
    FROM {NEW_DELIVERIES}
"""

JOBS_AFTER_UPSERT = f"""
    WITH latest AS {LATEST_DELIVERIES}
    SELECT {JOB_OUTPUT}, len(stored_skills) AS skill_rows,
           CASE WHEN job_id IN (SELECT job_id FROM jobs) THEN 'updated' ELSE 'inserted' END
               AS action
    FROM latest
    UNION ALL
    SELECT {JOB_OUTPUT}, (SELECT count(*) FROM job_skills s WHERE s.job_id = jobs.job_id), 'kept'
    FROM jobs ANTI JOIN latest USING (job_id)
"""

STORED_CONTROL_TOTALS = """
    SELECT date_posted, count(*) AS jobs,
           sum((SELECT count(*) FROM job_skills s WHERE s.job_id = j.job_id))::BIGINT AS skill_rows,
           sum(avg_salary)::DOUBLE AS salary_sum
    FROM jobs j GROUP BY date_posted
"""

DAILY_SUMMARY = f"""
    SELECT date_posted, location, count(*) AS jobs, sum(avg_salary)::DOUBLE AS salary_sum,
           max(avg_salary)::DOUBLE AS salary_top
    FROM (SELECT date_posted, location, avg_salary FROM jobs
          UNION ALL SELECT date_posted, location, avg_salary FROM {NEW_DELIVERIES})
    GROUP BY ALL
"""

EXPORTED_JOBS = f"""
    SELECT {JOB_OUTPUT},
           (SELECT count(DISTINCT skill) FROM job_skills s WHERE s.job_id = jobs.job_id)
               AS skill_rows
    FROM jobs
"""

REPAIRED_JOBS = f"""
    WITH lists AS (
        SELECT job_id, list_sort(list(skill)) AS stored,
               list_sort(list_distinct(list(nullif({normalize_bullet("skill")}, '')))) AS mended
        FROM job_skills GROUP BY job_id
    ), repaired AS (
        SELECT job_id, coalesce(salary_min, salary_max) AS low,
               coalesce(salary_max, salary_min) AS high,
               (low::DECIMAL(30, 2) + high) * 0.5 AS middle,
               CASE WHEN len(mended) > 0 THEN mended ELSE ['nan'] END AS kept,
               salary_min = low AND salary_max = high AND avg_salary = middle
                   AND stored IS NOT DISTINCT FROM kept AS same
        FROM jobs LEFT JOIN lists USING (job_id)
        WHERE coalesce(salary_min, salary_max) IS NOT NULL
    )
    SELECT job_id,
           CASE WHEN low IS NULL THEN 'quarantined' WHEN same THEN 'unchanged' ELSE 'repaired' END
               AS status,
           low::DOUBLE AS salary_min, high::DOUBLE AS salary_max, middle::DOUBLE AS avg_salary,
           array_to_string(kept, '|') AS skills
    FROM jobs LEFT JOIN repaired USING (job_id)
"""
