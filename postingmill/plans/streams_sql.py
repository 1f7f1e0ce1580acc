"""DuckDB reference SQL for the final results of the streaming jobs."""

from postingmill.plans.common_sql import (
    ARRIVAL_NOTIFICATIONS,
    CLEANED_DELIVERIES,
    JOB_OUTPUT,
    OVERVIEW_CATEGORY,
    PAGE_POSTINGS,
    MATCHES_FILTER,
    MATCHES_REQUESTED_FILTER,
    RAW_DELIVERIES,
    select_new_postings,
)

JOBS_ADDED_BY_ARRIVAL = f"""
    SELECT {JOB_OUTPUT}, len(stored_skills) AS skill_count
    FROM {select_new_postings(PAGE_POSTINGS, "last_modified, object_key, pos")}
"""

_LANDED_FETCHES = f"""(
    SELECT *, 'raw/' || fetched_at::DATE || '/page_' || page || '.json' AS object_key,
           dense_rank() OVER (PARTITION BY fetched_at::DATE, page ORDER BY fetched_at)::INT
               AS fetch_round
    FROM {RAW_DELIVERIES} WHERE page BETWEEN 1 AND 999999999
)"""

JOBS_ADDED_BY_ALL_FETCHES = f"""
    SELECT job_id, unnest(stored_skills) AS skill, fetch_round, object_key, title,
           avg_salary::DOUBLE AS avg_salary, date_posted
    FROM {select_new_postings(_LANDED_FETCHES, "fetch_round, object_key, pos, delivery_id")}
"""

DELIVERED_DAILY_TREND = f"""
    SELECT date_posted AS d, count(DISTINCT job_id) AS jobs
    FROM {CLEANED_DELIVERIES} WHERE job_id IS NOT NULL AND {MATCHES_FILTER} GROUP BY d
"""

DELIVERED_CATEGORY_OVERVIEW = f"""
    SELECT cat, count(DISTINCT job_id) AS c
    FROM (SELECT job_id, {OVERVIEW_CATEGORY} AS cat
          FROM (SELECT job_id, unnest(stored_skills) AS skill FROM {CLEANED_DELIVERIES}))
    WHERE job_id IS NOT NULL GROUP BY cat
"""

FILTER_ALERTS = f"""
    SELECT DISTINCT filter_id, job_id
    FROM (SELECT * FROM {CLEANED_DELIVERIES} ANTI JOIN jobs USING (job_id))
    JOIN report_filters ON {MATCHES_REQUESTED_FILTER} WHERE job_id IS NOT NULL
"""

LISTING_SESSIONS = """
    WITH sighted AS (
        SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY job_id ORDER BY fetched_at)
                               + INTERVAL 72 HOUR AS returned
        FROM (SELECT DISTINCT delivery_id, job_id, fetched_at FROM fetched_postings)
        WHERE job_id IS NOT NULL
    )
    SELECT job_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           count(*) AS sightings
    FROM (SELECT *, count(*) FILTER (returned) OVER (PARTITION BY job_id ORDER BY fetched_at)
                    AS spell
          FROM sighted)
    GROUP BY job_id, spell
"""

HOURLY_TRAFFIC = """
    SELECT date_trunc('hour', event_time) AS window_start, count(*) AS events,
           coalesce(sum(len(e.records)), 0)::BIGINT AS records,
           list_unique(flatten(list(list_transform(e.records, lambda r: r.s3.object.key))))::BIGINT
               AS objects
    FROM (SELECT DISTINCT * FROM arrival_events) e GROUP BY window_start
"""

NOTIFICATION_DELAYS = f"""
    SELECT p.object_key, event_id, epoch_us(event_time) - epoch_us(last_modified) AS delay_micros
    FROM raw_pages p LEFT JOIN {ARRIVAL_NOTIFICATIONS} a
    ON a.object_key = p.object_key
       AND event_time BETWEEN last_modified AND last_modified + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY p.object_key ORDER BY event_time, event_id) = 1
"""
