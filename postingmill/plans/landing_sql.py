"""DuckDB reference SQL for the landing zone queries."""

from postingmill.plans.common_sql import (
    ARRIVAL_NOTIFICATIONS,
    OBJECTS,
    PAGE_POSTINGS,
    PAGE_RECORDS,
    RAW_DELIVERIES,
    json_number,
    json_string,
)

LANDED_RECORDS = f"""
    WITH last_fetches AS (
        SELECT *, fetched_at::DATE AS ingest_date FROM (SELECT DISTINCT * FROM {RAW_DELIVERIES})
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY fetched_at::DATE, page)
    )
    SELECT ingest_date, page,
           row_number() OVER (PARTITION BY ingest_date, page ORDER BY f.pos, delivery_id)::INT - 1
               AS pos,
           job_id, job_title, job_min_salary::DOUBLE AS job_min_salary, job_description,
           CASE WHEN json_type(qualifications) = 'ARRAY'
                THEN json_array_length(qualifications)::INT END AS qualification_count
    FROM last_fetches f
"""

RAW_FILE_MANIFEST = f"""
    SELECT object_key, folder, page, coalesce(strlen(body), 0) AS size_bytes, last_modified,
           coalesce(folder = max(folder) OVER (), false) AS in_latest
    FROM {OBJECTS} WHERE starts_with(object_key, 'raw/')
"""

TYPED_PAGE_RECORDS = f"""
    SELECT object_key, pos, ingest_date, page, job_id, job_title, employer_name, job_location,
           job_min_salary::DOUBLE AS job_min_salary, job_max_salary::DOUBLE AS job_max_salary,
           job_posted_at_datetime_utc,
           CASE coalesce(json_type(qualifications), 'NULL')
                WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'none'
                ELSE 'other' END AS qualifications_type
    FROM {PAGE_POSTINGS}
"""

RECORD_LEAVES = f"""(
    WITH RECURSIVE member(object_key, pos, ingest_date, path, value) AS (
        SELECT object_key, pos, ingest_date, NULL::VARCHAR, record FROM {PAGE_RECORDS}
        UNION ALL
        SELECT object_key, pos, ingest_date, concat_ws('.', path, name),
               json_extract(value, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
        FROM (SELECT *, unnest(json_keys(value)) AS name FROM member)
    )
    SELECT *, coalesce(json_type(value), 'NULL') <> 'NULL' AS is_filled
    FROM member WHERE json_type(value) IS DISTINCT FROM 'OBJECT'
)"""

FLATTENED_RECORDS = f"""
    SELECT object_key, pos, coalesce(filled_fields, '') AS filled_fields, size_band, stars
    FROM {PAGE_RECORDS} LEFT JOIN (
        SELECT object_key, pos, string_agg(path, ',' ORDER BY path) AS filled_fields,
               max({json_string("value")}) FILTER (path = 'employer_profile.size_band')
                   AS size_band,
               max({json_number("value", "DOUBLE")}) FILTER (path = 'employer_profile.rating.stars')
                   AS stars
        FROM {RECORD_LEAVES} WHERE is_filled GROUP BY ALL
    ) USING (object_key, pos)
"""

FIELD_PROFILE = f"""
    SELECT path AS field, count(*) AS records, count(*) FILTER (is_filled) AS filled,
           min(ingest_date) AS first_date, max(ingest_date) AS last_date
    FROM {RECORD_LEAVES} GROUP BY path
"""

SCHEMA_DRIFT_BY_DAY = f"""
    WITH page_records AS {PAGE_RECORDS},
    seen AS (
        SELECT ingest_date AS day, member.key AS field,
               CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
               END AS json_type,
               count(*) AS records
        FROM page_records, json_each(record) member WHERE member.type <> 'NULL' GROUP BY ALL
    ),
    steps AS (
        SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS earlier
        FROM (SELECT DISTINCT ingest_date FROM page_records) QUALIFY earlier IS NOT NULL
    ),
    now_there AS (SELECT * FROM steps JOIN seen ON day = ingest_date),
    once_there AS (SELECT * FROM steps JOIN seen ON day = earlier)
    SELECT ingest_date, field, json_type,
           CASE WHEN once_there.records IS NULL THEN 'appeared' ELSE 'vanished' END AS change,
           coalesce(now_there.records, once_there.records) AS records
    FROM now_there FULL JOIN once_there USING (ingest_date, field, json_type)
    WHERE now_there.records IS NULL OR once_there.records IS NULL
"""

LANDING_GAPS = f"""
    WITH landed AS (SELECT ingest_date, page, readable FROM {OBJECTS} WHERE page IS NOT NULL),
    dates AS (
        SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE
               AS ingest_date
        FROM landed
    ),
    expected AS (
        SELECT ingest_date, unnest(generate_series(1, coalesce(max(landed.page), 1)))::INT AS page
        FROM dates LEFT JOIN landed USING (ingest_date) GROUP BY ingest_date
    ),
    lost AS (
        SELECT *, page - row_number() OVER (PARTITION BY ingest_date ORDER BY page) AS run
        FROM expected ANTI JOIN (FROM landed WHERE readable) USING (ingest_date, page)
    )
    SELECT ingest_date, min(page) AS first_page, max(page) AS last_page
    FROM lost GROUP BY ingest_date, run
"""

RECONCILED_ARRIVALS = f"""
    SELECT object_key, coalesce(notices, 0) AS notices, last_notice,
           CASE WHEN last_modified IS NULL THEN 'missing' WHEN notices IS NULL THEN 'unannounced'
                WHEN last_notice < last_modified THEN 'stale' ELSE 'ok' END AS status
    FROM raw_pages FULL JOIN (
        SELECT object_key, count(DISTINCT event_id) AS notices, max(event_time) AS last_notice
        FROM {ARRIVAL_NOTIFICATIONS} WHERE object_key IS NOT NULL GROUP BY object_key
    ) USING (object_key)
"""
