"""Schema definitions for all tables. Timestamps are timezone-naive and represent UTC."""

MONEY_TYPE = "decimal(18,2)"
# One more decimal place than MONEY_TYPE, so the mean of two amounts is exact.
MIDPOINT_TYPE = "decimal(19,3)"

JOB_TYPES = {
    "job_id": "string",
    "title": "string",
    "company": "string",
    "location": "string",
    "salary_min": MONEY_TYPE,
    "salary_max": MONEY_TYPE,
    "avg_salary": MIDPOINT_TYPE,
    "date_posted": "date",
}
JOB_COLUMNS = tuple(JOB_TYPES)
JOBS = ", ".join(f"{name} {data_type}" for name, data_type in JOB_TYPES.items())

JOB_SKILLS = "job_id string, skill string"

STORED_TABLES = {"jobs": JOBS, "job_skills": JOB_SKILLS}

# Ingestion metadata for a delivery; the remaining columns are the posting payload.
DELIVERY_COLUMNS = ("delivery_id", "fetched_at", "page", "pos")
DELIVERY_ORDER = ("fetched_at", "delivery_id")
DELIVERIES = f"""
    delivery_id bigint, fetched_at timestamp_ntz, page int, pos int,
    job_id string, job_title string, employer_name string, job_location string,
    job_min_salary {MONEY_TYPE}, job_max_salary {MONEY_TYPE}, job_posted_at_datetime_utc string,
    job_highlights string, job_salary_period string, job_employment_type string,
    job_publisher string, job_apply_link string, job_description string
"""

ARCHIVED_OBJECTS = "object_key string, last_modified timestamp_ntz, body string"

# Fields the load reads from a landed record. The feed may send any JSON value in any
# of them, so they are read as variants and their types are validated afterwards.
LANDED_RECORD = """struct<
    job_id: variant, job_title: variant, employer_name: variant, job_location: variant,
    job_min_salary: variant, job_max_salary: variant, job_posted_at_datetime_utc: variant,
    job_highlights: variant
>"""

ARRIVAL_EVENTS = """
    event_id bigint, event_time timestamp_ntz,
    records array<struct<s3: struct<object: struct<key: string>>>>
"""

REPORT_FILTERS = (
    "filter_id bigint, keyword string, start_d date, end_d date, smin int, smax int"
)

SKILL_RULES = "rule_no bigint, term string, category string, detail_only boolean"

SKILL_CATEGORIES = "category string, description string"
