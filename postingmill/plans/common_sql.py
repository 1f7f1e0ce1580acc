"""Shared subqueries and expressions for the DuckDB reference queries."""

JOB_OUTPUT = """
    job_id, title, company, location, salary_min::DOUBLE AS salary_min,
    salary_max::DOUBLE AS salary_max, avg_salary::DOUBLE AS avg_salary, date_posted
"""

IN_DATE_RANGE = "date_posted BETWEEN DATE '2025-06-30' AND DATE '2025-07-30'"
IN_SALARY_RANGE = "avg_salary BETWEEN 0 AND 250000"
HAS_KEYWORD = (
    "(title ILIKE '%data%' OR company ILIKE '%data%' OR location ILIKE '%data%')"
)
MATCHES_FILTER = f"{IN_DATE_RANGE} AND {IN_SALARY_RANGE} AND {HAS_KEYWORD}"

MATCHING_JOBS = f"(SELECT * FROM jobs WHERE {MATCHES_FILTER})"

MATCHES_REQUESTED_FILTER = r"""
    date_posted BETWEEN start_d AND end_d AND avg_salary BETWEEN smin AND smax
    AND (coalesce(keyword, '') = ''
         OR lower(title) LIKE '%' || lower(keyword) || '%' ESCAPE '\'
         OR lower(company) LIKE '%' || lower(keyword) || '%' ESCAPE '\'
         OR lower(location) LIKE '%' || lower(keyword) || '%' ESCAPE '\')
"""

VALID_JOB_SKILLS = """(
    SELECT DISTINCT job_id, skill FROM job_skills
    WHERE skill NOT IN ('', 'nan') AND job_id IN (SELECT job_id FROM jobs)
)"""

SANITIZED_SKILL = "regexp_replace(skill, '[^a-z0-9+#./-]', ' ', 'g')"
CLEANED_SKILL = f"trim(regexp_replace({SANITIZED_SKILL}, ' +', ' ', 'g'))"

IS_SHORT_PHRASE = (
    "length(cleaned) BETWEEN 2 AND 50 AND len(string_split(cleaned, ' ')) <= 4"
)
HAS_STOP_WORD = "regexp_matches(cleaned, 'clearance|drug|background|screen|communication|writing|years|degree')"


def classify_text(text: str, rule_filter: str = "true") -> str:
    """Build SQL that categorizes text by the first matching rule that passes ``rule_filter``."""
    return f"""coalesce(
        (SELECT arg_min(category, rule_no) FROM skill_rules
         WHERE {rule_filter} AND contains({text}, term)),
        'Other')"""


OVERVIEW_CATEGORY = classify_text(SANITIZED_SKILL, "NOT detail_only")

CATEGORIZED_SKILLS = (
    f"(SELECT job_id, skill, {OVERVIEW_CATEGORY} AS cat FROM job_skills)"
)


def parse_leading_date(text: str) -> str:
    """Build SQL that parses a leading yyyy-mm-dd date, returning NULL if missing or invalid."""
    return rf"try_cast(regexp_extract({text}, '^\d\d\d\d-\d\d-\d\d') AS DATE)"


def json_string(value: str) -> str:
    """Build SQL that extracts a JSON string, returning NULL for other JSON types."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_number(value: str, data_type: str) -> str:
    """Build SQL that casts a JSON number to ``data_type``, returning NULL for other JSON types."""
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN try_cast(json_extract_string({value}, '$') AS {data_type}) END"""


def normalize_bullet(bullet: str) -> str:
    """Build SQL that trims and lowercases a bullet point."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"lower(regexp_replace({bullet}, '^{whitespace}|{whitespace}$', '', 'g'))"


def normalize_skills(bullets: str) -> str:
    """Build SQL that normalizes a list of bullet points and drops blank entries."""
    return f"list_filter(list_transform({bullets}, lambda b: {normalize_bullet('b')}), lambda s: s <> '')"


LISTED_SKILLS = normalize_skills(
    f"list_transform(json_extract(qualifications, '$[*]'), lambda e: {json_string('e')})"
)
HYPHENATED_SKILLS = normalize_skills(
    f"string_split({json_string('qualifications')}, '-')"
)
EXTRACTED_SKILLS = f"""list_sort(list_distinct(CASE json_type(qualifications)
    WHEN 'ARRAY' THEN {LISTED_SKILLS} WHEN 'VARCHAR' THEN {HYPHENATED_SKILLS} ELSE [] END))"""


def cleaned(raw_postings: str) -> str:
    """Build a subquery that drops postings without a salary and adds the job and skill columns."""
    return f"""(
        SELECT *, job_title AS title, employer_name AS company, job_location AS location,
               coalesce(job_min_salary, job_max_salary) AS salary_min,
               coalesce(job_max_salary, job_min_salary) AS salary_max,
               (salary_min::DECIMAL(30, 2) + salary_max) * 0.5 AS avg_salary,
               {parse_leading_date("job_posted_at_datetime_utc")} AS date_posted,
               {EXTRACTED_SKILLS} AS skills,
               CASE WHEN len(skills) = 0 THEN ['nan'] ELSE skills END AS stored_skills
        FROM {raw_postings}
        WHERE job_min_salary IS NOT NULL OR job_max_salary IS NOT NULL
    )"""


def deduplicate_by_job_id(postings: str, order_by: str) -> str:
    """Build a subquery that keeps the first posting for each non-null ``job_id``."""
    return f"""(
        SELECT * FROM {postings} WHERE job_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {order_by}) = 1
    )"""


def select_new_postings(raw_postings: str, order_by: str) -> str:
    """Build a subquery for the cleaned, deduplicated postings that are not yet in ``jobs``."""
    deduplicated = deduplicate_by_job_id(cleaned(raw_postings), order_by)
    return f"(SELECT * FROM {deduplicated} ANTI JOIN jobs USING (job_id))"


RAW_DELIVERIES = """(
    SELECT *, CASE WHEN json_valid(job_highlights)
              THEN json_extract(job_highlights, '$.Qualifications') END AS qualifications
    FROM fetched_postings
)"""
CLEANED_DELIVERIES = cleaned(RAW_DELIVERIES)
LATEST_DELIVERIES = deduplicate_by_job_id(
    CLEANED_DELIVERIES, "fetched_at DESC, delivery_id DESC"
)
NEW_DELIVERIES = select_new_postings(RAW_DELIVERIES, "fetched_at, delivery_id")

OBJECTS = r"""(
    SELECT object_key, last_modified, body,
           CASE WHEN regexp_full_match(object_key, 'raw/\d{4}-\d\d-\d\d/page_[1-9]\d{0,8}\.json')
                THEN try_cast(object_key[5:14] AS DATE) END AS ingest_date,
           CASE WHEN ingest_date IS NOT NULL THEN try_cast(object_key[21:-6] AS INT) END AS page,
           CASE WHEN object_key LIKE 'raw/%/%' THEN split_part(object_key, '/', 2) END AS folder,
           CASE WHEN json_valid(body) THEN
                CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
           END AS elements,
           coalesce(len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements),
                    false) AS readable
    FROM raw_pages
)"""

RECORDS = f"""(
    SELECT object_key, last_modified, ingest_date, page, folder,
           unnest(range(len(elements)))::INT AS pos, unnest(elements) AS record
    FROM {OBJECTS} WHERE readable
)"""
PAGE_RECORDS = f"(SELECT * FROM {RECORDS} WHERE page IS NOT NULL)"

LANDED_POSTINGS = f"""(
    SELECT * EXCLUDE (record),
           {json_string("record -> 'job_id'")} AS job_id,
           {json_string("record -> 'job_title'")} AS job_title,
           {json_string("record -> 'employer_name'")} AS employer_name,
           {json_string("record -> 'job_location'")} AS job_location,
           {json_number("record -> 'job_min_salary'", "DECIMAL(18, 2)")} AS job_min_salary,
           {json_number("record -> 'job_max_salary'", "DECIMAL(18, 2)")} AS job_max_salary,
           {json_string("record -> 'job_posted_at_datetime_utc'")} AS job_posted_at_datetime_utc,
           json_extract(record, '$.job_highlights.Qualifications') AS qualifications
    FROM {RECORDS}
)"""
PAGE_POSTINGS = f"(SELECT * FROM {LANDED_POSTINGS} WHERE page IS NOT NULL)"

ARRIVAL_NOTIFICATIONS = """(
    SELECT event_id, event_time, unnest(range(len(records)))::INT AS record_no,
           unnest(list_transform(records, lambda r: r.s3.object.key)) AS object_key
    FROM (SELECT DISTINCT * FROM arrival_events)
)"""
