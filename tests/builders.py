"""Test data builders. All employers, locations and links in the tests are fictional."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postingmill import schemas
from postingmill.functions.taxonomy import DEFAULT_RULES

TABLE_SCHEMAS = {
    "jobs": schemas.JOBS,
    "job_skills": schemas.JOB_SKILLS,
    "fetched_postings": schemas.DELIVERIES,
    "raw_pages": schemas.ARCHIVED_OBJECTS,
    "arrival_events": schemas.ARRIVAL_EVENTS,
    "report_filters": schemas.REPORT_FILTERS,
    "skill_rules": schemas.SKILL_RULES,
    "skill_categories": schemas.SKILL_CATEGORIES,
}

RULE_ROWS = [
    {"rule_no": rule_no, **vars(rule)} for rule_no, rule in enumerate(DEFAULT_RULES)
]


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def july(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, micros: int = 0
) -> datetime:
    return datetime(2025, 7, day, hour, minute, second, micros)


def job(job_id, pay=100_000, **columns) -> dict:
    """Build a ``jobs`` row whose default values pass the default filter."""
    return {
        "job_id": job_id,
        "title": "Data Analyst",
        "company": "Acme",
        "location": "Springfield",
        **dict.fromkeys(("salary_min", "salary_max", "avg_salary"), to_decimal(pay)),
        "date_posted": date(2025, 7, 15),
        **columns,
    }


def skill_rows(skills_by_job: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {"job_id": job_id, "skill": skill}
        for job_id, skills in skills_by_job.items()
        for skill in skills
    ]


def record(job_id, low=100, high=None, qualifications=None, **fields) -> dict:
    """Build a raw posting record as stored in a page file."""
    return {
        "job_id": job_id,
        "job_title": "Data Analyst",
        "job_min_salary": low,
        "job_max_salary": high,
        "job_posted_at_datetime_utc": "2025-07-15T09:00:00.000Z",
        "job_highlights": {"Qualifications": qualifications},
        **fields,
    }


def make_delivery(
    delivery_id, job_id, low=100, high=None, qualifications=None, **columns
) -> dict:
    return {
        **record(job_id, to_decimal(low), to_decimal(high)),
        "delivery_id": delivery_id,
        "fetched_at": july(20),
        "page": 1,
        "pos": 0,
        "job_highlights": json.dumps({"Qualifications": qualifications}),
        **columns,
    }


def make_archived_object(key: str, body, last_modified: datetime = july(1)) -> dict:
    """Build an archived object row, serializing a list or dict body as JSON."""
    text = json.dumps(body) if isinstance(body, list | dict) else body
    return {"object_key": key, "last_modified": last_modified, "body": text}


def make_event(
    event_id: int, event_time: datetime, keys: Iterable[str | None] | None
) -> dict:
    records = (
        None
        if keys is None
        else [key and {"s3": {"object": {"key": key}}} for key in keys]
    )
    return {"event_id": event_id, "event_time": event_time, "records": records}


def _make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return SparkSession.active().createDataFrame(
        _make_arrow_table(name, rows), TABLE_SCHEMAS[name]
    )


def write_dataset(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write a dataset to ``folder``. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def put_file(root: str, key: str, body: list | str | bytes) -> Path:
    """Write a file to a landing zone, simulating an external fetcher."""
    path = Path(root, key)
    path.parent.mkdir(parents=True, exist_ok=True)
    content = json.dumps(body) if isinstance(body, list) else body
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
