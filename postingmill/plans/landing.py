"""Queries that write, read and profile the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions.json_values import json_type, number_value, string_value
from postingmill.functions.object_keys import RAW_FOLDER
from postingmill.functions.skills import extract_qualifications
from postingmill.operators import arrivals, fields, pages
from postingmill.plans.common import (
    create_empty_store,
    sandbox,
    cast_decimals_to_double,
)
from postingmill.scratch import materialize, new_folder_path
from postingmill.session import spread
from postingmill.sources.dataset import DatasetReader
from postingmill.sources.landing import LandingZone
from postingmill.workflows.ingest import land_pages
from postingmill.workflows.load import parse_and_quarantine_objects

_READBACK_SCHEMA = """struct<
    job_id: string, job_title: string, job_min_salary: double, job_description: string,
    job_highlights: variant
>"""


def _read_archived_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(DatasetReader(spark, data_dir).archived_objects())


def land_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deliveries to the landing zone as page files and read back selected fields."""
    zone = LandingZone(spark, new_folder_path(spark, "landing"))
    land_pages(DatasetReader(spark, data_dir).deliveries(), zone)

    page_objects = zone.fetch(pages.filter_page_objects(zone.listing(RAW_FOLDER)))
    qualifications = extract_qualifications(F.col("job_highlights")).try_cast(
        "array<variant>"
    )
    return (
        pages.extract_postings(pages.explode_records(page_objects, _READBACK_SCHEMA))
        .select(*pages.PAGE_ORDER, "record.*")
        .withColumn("qualification_count", F.array_size(qualifications))
        .drop("job_highlights")
    )


def list_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of all raw objects, flagging those in the latest folder."""
    objects = DatasetReader(spark, data_dir).archived_objects()
    size_bytes = F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint")
    return pages.build_manifest(objects.withColumn("size_bytes", size_bytes))


def read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from all readable page files, with source metadata."""
    with sandbox(DatasetReader(spark, data_dir), create_empty_store) as (zone, store):
        parsed = parse_and_quarantine_objects(
            store, zone.fetch(pages.filter_page_objects(zone.listing(RAW_FOLDER)))
        )
    qualifications_type = F.coalesce(json_type(F.col("qualifications")), F.lit("none"))
    records = pages.extract_postings(parsed.rows).select(
        "object_key",
        "pos",
        "ingest_date",
        "page",
        "job_id",
        "job_title",
        "employer_name",
        "job_location",
        "job_min_salary",
        "job_max_salary",
        "job_posted_at_datetime_utc",
        F.when(qualifications_type.isin("array", "string", "none"), qualifications_type)
        .otherwise("other")
        .alias("qualifications_type"),
    )
    return cast_decimals_to_double(records)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records in wide format and return their non-null field names and employer data."""
    flattened = fields.flatten(_read_archived_objects(spark, data_dir))
    for wide_table in fields.build_wide_tables(flattened):
        materialize(wide_table, "wide-records")
    field_values = F.col("fields")
    return flattened.select(
        "object_key",
        "pos",
        fields.filled_fields(field_values).alias("filled_fields"),
        string_value(field_values["employer_profile.size_band"]).alias("size_band"),
        number_value(field_values["employer_profile.rating.stars"], "double").alias(
            "stars"
        ),
    )


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of all landed records, including nested fields."""
    return fields.profile_fields(_read_archived_objects(spark, data_dir))


def schema_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields and field types added or removed between consecutive ingest dates."""
    return fields.detect_schema_drift(_read_archived_objects(spark, data_dir))


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing or unreadable pages that need to be refetched for each ingest date."""
    return pages.find_page_gaps(_read_archived_objects(spark, data_dir))


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile objects with their arrival notifications.

    The status is ``unannounced`` (no notification), ``stale`` (modified since the last
    notification), ``missing`` (object not found) or ``ok``.
    """
    reader = DatasetReader(spark, data_dir)
    return arrivals.reconcile(reader.arrival_events(), reader.archived_objects())
