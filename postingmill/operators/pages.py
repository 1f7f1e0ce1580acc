"""Parse landing zone objects into raw postings.

An *object* has an ``object_key`` and a ``body``. It is *readable* if the body is exactly one JSON
array of objects; any other body yields no records, even if its leading records are valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill import schemas
from postingmill.functions.json_values import (
    number_value,
    parse_object_array,
    string_value,
)
from postingmill.functions.object_keys import RAW_FOLDER, key_date, key_folder, key_page
from postingmill.functions.skills import extract_qualifications
from postingmill.operators.grouping import first_per_key, with_previous_value
from postingmill.scratch import materialize
from postingmill.session import apply_required_settings

# Sort key that reproduces the order in which the feed served the records.
PAGE_ORDER = ("ingest_date", "page", "pos")

_PAGES_PER_BUCKET = 100_000

_TEXT_FIELDS = ("job_id", "job_title", "employer_name", "job_location")
_SALARY_FIELDS = ("job_min_salary", "job_max_salary")


def filter_page_objects(objects: DataFrame) -> DataFrame:
    """Keep objects with a page key and add the ``ingest_date`` and ``page`` parsed from it."""
    key = F.col("object_key")
    pages = objects.withColumns({"ingest_date": key_date(key), "page": key_page(key)})
    return pages.filter(F.col("ingest_date").isNotNull())


def explode_records(objects: DataFrame, record_type: str) -> DataFrame:
    """Explode objects into one row per ``record``, with its ``pos`` and a ``readable`` flag.

    An object without records keeps one row with a null ``pos``, so that every object can be
    accounted for. ``body`` is retained only for unreadable objects.
    """
    apply_required_settings(objects.sparkSession)
    is_readable = F.col("records").isNotNull()
    return objects.withColumn(
        "records", parse_object_array(F.col("body"), record_type)
    ).select(
        *(name for name in objects.columns if name != "body"),
        is_readable.alias("readable"),
        F.when(~is_readable, F.col("body")).alias("body"),
        F.posexplode_outer("records").alias("pos", "record"),
    )


def parse_objects(objects: DataFrame) -> DataFrame:
    """Apply ``explode_records`` and extract raw posting fields. Type mismatches become null."""
    record = F.col("record")
    fields = {
        **{name: string_value(record[name]) for name in _TEXT_FIELDS},
        **{
            name: number_value(record[name], schemas.MONEY_TYPE)
            for name in _SALARY_FIELDS
        },
        "job_posted_at_datetime_utc": string_value(
            record["job_posted_at_datetime_utc"]
        ),
        "qualifications": extract_qualifications(record["job_highlights"]),
    }
    return (
        explode_records(objects, schemas.LANDED_RECORD)
        .withColumns(fields)
        .drop("record")
    )


def extract_postings(parsed: DataFrame) -> DataFrame:
    """Return the raw postings from parsed objects, dropping objects without records."""
    return parsed.filter(F.col("pos").isNotNull()).drop("readable", "body")


def is_first_object_row() -> Column:
    """Return a predicate that is true for exactly one row of each parsed object."""
    return F.coalesce("pos", F.lit(0)) == 0


def _is_in_latest_folder(objects: DataFrame) -> Column:
    folder = key_folder(F.col("object_key"))
    return folder == objects.agg(F.max(folder)).scalar()


def filter_latest_folder(objects: DataFrame) -> DataFrame:
    """Keep all objects in the raw folder whose name sorts last, regardless of file name.

    The folder name is collected first, so the filter is pushed down as a literal prefix.
    """
    key = F.col("object_key")
    (latest_folder,) = objects.agg(F.max(key_folder(key))).first()
    if latest_folder is None:
        return objects.limit(0)
    return objects.filter(key.startswith(f"{RAW_FOLDER}/{latest_folder}/"))


def build_manifest(listing: DataFrame) -> DataFrame:
    """List the raw objects with their folder and page, flagging those in the latest folder."""
    key = F.col("object_key")
    return listing.filter(key.startswith(f"{RAW_FOLDER}/")).select(
        "object_key",
        key_folder(key).alias("folder"),
        key_page(key).alias("page"),
        "size_bytes",
        "last_modified",
        F.coalesce(_is_in_latest_folder(listing), F.lit(False)).alias("in_latest"),
    )


def find_page_gaps(objects: DataFrame) -> DataFrame:
    """Return the page ranges to refetch, as ``first_page`` and ``last_page`` per ingest date.

    Pages are numbered consecutively from 1, so any missing or unreadable page up to a date's
    highest is a gap. An empty date between two dates with pages is missing at least page 1.
    """
    is_readable = parse_object_array(F.col("body"), schemas.LANDED_RECORD).isNotNull()
    landed_pages = materialize(
        filter_page_objects(objects).select(
            "ingest_date", "page", is_readable.alias("readable")
        ),
        "pages",
    )
    dates = landed_pages.agg(
        F.sequence(F.min("ingest_date"), F.max("ingest_date")).alias("span")
    )
    # Add a sentinel after each date's highest page to detect trailing gaps.
    sentinel_pages = (
        dates.select(F.explode("span").alias("ingest_date"), F.lit(1).alias("page"))
        .union(landed_pages.drop("readable"))
        .groupBy("ingest_date")
        .agg((F.max("page") + 1).alias("page"))
    )
    page = F.col("page")
    valid_pages = landed_pages.filter("readable").drop("readable").union(sentinel_pages)
    return (
        with_previous_value(
            valid_pages,
            ["ingest_date"],
            ["page"],
            F.floor(page / _PAGES_PER_BUCKET),
            page,
        )
        .select(
            "ingest_date",
            (F.coalesce("previous", F.lit(0)) + 1).alias("first_page"),
            (page - 1).alias("last_page"),
        )
        .filter(F.col("first_page") <= F.col("last_page"))
    )


def preview_load(objects: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dry-run the load and count each page's records by outcome.

    Each record is assigned to the first matching category: ``no_id``, ``no_salary``,
    ``already_stored``, ``repeated`` (same id as an earlier new record) or ``new_jobs``.
    """
    has_salary = F.coalesce(*_SALARY_FIELDS).isNotNull().alias("salaried")
    records = materialize(
        parse_objects(filter_page_objects(objects)).select(
            "object_key", "readable", *PAGE_ORDER, "job_id", has_salary
        ),
        "page-records",
    )
    is_loadable = F.col("job_id").isNotNull() & F.col("salaried")
    page_counts = records.groupBy("object_key", "readable").agg(
        F.count("pos").alias("records"),
        F.count("job_id").alias("identified"),
        F.count_if(is_loadable).alias("loadable"),
    )

    def count_new_per_page(postings: DataFrame, output_col: str) -> DataFrame:
        new_postings = postings.join(jobs, "job_id", "left_anti")
        return new_postings.groupBy("object_key").agg(F.count("*").alias(output_col))

    candidates = records.filter(is_loadable)
    deduplicated = first_per_key(candidates, "job_id", PAGE_ORDER)
    return (
        page_counts.join(
            count_new_per_page(candidates, "unstored"), "object_key", "left"
        )
        .join(count_new_per_page(deduplicated, "new_jobs"), "object_key", "left")
        .fillna(0)
        .select(
            "object_key",
            "readable",
            "records",
            (F.col("records") - F.col("identified")).alias("no_id"),
            (F.col("identified") - F.col("loadable")).alias("no_salary"),
            (F.col("loadable") - F.col("unstored")).alias("already_stored"),
            (F.col("unstored") - F.col("new_jobs")).alias("repeated"),
            "new_jobs",
        )
    )
