"""Insert-only loading: store the first salaried version of each posting and never update it.

Every entry point is idempotent: rerunning it, even after a crash, inserts no duplicates.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.functions.object_keys import RAW_FOLDER
from postingmill.operators import arrivals, pages
from postingmill.operators.cleaning import (
    RAW_FIELDS,
    clean_postings,
    drop_missing_salaries,
    to_raw_postings,
    skill_row_count,
    rename_to_job_columns,
)
from postingmill.operators.grouping import first_per_key
from postingmill.operators.quality import verify_keys
from postingmill.schemas import DELIVERY_ORDER, JOB_COLUMNS
from postingmill.scratch import materialize, materialize_with_metrics, scratch_scope
from postingmill.sources.landing import LandingZone
from postingmill.sources.store import PostingStore, StagedLoad

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Result of loading landed objects. ``added`` holds the new postings and their lineage."""

    files_processed: int
    files_set_aside: int
    jobs_inserted: int
    skills_inserted: int
    added: DataFrame

    def counts(self) -> dict[str, int]:
        """Return the four counts keyed by field name."""
        return {name: value for name, value in vars(self).items() if name != "added"}


@dataclass(frozen=True)
class ParsedObjects:
    """Output of ``pages.parse_objects``, materialized so each object is read only once."""

    rows: DataFrame
    readable: int
    unreadable: int


def parse_and_quarantine_objects(
    store: PostingStore, objects: DataFrame
) -> ParsedObjects:
    """Parse fetched objects into a scratch table and quarantine the unreadable ones."""
    is_unreadable = F.col("found") & ~F.col("readable")
    parsed_rows, counts = materialize_with_metrics(
        pages.parse_objects(objects),
        "parsed-objects",
        readable=F.count_if(F.col("readable") & pages.is_first_object_row()),
        unreadable=F.count_if(is_unreadable),
    )
    if counts["unreadable"]:
        store.ledger.set_aside(parsed_rows.filter(is_unreadable))
    return ParsedObjects(parsed_rows, **counts)


def select_new_postings(
    batch: DataFrame, jobs: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first posting for each ID that is not already in ``jobs``.

    All stored IDs are checked regardless of date, since a duplicate may have a different date.
    An anti-join cannot broadcast its left side, so the stored IDs are first filtered by a
    semi-join, which can broadcast the batch. A small batch then scans them without a shuffle.
    """
    existing_ids = jobs.select("job_id").join(
        batch.select("job_id").distinct(), "job_id", "left_semi"
    )
    return first_per_key(batch, "job_id", order_by).join(
        existing_ids, "job_id", "left_anti"
    )


def stage_postings(
    store: PostingStore, postings: DataFrame, order_by: Sequence[str]
) -> StagedLoad:
    """Recover any interrupted load, then clean raw postings and stage the new ones.

    ``order_by`` lists the columns that determine which duplicate comes first. They are staged
    with the posting as lineage columns.
    """
    store.create()
    store.recover()
    # Most postings are duplicates, so drop them before the expensive cleaning steps.
    salaried = drop_missing_salaries(
        rename_to_job_columns(postings.select(*RAW_FIELDS, *order_by))
    )
    cleaned = clean_postings(select_new_postings(salaried, store.jobs(), order_by))
    return store.stage(cleaned.select(*JOB_COLUMNS, "skills", *order_by))


def load_postings(
    store: PostingStore, postings: DataFrame, order_by: Sequence[str]
) -> StagedLoad:
    """Stage raw postings and append the new ones to the jobs and job skills tables."""
    load = stage_postings(store, postings, order_by)
    store.append_skills(load)
    store.append_jobs(load)
    log.info("inserted %d jobs and %d skill rows", load.job_count, load.skill_count)
    return load


def load_deliveries(store: PostingStore, deliveries: DataFrame) -> StagedLoad:
    """Load postings directly from the feed, bypassing the landing zone."""
    return load_postings(store, to_raw_postings(deliveries), DELIVERY_ORDER)


def load_parsed(
    store: PostingStore, parsed: ParsedObjects, order_by: Sequence[str]
) -> LoadReport:
    """Load the records of parsed objects."""
    log.info("read %d files and set %d aside", parsed.readable, parsed.unreadable)
    load = load_postings(store, pages.extract_postings(parsed.rows), order_by)
    return LoadReport(
        parsed.readable,
        parsed.unreadable,
        load.job_count,
        load.skill_count,
        load.postings,
    )


def load_listed_objects(
    zone: LandingZone, store: PostingStore, listing: DataFrame, order_by: Sequence[str]
) -> LoadReport:
    """Load the new or modified objects in ``listing`` and mark them as processed."""
    with scratch_scope(zone.spark):
        parsed = parse_and_quarantine_objects(
            store, zone.fetch(store.ledger.unprocessed(listing))
        )
        report = load_parsed(store, parsed, order_by)
        if parsed.readable or parsed.unreadable:
            store.ledger.mark_processed(parsed.rows.filter(pages.is_first_object_row()))
        return report


def load_landing_zone(
    zone: LandingZone, store: PostingStore, inventory: DataFrame | None = None
) -> LoadReport:
    """Load all pages in fetch order, without rereading those processed by earlier runs.

    Storage lists each folder serially. If a folder has too many objects for that, pass the
    bucket's ``inventory``, with the same columns as a listing.
    """
    listing = zone.listing(RAW_FOLDER) if inventory is None else inventory
    return load_listed_objects(
        zone, store, pages.filter_page_objects(listing), pages.PAGE_ORDER
    )


def load_latest_folder(zone: LandingZone, store: PostingStore) -> LoadReport:
    """Load the latest folder's unprocessed objects in key order, regardless of file name."""
    listing = materialize(zone.listing(RAW_FOLDER), "listing")
    return load_listed_objects(
        zone, store, pages.filter_latest_folder(listing), ("object_key", "pos")
    )


def backfill(zone: LandingZone, store: PostingStore) -> LoadReport:
    """Create the tables if they are missing, load the entire landing zone and verify the keys."""
    report = load_landing_zone(zone, store)
    verify_keys(store.jobs(), store.job_skills(), report.added)
    return report


def load_from_events(
    zone: LandingZone, store: PostingStore, events: DataFrame
) -> DataFrame:
    """Load the objects referenced by arrival events and return the result of each notification.

    The result is equivalent to processing the events sequentially, but each object is read once
    and all of them are loaded in a single batch.
    """
    notifications = arrivals.announcements(events).distinct()
    object_keys = (
        arrivals.announcements(events).select("object_key").dropna().distinct()
    )
    parsed = parse_and_quarantine_objects(store, zone.fetch(object_keys)).rows
    statuses = materialize(
        arrivals.with_status(notifications, parsed.filter(pages.is_first_object_row())),
        "announcements",
    )
    loaded = statuses.filter(F.col("status") == "loaded").drop("status")
    first_loads = first_per_key(loaded, "object_key", arrivals.NOTIFICATION_ORDER)
    postings = pages.extract_postings(parsed).join(first_loads, "object_key")
    new_postings = load_postings(
        store, postings, (*arrivals.NOTIFICATION_ORDER, "pos")
    ).postings
    insert_counts = new_postings.groupBy("event_id", "record_no").agg(
        F.count("*").alias("jobs_inserted"),
        F.sum(skill_row_count(F.col("skills"))).alias("skills_inserted"),
    )
    return (
        statuses.drop("event_time")
        .join(insert_counts, ["event_id", "record_no"], "left")
        .fillna(0)
    )
