"""Streaming jobs that replay a dataset in batches, restarting between batches."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.functions.dates import time_bucket
from postingmill.functions.filters import JobFilter
from postingmill.operators.cleaning import DELIVERY_FIELDS
from postingmill.operators.pages import filter_page_objects
from postingmill.operators.reports import with_skill_row_counts
from postingmill.plans.common import (
    REPORT_FILTER,
    create_store_copy,
    temporary_landing_zone,
    cast_decimals_to_double,
)
from postingmill.scratch import materialize, new_folder_path
from postingmill.sources.dataset import DatasetReader
from postingmill.streaming import loader, notices, postings
from postingmill.streaming.replay import NUM_REPLAY_BATCHES, replay
from postingmill.streaming.sinks import (
    AppendSink,
    SnapshotSink,
    FilteredAppendSink,
    UpdateLogSink,
)
from postingmill.workflows.ingest import assign_fetch_rounds, land_pages


def _batch_by_arrival(objects: DataFrame) -> Iterator[DataFrame]:
    """Yield the objects in batches of roughly equal size, in arrival order."""
    arrival_time = time_bucket(F.col("last_modified"), length_micros=1)
    quantiles = [i / NUM_REPLAY_BATCHES for i in range(1, NUM_REPLAY_BATCHES)]
    for cutoff in (
        objects.agg(F.percentile_approx(arrival_time, quantiles)).first()[0] or []
    ):
        yield objects.filter(arrival_time <= cutoff)
        objects = objects.filter(arrival_time > cutoff)
    yield objects


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load page files as they arrive and return the inserted jobs with their skill counts."""
    reader = DatasetReader(spark, data_dir)
    store = create_store_copy(reader)
    objects = reader.archived_objects()
    arrivals = objects.select("object_key", F.col("last_modified").alias("arrival"))
    with temporary_landing_zone(reader) as zone:
        for batch in _batch_by_arrival(filter_page_objects(objects)):
            zone.write(batch)
            loader.load_arriving_pages(zone, store, arrivals=arrivals)

    new_jobs = store.jobs().join(reader.jobs(), "job_id", "left_anti")
    jobs_with_counts = with_skill_row_counts(new_jobs, store.job_skills())
    return cast_decimals_to_double(jobs_with_counts).withColumnRenamed(
        "skill_rows", "skill_count"
    )


def stream_refetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and stream every fetch, returning one row per inserted job and skill.

    The initial fetches of all pages form a backlog of two batches. Each refetch is landed while
    the stream is stopped and overwrites the previously loaded page.
    """
    reader = DatasetReader(spark, data_dir)
    store = create_store_copy(reader)
    deliveries = reader.deliveries()
    fetches = materialize(assign_fetch_rounds(deliveries), "fetches")
    pages_per_round = dict(fetches.groupBy("fetch_round").count().collect())
    batch_pages = math.ceil(pages_per_round.get(1, 0) / 2)
    with temporary_landing_zone(reader) as zone:
        for fetch_round in sorted(pages_per_round):
            round_fetches = fetches.filter(F.col("fetch_round") == fetch_round)
            land_pages(
                deliveries.join(round_fetches, ["fetched_at", "page"], "left_semi"),
                zone,
            )
            arrivals = round_fetches.select(
                "object_key", F.col("fetch_round").alias("arrival")
            )
            loader.load_arriving_pages(
                zone, store, batch_pages=batch_pages, arrivals=arrivals
            )

    provenance = store.staged_postings("job_id string, arrival int, object_key string")
    new_job_skills = (
        store.jobs().join(provenance, "job_id").join(store.job_skills(), "job_id")
    )
    return cast_decimals_to_double(
        new_job_skills.withColumnRenamed("arrival", "fetch_round")
    ).select(
        "job_id",
        "skill",
        "fetch_round",
        "object_key",
        "title",
        "avg_salary",
        "date_posted",
    )


def stream_daily_trend(
    spark: SparkSession, data_dir: str, job_filter: JobFilter = REPORT_FILTER
) -> DataFrame:
    """Stream counts of matching postings per posting date, deduplicating redeliveries."""
    sink = SnapshotSink(spark, new_folder_path(spark, "daily-trend"))
    replay(
        lambda stream: sink.write(postings.daily_trend(stream, job_filter)),
        DatasetReader(spark, data_dir).deliveries().select(*DELIVERY_FIELDS),
    )
    return sink.read()


def stream_category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream counts of the postings that mention each skill category."""
    reader = DatasetReader(spark, data_dir)
    taxonomy = reader.taxonomy()
    sink = SnapshotSink(spark, new_folder_path(spark, "category-overview"))
    replay(
        lambda stream: sink.write(postings.category_overview(stream, taxonomy)),
        reader.deliveries().select(*DELIVERY_FIELDS),
    )
    return sink.read()


def stream_filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per report filter and matching new posting."""
    reader = DatasetReader(spark, data_dir)
    jobs = reader.jobs()
    filters = reader.report_filters()
    sink = FilteredAppendSink(spark, new_folder_path(spark, "filter-alerts"))
    replay(
        lambda stream: postings.send_alerts(stream, jobs, filters, sink),
        reader.deliveries().select(*DELIVERY_FIELDS),
    )
    return sink.read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each posting's deliveries using a three-day inactivity gap."""
    sink = UpdateLogSink(spark, new_folder_path(spark, "sightings"))
    replay(
        lambda stream: sink.write(postings.sightings(stream)),
        DatasetReader(spark, data_dir)
        .deliveries()
        .select("delivery_id", "job_id", "fetched_at"),
    )
    return postings.sessionize_listings(sink.read())


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly counts of notifications and the objects they reference."""
    sink = SnapshotSink(spark, new_folder_path(spark, "hourly-traffic"))
    replay(
        lambda stream: sink.write(notices.hourly_traffic(stream)),
        DatasetReader(spark, data_dir).arrival_events(),
    )
    return sink.read()


def stream_notice_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's first notification within an hour of landing, with its latency."""
    reader = DatasetReader(spark, data_dir)
    sink = AppendSink(spark, new_folder_path(spark, "timely-notices"))
    replay(
        lambda objects, events: sink.write(notices.timely_notices(objects, events)),
        reader.archived_objects().drop("body"),
        reader.arrival_events(),
    )
    return notices.get_first_notifications(sink.read())
