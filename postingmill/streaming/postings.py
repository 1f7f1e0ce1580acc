"""Streaming metrics and alerts over posting deliveries.

Distinct counts are computed by deduplicating and then counting. The state is keyed by posting,
so a skewed day or category is spread over all state partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingmill.functions.dates import HOUR_MICROS, micros_between, time_bucket
from postingmill.functions.filters import JobFilter
from postingmill.functions.taxonomy import Taxonomy
from postingmill.operators.cleaning import clean_deliveries, skill_rows
from postingmill.operators.filter_sets import match_filters
from postingmill.operators.grouping import drop_existing_keys
from postingmill.operators.reports import matching_jobs
from postingmill.streaming.repeats import deduplicate_stream
from postingmill.streaming.sinks import FilteredAppendSink

SESSION_GAP_HOURS = 72


def _drop_null_job_ids(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(F.col("job_id").isNotNull())


def daily_trend(deliveries: DataFrame, job_filter: JobFilter) -> DataFrame:
    """Count distinct matching postings per posting date. A posting with two dates counts on both."""
    return (
        matching_jobs(clean_deliveries(_drop_null_job_ids(deliveries)), job_filter)
        .select(F.col("date_posted").alias("d"), "job_id")
        .transform(deduplicate_stream)
        .groupBy("d")
        .agg(F.count("*").alias("jobs"))
    )


def category_overview(deliveries: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count the distinct salaried postings that mention each skill category in any delivery."""
    return (
        skill_rows(clean_deliveries(_drop_null_job_ids(deliveries)))
        .select(taxonomy.overview_category(F.col("skill")).alias("cat"), "job_id")
        .transform(deduplicate_stream)
        .groupBy("cat")
        .agg(F.count("*").alias("c"))
    )


def send_alerts(
    deliveries: DataFrame,
    jobs: DataFrame,
    filters: DataFrame,
    alert_sink: FilteredAppendSink,
) -> None:
    """Append each (filter_id, job_id) once, when a posting not in ``jobs`` first matches."""
    matches = match_filters(clean_deliveries(_drop_null_job_ids(deliveries)), filters)
    alert_sink.write(
        deduplicate_stream(matches.select("filter_id", "job_id")),
        lambda batch_df: drop_existing_keys(batch_df, jobs, "job_id"),
    )


def sightings(deliveries: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Aggregate first seen, last seen and delivery count per posting and ``gap_hours`` bucket.

    Deliveries within a time bucket are less than the session gap apart, so each row belongs to a
    single session regardless of late data. A late delivery updates only the row for its bucket.
    """
    bucket = time_bucket(F.col("fetched_at"), gap_hours * HOUR_MICROS)
    return (
        _drop_null_job_ids(deliveries)
        .select("delivery_id", "job_id", "fetched_at")
        .transform(deduplicate_stream)
        .groupBy("job_id", bucket.alias("period"))
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
    )


def sessionize_listings(
    sighting_log: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Merge logged ``sightings`` into sessions, splitting on gaps longer than ``gap_hours``.

    The window processes one row per time bucket, however often a posting was delivered.
    """
    time_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    job_window = Window.partitionBy("job_id").orderBy("period")
    gap_micros = micros_between(
        F.lag("last_seen").over(job_window), F.col("first_seen")
    )
    return (
        sighting_log.groupBy("job_id", "period")
        .agg(*time_bounds, F.max("sightings").alias("sightings"))
        .withColumn("after_gap", gap_micros > gap_hours * HOUR_MICROS)
        .withColumn("spell", F.count_if("after_gap").over(job_window))
        .groupBy("job_id", "spell")
        .agg(*time_bounds, F.sum("sightings").alias("sightings"))
        .drop("spell")
    )
