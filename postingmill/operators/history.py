"""Change history of job postings and freshness metrics for the source feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingmill.functions.dates import MINUTE_MICROS, parse_date_prefix, time_bucket
from postingmill.functions.text import collapse_spaces
from postingmill.operators.cleaning import COLUMN_RENAMES, clean_deliveries
from postingmill.operators.grouping import last_per_key, with_previous_value
from postingmill.schemas import DELIVERY_ORDER
from postingmill.scratch import materialize

# A change in any of these fields creates a new version of a posting.
VERSIONED_FIELDS = tuple(COLUMN_RENAMES)

_COMPARED_COLUMNS = (*COLUMN_RENAMES.values(), "date_posted")


def find_readvertised_jobs(jobs: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find jobs reposted within ``max_gap_days`` with the same title, company and location."""
    key_cols = ["title", "company", "location"]
    vacancies = jobs.dropna(subset=[*key_cols, "date_posted"]).withColumns(
        {name: F.lower(collapse_spaces(F.col(name))) for name in key_cols}
    )
    order_cols = ["date_posted", "job_id"]
    # Range partitioning samples the data, so it splits a hot key evenly for any dates and ids.
    partitioned = vacancies.select(
        *key_cols, *order_cols, "avg_salary"
    ).repartitionByRange(*key_cols, *order_cols)
    with_previous = with_previous_value(
        materialize(
            partitioned.withColumn("part", F.spark_partition_id()), "vacancies"
        ),
        keys=key_cols,
        order=order_cols,
        stretch=F.col("part"),
        value=F.struct("job_id", "date_posted", "avg_salary"),
    )
    return with_previous.select(
        "job_id",
        F.col("previous.job_id").alias("previous_job_id"),
        F.datediff("date_posted", "previous.date_posted").alias("gap_days"),
        (F.col("avg_salary") - F.col("previous.avg_salary")).alias("salary_change"),
    ).filter(F.col("gap_days") <= max_gap_days)


def compute_freshness(
    deliveries: DataFrame, jobs: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Compute delivery volume, first-seen postings and posting age per fetch date."""
    with_fetch_date = deliveries.withColumn("fetch_date", F.to_date("fetched_at"))
    age_days = F.datediff(
        "fetch_date", parse_date_prefix(F.col("job_posted_at_datetime_utc"))
    )
    # Ages are whole days, so the median needs only one counter per age regardless of row count.
    delivery_stats = (
        with_fetch_date.select("delivery_id", "fetch_date", age_days.alias("age"))
        .distinct()
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("age") > late_after_days).alias("late"),
            F.median("age").alias("median_age_days"),
        )
    )
    first_fetch_date = F.min("fetch_date").over(Window.partitionBy("job_id"))
    posting_counts = (
        with_fetch_date.select("job_id", "fetch_date")
        .dropna()
        .distinct()
        .join(jobs.select("job_id", F.lit(True).alias("stored")), "job_id", "left")
        .withColumn(
            "unseen",
            F.col("stored").isNull() & (F.col("fetch_date") == first_fetch_date),
        )
        .groupBy("fetch_date")
        .agg(F.count("*").alias("postings"), F.count_if("unseen").alias("first_seen"))
    )
    return (
        delivery_stats.join(posting_counts, "fetch_date", "left")
        .fillna({"postings": 0, "first_seen": 0})
        .select(
            "fetch_date",
            "deliveries",
            "postings",
            "first_seen",
            "late",
            "median_age_days",
        )
    )


def find_stale_fields(deliveries: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each stored field that differs from the job's latest delivery with a salary."""
    cleaned = clean_deliveries(deliveries).select(
        "job_id", *_COMPARED_COLUMNS, *DELIVERY_ORDER
    )
    latest = last_per_key(cleaned, "job_id", DELIVERY_ORDER)
    changed_fields = (
        F.when(~F.col(f"latest.{name}").eqNullSafe(F.col(f"stored.{name}")), name)
        for name in _COMPARED_COLUMNS
    )
    return (
        latest.alias("latest")
        .join(jobs.alias("stored"), "job_id")
        .select(
            "job_id", F.explode(F.array(*changed_fields)).alias("field"), "delivery_id"
        )
        .filter(F.col("field").isNotNull())
    )


def _compute_runs_per_minute(deliveries: DataFrame) -> DataFrame:
    """Group consecutive deliveries with equal ``content`` into numbered runs per job and minute."""
    minute_window = Window.partitionBy("job_id", "minute")
    ordered_window = minute_window.orderBy(*DELIVERY_ORDER)
    has_changed = ~F.col("content").eqNullSafe(F.lag("content").over(ordered_window))
    return (
        deliveries.filter(F.col("job_id").isNotNull())
        .select("job_id", *DELIVERY_ORDER, F.struct(*VERSIONED_FIELDS).alias("content"))
        .distinct()
        .withColumn("minute", time_bucket(F.col("fetched_at"), MINUTE_MICROS))
        .withColumn("changed", has_changed)
        .withColumn("run", F.count_if("changed").over(ordered_window))
        .groupBy("job_id", "minute", "run", "content")
        .agg(F.count("*").alias("deliveries"), F.min("fetched_at").alias("valid_from"))
        .withColumn("valid_to", F.lead("valid_from").over(minute_window.orderBy("run")))
    )


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each posting, with delivery counts and validity intervals.

    A promoted posting can heavily skew the feed, so no window spans all of its deliveries.
    Changes are detected per minute. Only the first and last run of each minute are then merged
    per posting, and interior runs get their version numbers as offsets from the first run.
    """
    runs = materialize(_compute_runs_per_minute(deliveries), "runs")
    is_first_run = F.col("run") == 1
    is_boundary_run = is_first_run | F.col("valid_to").isNull()

    job_window = Window.partitionBy("job_id").orderBy("minute", "run")
    has_changed = ~F.col("content").eqNullSafe(F.lag("content").over(job_window))
    boundary_runs = (
        runs.filter(is_boundary_run)
        .withColumn(
            "step",
            F.when(is_first_run, has_changed.cast("long")).otherwise(F.col("run") - 1),
        )
        .withColumn("version", F.sum("step").over(job_window))
        .withColumn("next_edge_run", F.lead("run").over(job_window))
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("job_id").orderBy("version")
    )
    boundary_versions = (
        boundary_runs.groupBy("job_id", "version", "content")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
        )
        .withColumn("valid_to", F.coalesce("valid_to", next_valid_from))
    )
    first_versions = boundary_runs.filter(F.col("next_edge_run") > 2).select(
        "job_id", "minute", "version"
    )
    interior_versions = (
        runs.filter(~is_boundary_run)
        .join(first_versions, ["job_id", "minute"])
        .withColumn("version", F.col("version") + F.col("run") - 1)
    )
    return boundary_versions.union(
        interior_versions.select(*boundary_versions.columns)
    ).select(
        "job_id",
        F.col("version").cast("int"),
        "content.*",
        "deliveries",
        "valid_from",
        "valid_to",
    )
